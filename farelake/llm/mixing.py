"""Mix sources to target weights, meeting each source's token budget exactly where possible.

Each source is repeated for as many full epochs as its target allows. To fill the remaining budget,
documents are counted by exact length, a bounded knapsack sets the quota for each length, and a
seeded shuffle selects the documents. The knapsack only needs the length histogram, which is small:
a source of n tokens has fewer than sqrt(2n) + 1 distinct lengths.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.expressions import hash_bucket, indices
from farelake.llm.tables import (
    with_range_bucket,
    null_safe_join,
    materialise_lookup,
    numbered,
    pack_row,
    materialise,
    unpack_row,
)

# Tokens of each budget reserved for the knapsack. The rest is allocated proportionally by length.
KNAPSACK_TOKENS = 1 << 16


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return (source, weight), assigning `weight_cycle` round-robin to the sorted sources.

    Sources are sorted by code point, nulls last. They are numbered per range bucket, so this scales
    to high-cardinality sources such as the hosts of a web crawl.
    """
    sources = materialise(
        documents.select(F.col(source_column).alias("source")).distinct()
    )
    order = F.asc_nulls_last("source")
    bucketed = with_range_bucket(sources, [order])
    weight = F.lit([float(w) for w in weight_cycle])[
        F.col("position") % len(weight_cycle)
    ]
    return numbered(bucketed, [], F.col("range"), [order]).select(
        "source", weight.alias("weight")
    )


def source_targets(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add `target`, each source's share of `budget`, to (source, source_size, weight).

    The budget defaults to the total token count. Each target is capped at `max_epochs` times the
    source size, and the excess is redistributed by weight. If every source reaches its cap, the
    rest of the budget stays unallocated.
    """
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        totals = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        )
        capped_tokens, uncapped_weight = totals.first()
        next_rate = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_rate <= tokens_per_weight:
            return sources.withColumn(
                "target", F.least(cap, weight * tokens_per_weight)
            )
        tokens_per_weight = next_rate


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    length: Column,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return one row per document: id, source, size, source_size, target (per source) and copies.

    `weights` has (source, weight); a source without a finite, positive weight gets no copies. Null
    is treated as a regular source. The tokens selected from each source sum to its rounded target,
    or as close as the knapsack can get. Rows with the same id and source, including a null id,
    count as one document with their lengths summed. A null or negative length counts as 0, and such
    a document appears only in full epochs. The plan is deterministic for a given seed, regardless
    of partitioning. Empty input produces an empty plan.
    """
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.greatest(length.cast("long"), F.lit(0)).alias("size"),
    )
    doc_sizes = materialise(
        rows.groupBy("id", "source").agg(F.sum("size").alias("size"))
    )
    histogram = materialise(doc_sizes.groupBy("source", "size").count())
    source_size = F.sum(F.col("size") * F.col("count")).alias("source_size")
    summed_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = null_safe_join(
        histogram.groupBy("source").agg(source_size), summed_weights, ["source"], "left"
    )
    finite_weight = F.when(F.col("weight") < math.inf, F.col("weight"))
    sources = materialise(
        sources.withColumn("weight", F.greatest(finite_weight, F.lit(0.0)))
    )
    targets = source_targets(sources, budget, max_epochs).drop("weight")

    quotas = _compute_quotas(null_safe_join(histogram, targets, ["source"]), seed)
    row_bytes = 64 + F.coalesce(
        F.octet_length(F.col("source").cast("string")), F.lit(0)
    )
    with_quota = null_safe_join(
        doc_sizes, materialise_lookup(quotas, row_bytes), ["source", "size"]
    )
    salt = hash_bucket(F.ceil(F.sqrt("count") / 8), "id", F.lit(seed), F.lit("lane"))
    order = [F.xxhash64("id", F.lit(seed)), F.col("id")]
    ranked = numbered(with_quota, ["source", "size"], salt, order)
    copies = F.col("epochs") + (F.col("position") < F.col("quota")).cast("int")
    return ranked.select(
        "id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(
    documents: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each row of `documents` as many times as `plan` specifies."""
    rows = pack_row(documents, id=F.col(id_column), source=F.col(source_column))
    copy_counts = plan.filter(F.col("copies") > 0).select("id", "source", "copies")
    row_bytes = 64 + F.octet_length(F.concat_ws("", "id", "source"))
    selected = null_safe_join(
        rows, materialise_lookup(copy_counts, row_bytes), ["id", "source"]
    )
    return unpack_row(selected.withColumn("copy", F.explode(indices(F.col("copies")))))


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return the document count per length that best fits `budget`. Lengths must be ascending."""
    allocated = _allocate_proportionally(lengths, counts, budget)
    remaining = budget - int(allocated @ lengths)
    return allocated + _solve_knapsack(
        lengths, counts - allocated, remaining, np.random.default_rng(seed)
    )


def _compute_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Add each source's full `epochs` and the per-length `quota` that fills the remainder."""

    def fit_source(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        source_size = table["source_size"][0].as_py()
        target = math.floor(table["target"][0].as_py() + 0.5)
        epochs, remainder = divmod(target, source_size or 1)
        quota = fit_budget(
            table["size"].to_numpy(), table["count"].to_numpy(), remainder, abs(seed)
        )
        with_epochs = table.append_column(
            "epochs", [np.full(len(table), epochs, np.int32)]
        )
        return with_epochs.append_column("quota", [quota])

    schema = histogram.withColumns({"epochs": F.lit(0), "quota": F.col("count")}).schema
    return histogram.groupBy("source").applyInArrow(fit_source, schema.toNullable())


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the same fraction of every length, totalling about `budget` - KNAPSACK_TOKENS.

    This preserves the source's length distribution and never exceeds `budget`. Rounding errors
    carry over to shorter lengths.
    """
    fraction = max(budget - KNAPSACK_TOKENS, 0) / max(int(lengths @ counts), 1)
    allocated, deficit = np.zeros_like(counts), 0.0
    for index in np.flatnonzero(lengths)[::-1]:
        length = int(lengths[index])
        count = int(counts[index])
        deficit += fraction * count * length
        allocated[index] = num_docs = max(
            min(round(deficit / length), count, budget // length), 0
        )
        deficit -= num_docs * length
        budget -= num_docs * length
    return allocated


def _binary_split_counts(
    lengths: np.ndarray, counts: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Yield (length index, document count) bundles of 1, 2, 4, ... that can sum to any count."""
    for index in np.flatnonzero(lengths):
        remaining = min(int(counts[index]), limit // int(lengths[index]))
        bundle_size = 1
        while remaining > 0:
            yield index, min(bundle_size, remaining)
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose token total is closest to `budget`. Ties go to the lower total."""
    limit = budget + min(budget, int(lengths.max(initial=0)))
    bundles = list(_binary_split_counts(lengths, counts, limit))
    rng.shuffle(bundles)
    reachable = np.zeros(limit + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(limit + 1, np.int32)
    for bundle_index, (index, num_docs) in enumerate(bundles):
        if reachable[budget]:
            break
        tokens = num_docs * int(lengths[index])
        new_totals = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_totals], last_bundle[new_totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    allocated = np.zeros_like(counts)
    while total:
        index, num_docs = bundles[last_bundle[total]]
        allocated[index] += num_docs
        total -= num_docs * lengths[index]
    return allocated
