"""Separate duplicate candidates from unique rows without shuffling the full rows.

Only a fingerprint of each row is shuffled. Duplicate fingerprints go into a blocked Bloom filter of
bounded size, in which each sets a few bits of one 64-bit word.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.keys import fingerprint
from farelake.scratch import materialize
from farelake.sizing import task_count

_MOST_WORDS = 2**20
_HASHES_PER_WORD = 4
_MAX_HASHES_PER_WORD = 16
_MAX_DUPLICATE_FRACTION = 1 / 3
_BITMASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(mark, {n}) & 63))" for n in (40, 46, 52, 58)
)


def split_duplicate_candidates(
    rows: DataFrame,
    keys: list[str],
    estimated_rows: int,
    extra_condition: Column | None = None,
) -> tuple[DataFrame, DataFrame] | None:
    """Split rows into possible duplicates on `keys` and rows guaranteed to be unique.

    Key comparison is null-safe. Hash collisions and `extra_condition` can only add rows to the
    candidates. Returns None if there are too many duplicates, relative to `estimated_rows` or the
    filter's capacity, for the split to be worthwhile.
    """
    hashed_df = rows.withColumn("mark", fingerprint(keys))
    fingerprints = hashed_df.select("mark").repartition(
        task_count(rows.sparkSession, estimated_rows), "mark"
    )
    duplicate_counts = materialize(
        fingerprints.groupBy("mark").count().filter("count > 1")
    )
    group_count, duplicate_rows = duplicate_counts.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    if (
        duplicate_rows > estimated_rows * _MAX_DUPLICATE_FRACTION
        or group_count > _MOST_WORDS * _MAX_HASHES_PER_WORD
    ):
        return None

    word_index = F.pmod(
        "mark", F.lit(min(math.ceil((group_count + 1) / _HASHES_PER_WORD), _MOST_WORDS))
    )
    bloom_filter = duplicate_counts.groupBy(word_index.alias("word")).agg(
        F.bit_or(F.expr(_BITMASK_SQL)).alias("bits")
    )
    joined_df = hashed_df.join(
        F.broadcast(bloom_filter), word_index == F.col("word"), "left"
    )
    is_candidate = F.expr(f"(({_BITMASK_SQL}) & ~coalesce(bits, 0L)) = 0")
    if extra_condition is not None:
        is_candidate |= F.coalesce(extra_condition, F.lit(False))
    return tuple(
        joined_df.filter(condition).select(rows.columns)
        for condition in (is_candidate, ~is_candidate)
    )
