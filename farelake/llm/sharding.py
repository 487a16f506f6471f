"""Build size-balanced shards without splitting groups, using Karmarkar-Karp differencing.

A *partial assignment* maps a subset of the groups to shards. Its spread is the difference between
its largest and smallest shard load. Each group starts as its own partial assignment. The two with
the largest spreads are merged repeatedly, pairing the most loaded shard of one with the least
loaded shard of the other.

Groups are processed in blocks, one task per block. Groups too large to balance within a block are
assigned first, recursively, and each block then offsets its share of the resulting imbalance.
"""

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.expressions import hash_bucket
from farelake.llm.tables import (
    materialise_lookup,
    numbered,
    pack_row,
    materialise,
    unpack_row,
)

_LANES = 1 << 14
_MIN_GROUPS_PER_SHARD = 64
# A group is heavy if its size exceeds this fraction of a block's average load per shard.
_HEAVY_SHARE = 1 / 8

# (load, members) for each non-empty shard, sorted by descending load.
PartialAssignment = list[tuple[float, list[int]]]


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    size: Column,
    group: Column,
    order: Column,
    block_groups: int = 16_384,
) -> DataFrame:
    """Add `shard` and `slot`, the row's consecutive zero-based position within its shard.

    Rows with the same `group`, including null, are co-located, so a group larger than the average
    shard gets its own shard. A null or negative `size` counts as 0. Slots are ordered pseudorandomly
    by the hash of `order`, and duplicate rows each get their own slot. The result does not depend on
    partitioning. Existing `shard` and `slot` columns are overwritten. Empty input produces empty
    output.

    Shards and slots are computed from hashes and sizes, so full rows are shuffled only once.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_size = F.greatest(size.cast("long"), F.lit(0))
    packed = pack_row(
        rows, size=row_size, group=F.xxhash64(group), order=F.xxhash64(order)
    )
    join_keys = ["order", "group"]
    key_totals = materialise(
        packed.groupBy(join_keys).agg(
            F.sum("size").alias("size"), F.count("*").alias("n")
        )
    )
    groups = materialise(key_totals.groupBy("group").agg(F.sum("size").alias("size")))
    group_shards = _assign_groups(
        groups, num_shards, max(block_groups, _MIN_GROUPS_PER_SHARD * num_shards)
    )
    with_shard = key_totals.join(
        materialise_lookup(group_shards.select("group", "shard")), "group"
    )
    salt = hash_bucket(math.ceil(_LANES / num_shards), *join_keys)
    first_slots = numbered(
        with_shard, ["shard"], salt, list(map(F.col, join_keys)), weight=F.col("n")
    )

    # The join and the window have the same keys, so they share a shuffle and a sort.
    joined = packed.join(
        first_slots.select(*join_keys, "shard", "position").hint("merge"), join_keys
    )
    duplicate_index = (
        F.row_number().over(Window.partitionBy(join_keys).orderBy(F.lit(0))) - 1
    )
    return unpack_row(
        joined, shard=F.col("shard"), slot=F.col("position") + duplicate_index
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write Parquet to a new `shard=N` partition per shard, with each file sorted by `slot`."""
    file_index = F.floor(F.col("slot") / rows_per_file)
    ordered = sharded.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def partition_by_differencing(
    sizes: Sequence[int], initial_loads: Sequence[float]
) -> np.ndarray:
    """Return the shard index for each item in `sizes`, given each shard's initial load."""
    num_shards = len(initial_loads)
    initial = [(load, [~shard]) for shard, load in enumerate(initial_loads)]
    partials = [[(size, [item])] for item, size in enumerate(sizes)] + [
        _sort_by_load_desc(initial)
    ]
    heap = [
        (-_load_spread(partial, num_shards), tiebreaker, partial)
        for tiebreaker, partial in enumerate(partials)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        merged = _merge_assignments(first, second, num_shards)
        heapq.heappush(heap, (-_load_spread(merged, num_shards), tiebreaker, merged))

    shard_ids = np.empty(len(sizes), np.int32)
    for _, members in heap[0][2]:
        shard_marker, *items = sorted(members)
        shard_ids[items] = ~shard_marker
    return shard_ids


def _sort_by_load_desc(partial: PartialAssignment) -> PartialAssignment:
    return sorted(partial, key=itemgetter(0), reverse=True)


def _load_spread(partial: PartialAssignment, num_shards: int) -> float:
    return partial[0][0] - (partial[-1][0] if len(partial) == num_shards else 0)


def _merge_assignments(
    left: PartialAssignment, right: PartialAssignment, num_shards: int
) -> PartialAssignment:
    """Merge shards in opposite load order, pairing the most loaded with any empty shards first."""
    overlap = max(len(left) + len(right) - num_shards, 0)
    left_split = len(left) - overlap
    right_split = len(right) - overlap
    merged = left[:left_split] + right[:right_split]
    for (left_load, left_members), (right_load, right_members) in zip(
        left[left_split:], reversed(right[right_split:])
    ):
        smaller, larger = sorted((left_members, right_members), key=len)
        larger.extend(smaller)
        merged.append((left_load + right_load, larger))
    return _sort_by_load_desc(merged)


def _assign_groups(groups: DataFrame, num_shards: int, block_groups: int) -> DataFrame:
    """Add `shard` to (group, size) rows. At most an eighth of the groups can be heavy."""
    num_groups, total_size = groups.agg(F.count("*"), F.sum("size")).first()
    num_blocks = math.ceil(num_groups / block_groups) or 1
    loads = np.zeros(num_shards)
    light_groups = groups
    heavy_assignments = groups.limit(0).withColumn("shard", F.lit(0))
    if num_blocks > 1:
        is_heavy = (
            F.col("size")
            > _HEAVY_SHARE * total_size / num_groups * block_groups / num_shards
        )
        heavy_assignments = materialise(
            _assign_groups(groups.filter(is_heavy), num_shards, block_groups)
        )
        for shard, load in heavy_assignments.groupBy("shard").sum("size").collect():
            loads[shard] = load
        light_groups = groups.filter(~is_heavy)
    remaining_size = max((total_size or 0) - loads.sum(), 1)
    load_ratios = (
        np.minimum(loads, _water_filling_level(loads, remaining_size)) / remaining_size
    )

    def assign_block(block: pa.Table) -> pa.Table:
        block = block.select(["group", "size"]).sort_by("group")
        sizes = block["size"].to_pylist()
        initial_loads = (load_ratios * sum(sizes)).tolist()
        return block.append_column(
            "shard", [partition_by_differencing(sizes, initial_loads)]
        )

    by_block = light_groups.withColumn(
        "block", hash_bucket(num_blocks, "group")
    ).groupBy("block")
    return by_block.applyInArrow(
        assign_block, "group long, size long, shard int"
    ).union(heavy_assignments)


def _water_filling_level(loads: np.ndarray, volume: float) -> float:
    """Return the load level reached by distributing `volume` across the least loaded shards."""
    cumulative_loads = np.cumsum(np.sort(loads)) + volume
    return (cumulative_loads / np.arange(1, len(loads) + 1)).min()
