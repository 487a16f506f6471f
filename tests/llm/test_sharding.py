import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake.llm import queries, tables
from farelake.llm.sharding import assign_shards, partition_by_differencing, write_shards
from farelake.schemas import LONG, schema
from farelake.sources.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    planned_as_large,
    read_sample_rows,
    count_shuffled_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def loads_after_assignment(sizes: list[int], loads: list[int]) -> list[int]:
    return (
        np.bincount(partition_by_differencing(sizes, loads), sizes, len(loads)) + loads
    ).tolist()


def assert_intact_groups_and_contiguous_slots(assignments: list[tuple]) -> None:
    """Assert one shard per group and contiguous slots from 0, given (group, shard, slot) tuples."""
    assert len({row[:2] for row in assignments}) == len({row[0] for row in assignments})
    slots_by_shard = defaultdict(list)
    for _, shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def shard_by_text(documents_df, num_shards: int):
    text = F.col("text")
    return assign_shards(
        documents_df, num_shards, size=F.length(text), group=text, order=F.col("doc_id")
    )


def test_partition_by_differencing_matches_known_results():
    assert sorted(loads_after_assignment([8, 7, 6, 5, 4], [0, 0])) == [14, 16]
    assert sorted(loads_after_assignment([5, 5, 5, 4, 4, 3, 3, 1], [0, 0, 0])) == [
        9,
        10,
        11,
    ]
    assert loads_after_assignment([1] * 9, [5, 0, 1]) == [5, 5, 5]


@pytest.mark.parametrize("giant", [0, 120_000, 5_000_000])
def test_balances_skewed_groups_with_multiple_blocks(spark, giant):
    rng = random.Random(giant)
    rows = [(n, n, int(rng.lognormvariate(4, 1.5))) for n in range(4000)]
    rows += [(4000 + n, None, giant // 2000) for n in range(2000)]
    df = create_local_df(spark, rows, schema(id=LONG, key=LONG, bytes=LONG))
    shard_kwargs = {"size": F.col("bytes"), "group": F.col("key"), "order": F.col("id")}
    assignments = collect_sorted_rows(
        assign_shards(df, 4, block_groups=256, **shard_kwargs)
    )

    assert [row[:3] for row in assignments] == rows
    assert_intact_groups_and_contiguous_slots(
        [(key, shard, slot) for _, key, _, shard, slot in assignments]
    )
    loads = Counter()
    for _, _, size, shard, _ in assignments:
        loads[shard] += size
    balanced_loads = [load for load in loads.values() if load != giant]
    assert len(balanced_loads) >= 3
    assert max(balanced_loads) - min(balanced_loads) <= 0.001 * max(balanced_loads)


def test_edge_case_assignments_are_independent_of_input_partitioning(spark, tmp_path):
    base_df = documents_from_texts(spark, EDGE_CASE_TEXTS + ["long " * 400_000])
    documents_df = with_conflicting_columns(base_df.union(base_df)).withColumn(
        "Shard", F.lit("old")
    )
    sharded_df = shard_by_text(documents_df, 3)
    assert sharded_df.columns == [*documents_df.columns[:-1], "shard", "slot"]
    assert_intact_groups_and_contiguous_slots(
        collect_sorted_rows(sharded_df, "text", "shard", "slot")
    )
    assert collect_sorted_rows(
        shard_by_text(documents_df.repartition(5), 3)
    ) == collect_sorted_rows(sharded_df)

    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.rglob("part-*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == documents_df.count()
    assert all(slots == sorted(slots) for slots in slots_per_file)


def test_full_rows_are_shuffled_once_when_broadcast_is_disabled(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    with planned_as_large(spark):
        sharded_df = shard_by_text(
            documents_from_texts(spark, [f"text {n % 70}" for n in range(100)]), 4
        )
        assert count_shuffled_rows(sharded_df, "row") == 100


def test_empty_input_returns_no_rows(spark):
    assert shard_by_text(documents_from_texts(spark, []), 8).collect() == []


def test_sample_shard_sizes_are_balanced(spark, sample_export):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample_export, "documents")
    }
    assignments = queries.balanced_shards(spark, sample_export).collect()
    loads = Counter()
    assert sorted(row[:3] for row in assignments) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_intact_groups_and_contiguous_slots(
        [(texts[r.doc_id], r.shard, r.slot) for r in assignments]
    )
    for row in assignments:
        loads[row.shard] += row.size
    assert sorted(loads) == list(range(8))
    assert max(loads.values()) - min(loads.values()) <= 20
