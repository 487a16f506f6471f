import pytest
from pyspark.sql import functions as F

from farelake.llm import tables
from farelake.llm.sieve import BloomFilter
from farelake.llm.tables import DocumentLookup, null_safe_join
from farelake.schemas import INT, TEXT, schema
from farelake.sources.frames import create_local_df
from tests.llm.corpus import (
    documents_from_rows,
    get_executed_plan,
    planned_as_large,
    count_shuffled_rows,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("ids", [[], [None, -1, 3, 3, 500, *range(0, 100, 7)]])
def test_lookup_too_large_to_broadcast_matches_null_safe_join(spark, monkeypatch, ids):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    documents_df = documents_from_rows(
        spark, [(id_, "text", None) for id_ in [None, None, 3, 2**62, *range(100)]]
    )
    lookup_df = create_local_df(
        spark, [(id_, "found") for id_ in ids], schema(doc_id=INT, note=TEXT)
    )
    lookup = DocumentLookup(lookup_df, ["doc_id"])
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected_df = null_safe_join(documents_df, lookup_df, ["doc_id"], how)
        assert collect_sorted_rows(
            lookup.joined_to(documents_df, how)
        ) == collect_sorted_rows(expected_df)


def test_unmatched_documents_bypass_shuffle(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 8192)
    documents_df = spark.range(100_000).withColumn("text", F.col("id").cast("string"))
    with planned_as_large(spark):
        unmatched_df = DocumentLookup(spark.range(0, 100_000, 25), ["id"]).joined_to(
            documents_df, "left_anti"
        )
        assert 4000 <= count_shuffled_rows(unmatched_df, "text") <= 5000
    assert unmatched_df.count() == 96_000
    assert not any(
        node in get_executed_plan(unmatched_df) for node in ("Python", "Arrow")
    )


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    bloom_filter = BloomFilter(spark.range(20_000), 20_000, max_bytes=4096)
    candidates_df, unmatched_df = bloom_filter.split(spark.range(40_000))
    assert unmatched_df.agg(F.min("id")).first()[0] >= 20_000
    assert candidates_df.count() + unmatched_df.count() == 40_000
