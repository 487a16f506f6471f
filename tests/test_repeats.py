"""Tests that large loads shuffle only duplicate candidates without changing the stored rows."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from farelake.operators import bronze, repeats
from farelake.plans import ingest
from tests.costs import measured
from tests.support import (
    FEBRUARY_FILE,
    JANUARY_FILE,
    collect_sorted_rows,
    trip,
    make_random_trips_df,
)


@pytest.fixture
def large_loads(monkeypatch):
    monkeypatch.setattr(bronze, "_LARGE_LOAD_ROWS", 1)
    monkeypatch.setattr(bronze, "_ROWS_PER_PROBE", 10)


def test_large_load_shuffles_about_one_fingerprint_per_trip(spark, site, large_loads):
    trips_df = make_random_trips_df(spark, 10_000)
    with measured(spark) as metrics:
        ingest.load_rows(
            site.warehouse, trips_df.union(trips_df.filter("pulocationid < 4"))
        )
    assert site.warehouse.trips().count() == 10_000
    assert 8 < metrics.shuffled / 10_000 < 25


@pytest.mark.parametrize("copies", [1, 2], ids=["few repeats", "all repeated"])
def test_large_load_deduplicates_by_id_and_preserves_values(site, large_loads, copies):
    base_trips = [trip(datetime(2025, 1, 1) + timedelta(minutes=n)) for n in range(200)]
    edge_case_trips = [
        trip(tip_amount=tip) for tip in (0.0, -0.0, float("nan"), float("nan"), None)
    ]
    colliding_trips = [
        trip("2025-01-20 08:00", store_and_fwd_flag=flag) for flag in (None, "NULL")
    ]
    undated_trips = [
        trip(None, pulocationid=None, fare_amount=fare) for fare in (1.0, 1.0, 2.0)
    ]
    unique_trips = [trip("2025-01-21 08:00", tip_amount=-0.0, store_and_fwd_flag=None)]
    site.put_raw(
        JANUARY_FILE,
        *base_trips * copies,
        *base_trips[:3],
        *edge_case_trips,
        *colliding_trips,
        *undated_trips,
        *unique_trips,
    )
    site.put_raw(FEBRUARY_FILE, *base_trips[:10])
    ingest.load_trips(site.warehouse, site.lake.raw)

    stored_df = site.warehouse.trips()
    expected_ids = collect_sorted_rows(
        bronze.deduplicate_trips_with_id(site.lake.raw_trips()), "raw_trip_id"
    )
    rehashed_df = bronze.deduplicate_trips_with_id(
        stored_df.drop("raw_trip_id", "load_timestamp")
    )
    assert len(expected_ids) == 200 + 4 + 1 + 2 + 1 + 10
    assert (
        collect_sorted_rows(stored_df, "raw_trip_id")
        == collect_sorted_rows(rehashed_df, "raw_trip_id")
        == expected_ids
    )


@pytest.mark.parametrize("repeated", [0, 100])
def test_undersized_filter_finds_all_duplicates_and_preserves_rows(
    spark, monkeypatch, repeated
):
    monkeypatch.setattr(repeats, "_MOST_WORDS", 7)
    df = (
        spark.range(2000)
        .union(spark.range(repeated))
        .withColumn("id", F.nullif("id", F.lit(5)))
    )
    candidates_df, unique_df = repeats.split_duplicate_candidates(df, ["id"], 2000)
    assert collect_sorted_rows(candidates_df.union(unique_df)) == collect_sorted_rows(
        df
    )
    assert unique_df.intersect(
        df.groupBy("id").count().filter("count > 1").drop("count")
    ).isEmpty()
    assert candidates_df.count() <= 6 * repeated


@pytest.mark.parametrize(("repeated", "words"), [(1000, 2**20), (100, 1)])
def test_split_is_skipped_when_most_rows_are_duplicate_candidates(
    spark, monkeypatch, repeated, words
):
    monkeypatch.setattr(repeats, "_MOST_WORDS", words)
    df = spark.range(2000).union(spark.range(repeated))
    assert repeats.split_duplicate_candidates(df, ["id"], 2000 + repeated) is None
