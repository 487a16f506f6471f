"""Tests that deleting trips rewrites only the data files that contain them."""

from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from farelake.operators import bronze
from farelake.operators.silver import clean_trips
from farelake.plans import corrections, ingest
from farelake.plans.retention import expire_trips
from farelake.plans.stages import run_incremental_update
from tests.support import (
    FEBRUARY_FILE,
    JANUARY_FILE,
    MARCH_FILE,
    collect_sorted_rows,
    trip,
    make_trips_df,
    make_random_trips_df,
)


def test_expiring_late_arriving_trips_rewrites_few_rows(spark, site, monkeypatch):
    monkeypatch.setattr(bronze, "_LARGE_LOAD_ROWS", 1)
    monkeypatch.setattr(bronze, "_ROWS_PER_PROBE", 10)
    retained_df = make_random_trips_df(spark, 2000).union(
        make_trips_df(spark, [trip(None), trip(), trip()])
    )
    late_df = make_trips_df(
        spark, map(trip, ["2011-03-01 08:00", *["2024-12-31 23:59"] * 2])
    )
    site.put_raw(
        JANUARY_FILE, *[row.asDict() for row in retained_df.union(late_df).collect()]
    )
    run_incremental_update(site.lake)
    bronze_dir = site.base / "bronze/yellow_taxi_raw"
    files_before = set(bronze_dir.rglob("part-*"))

    expired_counts_df = expire_trips(site.warehouse, datetime(2025, 1, 1))

    assert collect_sorted_rows(expired_counts_df) == [
        (datetime(2011, 3, 1), 1),
        (datetime(2024, 12, 1), 1),
    ]
    expected_ids = collect_sorted_rows(
        bronze.deduplicate_trips_with_id(retained_df), "raw_trip_id"
    )
    assert collect_sorted_rows(site.warehouse.trips(), "raw_trip_id") == expected_ids
    rewritten_files = set(bronze_dir.rglob("part-*")) - files_before
    assert sum(pq.read_metadata(file).num_rows for file in rewritten_files) < 20


def test_withdrawal_preserves_other_files_in_affected_partitions(site):
    site.put_raw(JANUARY_FILE, trip(), trip(None))
    run_incremental_update(site.lake)
    files_before = site.files("silver_trips")
    site.put_raw(FEBRUARY_FILE, trip(), trip(None), trip("2025-02-05 08:00"))
    site.put_raw(MARCH_FILE, trip(), trip("2025-03-05 08:00"))
    new_trips_df = site.warehouse.bronze_trips.read(
        ingest.load_trips(site.warehouse, site.lake.raw)
    )
    site.warehouse.silver_trips.append(clean_trips(new_trips_df).coalesce(1))

    assert corrections.withdraw_file(site.warehouse, FEBRUARY_FILE)

    assert files_before < site.files("silver_trips")
    remaining_rows = collect_sorted_rows(site.warehouse.silver_trips.read())
    assert len(remaining_rows) == 4
    assert remaining_rows == collect_sorted_rows(clean_trips(site.warehouse.trips()))
