from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farelake.plans import corrections, maintenance, publish
from farelake.plans.queries import silver_compaction
from farelake.plans.stages import run_stage, run_incremental_update
from farelake.sources.datasets import Dataset
from tests.lakes import SimulatedCrash, LocalLake, crash_at_move, crash_at_write
from tests.support import (
    FEBRUARY_FILE,
    JANUARY_FILE,
    query_sql_layers,
    collect_sorted_rows,
    trip,
)

JAN, FEB, MAR = (datetime(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> LocalLake:
    """Build a lake from two loads; the second appends to the January and null-month partitions."""
    site = LocalLake(spark, tmp_path_factory.mktemp("lake"))
    site.put_raw(JANUARY_FILE, trip(), trip(None), trip(trip_distance=float("nan")))
    run_stage(site.lake, "all")
    site.put_raw(FEBRUARY_FILE, trip(), trip(None), trip(FEB), trip(MAR))
    run_incremental_update(site.lake)
    return site


@pytest.fixture
def site(original, tmp_path) -> LocalLake:
    return original.copy_to(tmp_path)


def test_repair_is_noop_on_consistent_warehouse(site, original):
    assert collect_sorted_rows(maintenance.repair_months(site.warehouse)) == [
        (None, 2, 2, True, 0),
        (JAN, 3, 3, True, 0),
        (FEB, 1, 1, True, 0),
        (MAR, 1, 1, True, 0),
    ]
    for layer in ("silver_trips", "gold_metrics"):
        assert site.files(layer) == original.files(layer)


def test_repair_rebuilds_only_missing_duplicated_and_modified_partitions(
    site, original
):
    silver = site.warehouse.silver_trips
    gold = site.warehouse.gold_metrics
    modified_df = silver.read([str(FEB)]).withColumn("total_amount", F.lit(99.0))
    silver.replace_partitions(modified_df, [str(FEB)])
    silver.append(silver.read([None]))
    silver.retire_partitions([str(JAN)])
    gold.retire_partitions([str(FEB)])
    gold.append(gold.read([str(JAN)]))

    assert collect_sorted_rows(maintenance.repair_months(site.warehouse)) == [
        (None, 2, 4, False, 0),
        (JAN, 3, 0, False, 1),
        (FEB, 1, 1, False, 1),
        (MAR, 1, 1, True, 0),
    ]
    assert site.contents() == original.contents()
    for layer in ("silver_trips", "gold_metrics"):
        [unchanged_file] = site.files(layer) & original.files(layer)
        assert "2025-03" in str(unchanged_file)


def test_compaction_merges_small_files_idempotently_and_preserves_rows(site, original):
    maintenance.compact_silver(site.warehouse, small_bytes=1)
    assert site.files("silver_trips") == original.files("silver_trips")

    assert collect_sorted_rows(maintenance.compact_silver(site.warehouse)) == [
        (None, 2, 2, 2, 1),
        (JAN, 3, 3, 2, 1),
        (FEB, 1, 1, 1, 1),
        (MAR, 1, 1, 1, 1),
    ]
    assert site.contents() == original.contents()
    compacted_files = site.files("silver_trips")
    maintenance.compact_silver(site.warehouse)
    assert site.files("silver_trips") == compacted_files


def test_export_compaction_produces_one_file_per_month(spark, export):
    monthly_counts = query_sql_layers(
        "SELECT pickup_month, count(*) FROM silver_trips GROUP BY ALL", export
    )
    result_df = silver_compaction(spark, export).drop("files_before")
    assert set(collect_sorted_rows(result_df)) == {
        (month, row_count, row_count, 1) for month, row_count in monthly_counts
    }


def test_incremental_publish_removes_duplicates_left_by_failed_compaction(
    site, original
):
    with crash_at_move(1), pytest.raises(SimulatedCrash):
        maintenance.compact_silver(site.warehouse)
    assert site.contents() != original.contents()
    publish.publish_incremental(site.warehouse)
    assert site.contents() == original.contents()


def test_withdrawal_preserves_other_trips_after_crash_during_partition_swap(site):
    with crash_at_write(2), pytest.raises(SimulatedCrash):
        corrections.withdraw_file(site.warehouse, FEBRUARY_FILE)
    site.warehouse.silver_trips.retire_partitions([str(JAN)])

    corrections.withdraw_file(site.warehouse, FEBRUARY_FILE)

    expected = [(None, 1, 1, True, 0), (JAN, 2, 2, True, 0)]
    assert collect_sorted_rows(maintenance.verify_months(site.warehouse)) == expected


def test_compaction_does_not_shuffle_trips(site, monkeypatch):
    original_write, plans = Dataset._write, []

    def write_spy(dataset, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(dataset, df, *args)

    monkeypatch.setattr(Dataset, "_write", write_spy)
    assert (
        collect_sorted_rows(maintenance.compact_silver(site.warehouse), "files_after")
        == [(1,)] * 4
    )
    assert ["Exchange" in plan for plan in plans if "trip_id" in plan] == [False, False]
