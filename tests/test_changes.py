"""Test that successive warehouse operations preserve each other's results."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from farelake.plans import checks, corrections, maintenance, release, zone_history
from farelake.plans.retention import expire_trips
from farelake.plans.stages import run_stage, run_incremental_update
from farelake.schemas import LOOKUP_SCHEMA, PICKUP
from farelake.sources.frames import create_local_df
from tests.lakes import SimulatedCrash, LocalLake, crash_at_write
from tests.support import (
    FEBRUARY_FILE,
    JANUARY_FILE,
    MARCH_FILE,
    collect_sorted_rows,
    trip,
    make_trips_df,
)

JAN = datetime(2025, 1, 1)
FEB = datetime(2025, 2, 1)


@pytest.fixture(scope="module")
def built_once(spark, tmp_path_factory) -> LocalLake:
    local_lake = LocalLake(spark, tmp_path_factory.mktemp("lake"))
    local_lake.put_raw(JANUARY_FILE, trip(total_amount=1000.0))
    local_lake.put_raw(
        FEBRUARY_FILE,
        trip(),
        trip(None),
        trip("2025-02-05 08:00"),
        trip("2025-02-20 08:00"),
    )
    run_stage(local_lake.lake, "all")
    return local_lake


@pytest.fixture
def built(built_once, tmp_path) -> LocalLake:
    return built_once.copy_to(tmp_path / "lake")


def get_gold_revenues(local_lake: LocalLake) -> list[float]:
    return [row[4] for row in local_lake.gold()]


def test_gold_retains_expired_trips_after_late_data_rebuilds_and_repairs(built):
    cutoff = datetime(2025, 2, 10)
    files_before = built.files("gold_metrics"), built.files("manifest")
    with crash_at_write(3), pytest.raises(SimulatedCrash):
        expire_trips(built.warehouse, cutoff)
    assert collect_sorted_rows(expire_trips(built.warehouse, cutoff)) == [
        (JAN, 2),
        (FEB, 1),
    ]
    retained_pickups = [(None,), (datetime(2025, 2, 20, 8),)]
    assert collect_sorted_rows(built.warehouse.trips(), PICKUP) == retained_pickups
    assert (
        collect_sorted_rows(built.warehouse.silver_trips.read(), "pickup_datetime")
        == retained_pickups
    )
    assert (built.files("gold_metrics"), built.files("manifest")) == files_before
    assert collect_sorted_rows(expire_trips(built.warehouse, cutoff)) == []

    built.put_raw(MARCH_FILE, trip(total_amount=1.0))
    assert sorted(run_incremental_update(built.lake)) == collect_sorted_rows(
        checks.check_quality(built.warehouse)
    )
    assert get_gold_revenues(built) == [1011, 20]
    run_stage(built.lake, "all")
    assert (
        maintenance.repair_months(built.warehouse)
        .filter("wrong_gold_rows > 0")
        .isEmpty()
    )
    assert corrections.withdraw_file(built.warehouse, JANUARY_FILE)
    assert get_gold_revenues(built) == [11, 20]


def test_published_files_and_declaration_are_readable_without_spark(built):
    month_columns = {
        "gold/taxi_metrics": "month",
        "silver/yellow_taxi_clean": "pickup_month",
    }
    for table_dir, column in month_columns.items():
        assert pq.read_table(built.base / table_dir).schema.field(
            column
        ).type == pa.timestamp("us")
    entries_df = release.release_product(built.warehouse)
    declaration = json.loads((built.base / "product/declaration.json").read_text())
    assert declaration["entries"] == [row.asDict() for row in entries_df.collect()]
    assert {
        "purpose",
        "sources",
        "refresh_frequency",
        "known_limitations",
    } < declaration.keys()
    values = {entry["name"]: entry["current_value"] for entry in declaration["entries"]}
    assert len(values) == 26
    assert [values[name] for name in ("trip_id", "pickup_month", "month")] == [5, 4, 2]
    assert values["invalid_records_silver"] == 1


def test_schema_checks_pass_when_all_trip_timestamps_are_null(site):
    site.put_raw(JANUARY_FILE, trip(None))
    run_stage(site.lake, "all")
    assert (
        collect_sorted_rows(checks.check_schemas(site.warehouse), "status")
        == [("ok",)] * 22
    )


def test_trips_join_to_zone_version_effective_at_pickup(spark, site):
    def apply_snapshot(
        effective_from: datetime | None, *zones: tuple[str, str | None]
    ) -> None:
        snapshot_df = create_local_df(
            spark, [(id_, None, name, None) for id_, name in zones], LOOKUP_SCHEMA
        )
        zone_history.update_zone_history(site.warehouse, snapshot_df, effective_from)

    apply_snapshot(None, ("1", "Quay"), ("2", None), ("x", "Nowhere"))
    apply_snapshot(JAN, ("1", "Pier"), ("002", None))
    apply_snapshot(JAN, ("1", " Pier"), ("2", None))
    apply_snapshot(FEB, ("1", "Quay"), ("2", None))
    with pytest.raises(ValueError):
        apply_snapshot(JAN, ("1", "Dock"))

    trips_df = make_trips_df(
        spark, map(trip, ["2024-12-31 23:59", JAN, "2025-01-31 23:59", FEB])
    )
    aggregated_df = zone_history.aggregate_trips_by_zone_version(
        site.warehouse.zone_history.read(), trips_df
    )
    assert collect_sorted_rows(aggregated_df.drop("borough", "service_zone")) == [
        (1, "Pier", JAN, FEB, 2, 20.0),
        (1, "Quay", None, JAN, 1, 10.0),
        (1, "Quay", FEB, None, 1, 10.0),
        (2, None, None, None, 0, 0.0),
    ]
