"""Run individual pipeline stages in isolation.

Each function builds its stage's input from the source rows in a new warehouse in the shared
scratch directory, runs the stage there and returns its output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.silver import clean_trips, clean_zones
from farelake.overlap import run_concurrently
from farelake.plans import checks, ingest, maintenance, publish
from farelake.scratch import new_scratch_path
from farelake.sources.inputs import Data, Source, open_source
from farelake.sources.warehouse import Warehouse


def _open_source_and_scratch_warehouse(
    spark: SparkSession, data: Data
) -> tuple[Source, Warehouse]:
    return open_source(spark, data), Warehouse(new_scratch_path(spark, "warehouse"))


def _build_through_silver(source: Source, warehouse: Warehouse) -> Warehouse:
    ingest.load_rows(warehouse, source.raw_trips())
    publish.rebuild_silver_trips(warehouse)
    return warehouse


def _build_silver_trips_only(source: Source, warehouse: Warehouse) -> None:
    """Write only silver trips, for stages that do not read bronze."""
    trips = clean_trips(source.raw_trips())
    warehouse.silver_trips.replace(trips.hint("rebalance", "pickup_month"))


def _build_with_zones(
    source: Source, warehouse: Warehouse, write_trips: Callable
) -> Warehouse:
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.silver_lookup.replace(clean_zones(source.lookup_records())),
        lambda: write_trips(source, warehouse),
    )
    return warehouse


def _build_through_gold(source: Source, warehouse: Warehouse) -> Warehouse:
    publish.rebuild_gold(_build_with_zones(source, warehouse, _build_silver_trips_only))
    return warehouse


def silver_lookup_build(spark: SparkSession, data: Data) -> DataFrame:
    """Build the standardised zone lookup from the bronze lookup."""
    source, warehouse = _open_source_and_scratch_warehouse(spark, data)
    ingest.write_bronze_lookup(warehouse, source.lookup_records())
    publish.rebuild_silver_lookup(warehouse)
    return warehouse.zones()


def silver_trips_build(spark: SparkSession, data: Data) -> DataFrame:
    """Build cleaned trips with validity flags from bronze."""
    return _build_through_silver(
        *_open_source_and_scratch_warehouse(spark, data)
    ).silver_trips.read()


def gold_metrics_build(spark: SparkSession, data: Data) -> DataFrame:
    """Build the main data product from silver: metrics per month and zone pair."""
    return _build_through_gold(*_open_source_and_scratch_warehouse(spark, data)).gold()


def quality_report(spark: SparkSession, data: Data) -> DataFrame:
    """Check the four bronze and silver quality metrics against their thresholds."""
    return checks.check_quality(
        _build_with_zones(
            *_open_source_and_scratch_warehouse(spark, data), _build_through_silver
        )
    )


def product_schema_check(spark: SparkSession, data: Data) -> DataFrame:
    """Validate the three published datasets against their declared schemas."""
    return checks.check_schemas(
        _build_through_gold(*_open_source_and_scratch_warehouse(spark, data))
    )


def invalid_trip_quarantine(spark: SparkSession, data: Data) -> DataFrame:
    """Quarantine trips that fail validation and return them with the failure reasons."""
    source, warehouse = _open_source_and_scratch_warehouse(spark, data)
    quarantined = checks.quarantine_invalid_trips(warehouse, source.trips())
    return quarantined.select("raw_trip_id", "source_file", "reason", "rules_broken")


def silver_compaction(spark: SparkSession, data: Data) -> DataFrame:
    """Return row and file counts for each silver month, before and after compaction."""
    return maintenance.compact_silver(
        _build_through_silver(*_open_source_and_scratch_warehouse(spark, data))
    )
