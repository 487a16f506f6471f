"""Maintain the unrounded totals per month, file and route that are used to refresh gold months.

A file is aggregated once per manifest entry, while all of its rows are still in bronze. Its totals
are retained when its trips expire, and are removed only when the file is retracted or reloaded.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import pickup_month
from farelake.operators.gold import aggregate_file_totals, merge_totals
from farelake.plans import manifest
from farelake.schemas import MANIFEST_SCHEMA, TEXT, TIME, schema
from farelake.sources.datasets import Partition, in_months, partition_values
from farelake.sources.frames import create_local_df
from farelake.sources.paths import LakePath
from farelake.sources.warehouse import Warehouse


def add_new_files(warehouse: Warehouse) -> None:
    """Write totals for the files that were loaded or reloaded since the last call."""
    if not warehouse.manifest.exists():
        return
    entries = manifest.read_current_entries(warehouse)
    processed_files = warehouse.totalled_files
    pending_entries = entries.join(
        processed_files.read_or_empty(), MANIFEST_SCHEMA.names, "left_anti"
    )
    if files := manifest.collect_file_names(pending_entries):
        trips = warehouse.bronze_trips.read_or_empty(files)
        warehouse.route_totals.replace_files(aggregate_file_totals(trips), files)
        processed_files.append(pending_entries)


def add_totals_before_load(
    warehouse: Warehouse, raw_trips: DataFrame, files: Collection[str]
) -> None:
    """Write totals from the raw rows of complete files that are not yet loaded into bronze."""
    _ahead_of_bronze_marker_path(warehouse).touch()
    warehouse.route_totals.replace_files(aggregate_file_totals(raw_trips), files)


def recompute_months(warehouse: Warehouse, months: Collection[Partition]) -> None:
    """Recompute totals for `months` from bronze, skipping months with expired trips."""
    add_new_files(warehouse)
    requested_months = create_local_df(warehouse.spark, zip(months), schema(month=TEXT))
    parsed_months = requested_months.withColumn("month", F.col("month").cast(TIME))
    if unexpired_months := partition_values(
        parsed_months.filter(~_has_expired_trips(warehouse)), F.col("month")
    ):
        trips = warehouse.trips().filter(in_months(pickup_month(), unexpired_months))
        loaded_files = manifest.collect_file_names(warehouse.manifest.read())
        warehouse.route_totals.replace_files(
            aggregate_file_totals(trips), loaded_files, unexpired_months
        )


def supplement_with_stored_totals(
    warehouse: Warehouse, computed_totals: DataFrame
) -> DataFrame:
    """Merge route totals computed from trips with stored totals for trips that are unavailable.

    Stored totals are used for months with expired trips, and for files that a stream published
    before they were loaded into bronze.
    """
    if (
        not warehouse.expiries.exists()
        and not _ahead_of_bronze_marker_path(warehouse).exists()
    ):
        return computed_totals
    stored_totals = warehouse.route_totals.read_or_empty()
    is_expired = _has_expired_trips(warehouse)
    loaded_files = manifest.collect_file_names(warehouse.manifest.read_or_empty())
    supplemental_totals = stored_totals.filter(
        is_expired | ~F.col("source_file").isin(loaded_files)
    ).drop("source_file")
    return merge_totals(
        computed_totals.filter(~is_expired).unionByName(supplemental_totals)
    )


def _ahead_of_bronze_marker_path(warehouse: Warehouse) -> LakePath:
    return warehouse.route_totals.folder / "_ahead_of_bronze"


def _has_expired_trips(warehouse: Warehouse) -> Column:
    """Return a predicate that is true when `month` starts before the latest retention cutoff."""
    if not warehouse.expiries.exists():
        return F.lit(False)
    latest_cutoff = (
        warehouse.expiries.read().agg(F.max("cutoff").cast("string")).first()[0]
    )
    return F.col("month") < F.lit(latest_cutoff).cast(TIME)
