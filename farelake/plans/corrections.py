"""Corrections to loaded data: withdraw a file, readmit it, or reload a corrected version.

Silver has no lineage column, but a trip's id is derived from its bronze row. Rows are therefore
deleted from silver before bronze, so that a restarted job can still identify the rows to delete.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import pickup_month
from farelake.operators.bronze import deduplicate_trips_with_id
from farelake.operators.matching import in_parts_with, with_known, with_part
from farelake.operators.silver import clean_trips
from farelake.plans import ingest, manifest, publish, totals
from farelake.schemas import RAW_TRIP_SCHEMA
from farelake.scratch import materialize
from farelake.sources.datasets import partition_values
from farelake.sources.paths import LakePath
from farelake.sources.trip_files import TripFolder
from farelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def withdraw_file(warehouse: Warehouse, name: str) -> bool:
    """Remove a file from every layer and block future loads. Returns False if it has no stored rows."""
    in_bronze = name in warehouse.bronze_trips.partitions()
    if not in_bronze and not warehouse.route_totals.months_of([name]):
        return False
    totals.add_new_files(warehouse)
    manifest.block_file(warehouse, name)
    if in_bronze:
        _remove_from_silver(warehouse, warehouse.bronze_trips.read([name]))
    in_totals = publish.retract_files(warehouse, [name])
    warehouse.bronze_trips.retire_partitions([name])
    log.info("withdrew %s", name)
    return in_bronze or in_totals


def readmit_file(warehouse: Warehouse, folder: LakePath, name: str) -> bool:
    """Unblock a file and publish its current version in `folder`. Returns False if none was loaded."""
    withdrawn_entries = warehouse.withdrawn_files.read_or_empty().filter(
        F.col("source_file") == name
    )
    if not withdrawn_entries.isEmpty():
        if name in warehouse.bronze_trips.partitions():
            withdraw_file(warehouse, name)
        manifest.unblock_file(warehouse, name)
    loaded = ingest.load_trips(warehouse, folder, only=[name])
    if warehouse.silver_trips.exists():
        publish.publish_incremental(warehouse)
    log.info("readmitted %s", name)
    return bool(loaded)


def reload_files(
    warehouse: Warehouse, folder: LakePath, names: Collection[str] | None = None
) -> DataFrame:
    """Replace loaded files in every stored layer with the files of the same names in `folder`.

    Files that were never loaded are left to a normal load. Returns each row of either version with
    its `change`: `kept`, `deleted` or `inserted`. Unchanged rows retain their load timestamp.
    """
    files = TripFolder(folder)
    files_to_reload = manifest.get_registered_files(
        warehouse, files.names() if names is None else names
    )
    old_df = warehouse.bronze_trips.read(files_to_reload)
    changes = materialize(
        _diff_rows(old_df, deduplicate_trips_with_id(files.read(files_to_reload)))
    )
    if files_to_reload:
        is_deleted = F.col("change") == "deleted"
        totals.add_new_files(warehouse)
        _remove_from_silver(warehouse, changes.filter(is_deleted))
        warehouse.bronze_trips.replace_partitions(
            changes.filter(~is_deleted), files_to_reload
        )
        manifest.refresh_processed_at(warehouse, files_to_reload)
        if warehouse.silver_trips.exists():
            publish.publish_incremental(warehouse)
    log.info("reloaded %d files", len(files_to_reload))
    return changes


def _diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    joined_df = old_df.alias("old").join(new_df.alias("new"), "raw_trip_id", "full")
    change_type = (
        F.when(F.col("new.source_file").isNull(), "deleted")
        .when(F.col("old.source_file").isNull(), "inserted")
        .otherwise("kept")
    )
    return joined_df.select(
        *[
            F.coalesce(f"new.{name}", f"old.{name}").alias(name)
            for name in RAW_TRIP_SCHEMA.names
        ],
        F.coalesce("old.load_timestamp", F.localtimestamp()).alias("load_timestamp"),
        "raw_trip_id",
        change_type.alias("change"),
    )


def _remove_from_silver(warehouse: Warehouse, bronze_rows: DataFrame) -> None:
    """Delete the given rows from silver by rewriting the files that contain them.

    Trips are joined only for files that contain both deleted and retained rows.
    """
    publish.recover_silver(warehouse)
    if not warehouse.silver_trips.exists():
        return
    if months := partition_values(bronze_rows, pickup_month()):
        silver = warehouse.silver_trips
        trips_to_delete = clean_trips(bronze_rows)
        affected_parts = silver.parts_of(
            in_parts_with(silver.read(months), trips_to_delete, "trip_id")
        )
        trips = with_known(
            with_part(silver.scan(affected_parts)), trips_to_delete, "trip_id", "part"
        )
        with publish.rewriting_silver(warehouse, months):
            silver.replace_parts(trips.filter(~F.col("known")), affected_parts)
