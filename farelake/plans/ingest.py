"""Incremental bronze ingestion. Cost scales with the new files, not with the data already stored."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.bronze import (
    deduplicate_lookup_with_id,
    with_load_timestamp,
    prepare_trips_for_write,
)
from farelake.operators.quality import counters_by_file, within_thresholds
from farelake.plans import manifest
from farelake.plans.screening import run_on_readable_files
from farelake.schemas import LOOKUP_FILE
from farelake.scratch import checkpoint
from farelake.sources.lookup_csv import read_lookup_by_header
from farelake.sources.paths import LakePath
from farelake.sources.trip_files import TripFolder
from farelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def write_bronze_trips(
    warehouse: Warehouse, rows: DataFrame, files: Collection[str]
) -> None:
    """Overwrite the bronze partitions of `files` with the given raw rows."""
    trips = with_load_timestamp(prepare_trips_for_write(rows))
    warehouse.bronze_trips.replace_partitions(trips, files, gather=False)


def store_files(
    warehouse: Warehouse, rows: DataFrame, pending: Collection[str]
) -> list[str]:
    """Write the raw rows of whole pending files, then register the non-empty files in the manifest.

    Row ids include the file name, so upserting a file by id amounts to overwriting its partition. A
    load that fails before the manifest write can therefore be retried without creating duplicates.
    """
    write_bronze_trips(warehouse, rows, pending)
    loaded = sorted(warehouse.bronze_trips.partitions().keys() & pending)
    manifest.register_files(warehouse, loaded)
    log.info("bronze: loaded %d files", len(loaded))
    return loaded


def load_trips(
    warehouse: Warehouse, folder: LakePath, only: Collection[str] | None = None
) -> list[str]:
    """Load the trip files in `folder` that are not yet in the manifest, and return their names.

    Files are conformed to a common schema and then deduplicated. Unreadable files are quarantined.
    If `only` is given, all other file names are ignored.
    """
    files = TripFolder(folder)
    names = files.matching() if only is None else only
    pending = files.complete(manifest.get_pending_files(warehouse, names))
    if not pending and warehouse.bronze_trips.exists():
        log.info("bronze: no new file")
        return []
    return run_on_readable_files(
        warehouse, files, pending, partial(store_files, warehouse)
    )


def load_rows(warehouse: Warehouse, rows: DataFrame) -> list[str]:
    """Like `load_trips`, but for whole files passed as one DataFrame with a `source_file` column."""
    names = manifest.collect_file_names(rows.select("source_file").distinct())
    pending = manifest.get_pending_files(warehouse, names)
    if pending != names:
        rows = rows.filter(F.col("source_file").isin(pending))
    return store_files(warehouse, rows, pending)


def load_trips_with_quality_gate(
    warehouse: Warehouse,
    folder: LakePath,
    zones: DataFrame | None = None,
    exempt_files: Collection[str] = (),
) -> DataFrame:
    """Like `load_trips`, but quarantine the entire file if it fails a quality threshold.

    Returns each candidate's counters and whether it was `accepted`. Pickup ids are looked up in
    `zones`, which defaults to the silver lookup. Other loads skip rejected files. Each call
    revalidates them until the file or the lookup is corrected, or the file is in `exempt_files`.
    """
    files = TripFolder(folder)
    candidates = files.complete(
        manifest.get_unloaded_files(warehouse, files.matching())
    )
    zones = warehouse.zones() if zones is None else zones
    is_accepted = within_thresholds() | F.col("source_file").isin(list(exempt_files))

    def validate_and_store(rows: DataFrame, readable_files: list[str]) -> DataFrame:
        results = checkpoint(
            counters_by_file(rows, zones).withColumn("accepted", is_accepted)
        )
        accepted = manifest.collect_file_names(results.filter("accepted"))
        rejected = sorted(set(readable_files) - set(accepted))
        warehouse.rejected_files.replace_partitions(
            files.read(rejected), candidates, gather=False
        )
        store_files(warehouse, files.read(accepted), accepted)
        return results

    return run_on_readable_files(warehouse, files, candidates, validate_and_store)


def write_bronze_lookup(warehouse: Warehouse, records: DataFrame) -> None:
    """Overwrite the bronze lookup with the given records."""
    warehouse.bronze_lookup.replace(
        with_load_timestamp(deduplicate_lookup_with_id(records))
    )


def load_lookup(warehouse: Warehouse, raw: LakePath, **csv_options: str) -> None:
    """Overwrite the bronze lookup with the CSV file in `raw`, unless its header is missing a column."""
    write_bronze_lookup(
        warehouse, read_lookup_by_header(raw / LOOKUP_FILE, **csv_options)
    )
