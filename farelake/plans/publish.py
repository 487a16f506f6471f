"""Build silver and gold, either as a full rebuild or incrementally from new files."""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import functions as F

from farelake.functions.trips import pickup_month
from farelake.operators.gold import (
    gold_from_totals,
    merge_totals,
    aggregate_silver_totals,
)
from farelake.operators.matching import pickup_spans, with_known, within_spans
from farelake.operators.silver import clean_trips, clean_zones
from farelake.overlap import run_concurrently
from farelake.plans import totals
from farelake.plans.manifest import collect_file_names
from farelake.schemas import MANIFEST_SCHEMA
from farelake.sources.datasets import Partition, in_months, partition_values
from farelake.sources.frames import create_local_df
from farelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild_silver_lookup(warehouse: Warehouse) -> None:
    """Rebuild the silver lookup. Gold is considered stale until it is rebuilt."""
    zones = clean_zones(warehouse.bronze_lookup.read())
    warehouse.published_files.retire()
    warehouse.silver_lookup.replace(zones)


def rebuild_silver_trips(warehouse: Warehouse) -> None:
    """Rebuild silver trips from all of bronze.

    No shuffle is needed: each task reads part of a monthly file, so it writes to few partitions.
    """
    warehouse.silver_trips.replace(clean_trips(warehouse.trips()))
    log.info("silver: rebuilt")


def rebuild_silver(warehouse: Warehouse) -> None:
    """Rebuild both silver datasets."""
    warehouse.published_files.retire()
    run_concurrently(
        warehouse.spark,
        lambda: rebuild_silver_lookup(warehouse),
        lambda: rebuild_silver_trips(warehouse),
    )


def rebuild_gold(warehouse: Warehouse) -> None:
    """Rebuild gold from all of silver, plus the trips that remain only in the stored totals."""
    all_totals = totals.supplement_with_stored_totals(
        warehouse, aggregate_silver_totals(warehouse.silver_trips.read())
    )
    warehouse.gold_metrics.replace(gold_from_totals(all_totals, warehouse.zones()))
    log.info("gold: rebuilt")


def rebuild_all(warehouse: Warehouse) -> None:
    """Rebuild silver and gold, and mark their source files as published."""
    entries = warehouse.manifest.read()
    run_concurrently(
        warehouse.spark,
        lambda: rebuild_silver(warehouse),
        lambda: totals.add_new_files(warehouse),
    )
    rebuild_gold(warehouse)
    warehouse.months_in_rewrite.retire()
    warehouse.published_files.append(entries)


def merge_into_silver(warehouse: Warehouse, files: Collection[str]) -> None:
    """Insert the trips from `files` whose ids are not yet in silver.

    A trip's id includes its pickup time, so only existing trips in the same time ranges are compared.
    As in a rebuild, new trips are written without repartitioning.
    """
    batch = warehouse.bronze_trips.read(files)
    if files and (spans := pickup_spans(batch)):
        existing_df = warehouse.silver_trips.read_or_empty(spans)
        candidates_df = existing_df.filter(within_spans("pickup_datetime", spans))
        trips = with_known(
            clean_trips(batch, "source_file"), candidates_df, "trip_id", "source_file"
        )
        warehouse.silver_trips.append(trips.filter(~F.col("known")))


def refresh_silver(warehouse: Warehouse, months: Collection[Partition]) -> None:
    """Recompute the given months with a full scan of bronze, since any file may contain their trips."""
    if months:
        trips = warehouse.trips().filter(in_months(pickup_month(), months))
        warehouse.silver_trips.replace_partitions(
            clean_trips(trips), months, gather=False
        )
    log.info("silver: refreshed %d months", len(months))


def refresh_gold(warehouse: Warehouse, months: Collection[Partition]) -> None:
    """Recompute the given months from their stored totals, without reading trips or other months."""
    if months:
        merged_totals = merge_totals(warehouse.route_totals.read_or_empty(months))
        gold_df = gold_from_totals(merged_totals, warehouse.zones())
        warehouse.gold_metrics.replace_partitions(gold_df, months, gather=False)
    log.info("gold: refreshed %d months", len(months))


def retract_files(warehouse: Warehouse, files: Collection[str]) -> bool:
    """Remove the files' trips from the totals and gold. Returns False if they contributed nothing."""
    removed = warehouse.route_totals.remove_files(files)
    if warehouse.gold_metrics.exists():
        refresh_gold(warehouse, warehouse.route_totals.months_of(files))
    return removed


@contextmanager
def rewriting_silver(
    warehouse: Warehouse, months: Collection[Partition]
) -> Iterator[None]:
    """Make an in-place rewrite of silver month partitions recoverable.

    Files are swapped one folder at a time, so a crash can leave a month incomplete and its input
    lost. The months are logged beforehand so that `recover_silver` can rebuild them from bronze.
    """
    rewrite_log = warehouse.months_in_rewrite
    rewrite_log.append(
        create_local_df(warehouse.spark, zip(months), rewrite_log.schema)
    )
    yield
    rewrite_log.retire()


def recover_silver(warehouse: Warehouse) -> None:
    """Rebuild the months affected by an interrupted rewrite, if there was one."""
    rewrite_log = warehouse.months_in_rewrite
    if rewrite_log.exists():
        months = partition_values(rewrite_log.read(), F.col("month"))
        refresh_silver(warehouse, months)
        rewrite_log.retire()


def publish_incremental(warehouse: Warehouse) -> list[Partition]:
    """Incrementally produce the same result as `rebuild_all`. Returns the rewritten gold months.

    Pending work is derived from the manifest entries not yet marked as published, and that marker
    is written last. The result therefore does not depend on which run loaded a file or where an
    earlier run failed.
    """
    if not warehouse.published_files.exists():
        rebuild_all(warehouse)
        return list(warehouse.gold_metrics.partitions())

    recover_silver(warehouse)
    entries = warehouse.manifest.read()
    unpublished_entries = entries.join(
        warehouse.published_files.read(), MANIFEST_SCHEMA.names, "left_anti"
    )
    files = collect_file_names(unpublished_entries)
    lookup_changed, *_ = run_concurrently(
        warehouse.spark,
        lambda: _lookup_changed(warehouse),
        lambda: merge_into_silver(warehouse, files),
        lambda: totals.add_new_files(warehouse),
    )

    if lookup_changed:
        rebuild_silver_lookup(warehouse)
        rebuild_gold(warehouse)
        warehouse.published_files.append(entries)
        return list(warehouse.gold_metrics.partitions())

    months = warehouse.route_totals.months_of(files)
    if files:
        refresh_gold(warehouse, months)
        warehouse.published_files.append(unpublished_entries)
    return months


def _lookup_changed(warehouse: Warehouse) -> bool:
    combined_df = clean_zones(warehouse.bronze_lookup.read()).unionByName(
        warehouse.zones()
    )
    return (
        not combined_df.groupBy(combined_df.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    )
