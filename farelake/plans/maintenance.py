"""Maintenance for a warehouse updated in place: month partition repair and small-file compaction."""

import logging
import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from farelake.functions.keys import fingerprint
from farelake.operators.gold import (
    aggregate_file_totals,
    gold_from_totals,
    merge_totals,
)
from farelake.operators.silver import clean_trips
from farelake.overlap import run_concurrently
from farelake.plans import publish, totals
from farelake.schemas import GOLD_SCHEMA, SILVER_TRIP_SCHEMA
from farelake.scratch import checkpoint
from farelake.sources.datasets import Dataset, partition_values
from farelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 16 * 2**20
MERGED_FILE_BYTES = 64 * 2**20


def verify_months(warehouse: Warehouse) -> DataFrame:
    """Reconcile silver and gold against bronze and the lookup for each pickup month.

    Silver is compared by row count and a checksum of its values, which avoids shuffling trips and
    rehashing ids. Gold is compared row by row.
    """
    value_columns = [name for name in SILVER_TRIP_SCHEMA.names if name != "trip_id"]
    checksum = F.sum(fingerprint(value_columns).cast(DecimalType(20)))

    def summarize_by_month(
        silver: DataFrame, count_column: str, sign: int
    ) -> DataFrame:
        by_month = silver.groupBy(F.col("pickup_month").alias("month"))
        return by_month.agg(
            F.count("*").alias(count_column), (sign * checksum).alias("imbalance")
        )

    results = _find_gold_mismatches(warehouse)
    for layer_summary in (
        summarize_by_month(clean_trips(warehouse.trips()), "bronze_rows", 1),
        summarize_by_month(warehouse.silver_trips.read_or_empty(), "silver_rows", -1),
    ):
        results = results.unionByName(layer_summary, allowMissingColumns=True)

    sums = {name: F.coalesce(F.sum(name), F.lit(0)) for name in results.columns[1:]}
    silver_ok = (sums["bronze_rows"] == sums["silver_rows"]) & (sums["imbalance"] == 0)
    return results.groupBy("month").agg(
        sums["bronze_rows"].alias("bronze_rows"),
        sums["silver_rows"].alias("silver_rows"),
        silver_ok.alias("silver_ok"),
        sums["wrong_gold_rows"].alias("wrong_gold_rows"),
    )


def _find_gold_mismatches(warehouse: Warehouse) -> DataFrame:
    """Return the month and the number of missing or extra copies of each gold row."""
    all_totals = totals.supplement_with_stored_totals(
        warehouse, merge_totals(aggregate_file_totals(warehouse.trips()))
    )
    expected_df = gold_from_totals(all_totals, warehouse.zones()).withColumn(
        "sign", F.lit(1)
    )
    actual_df = warehouse.gold_metrics.read_or_empty().withColumn("sign", F.lit(-1))
    diff_df = (
        expected_df.unionByName(actual_df)
        .groupBy(GOLD_SCHEMA.names)
        .agg(F.sum("sign").alias("missing"))
    )
    return diff_df.select("month", F.abs("missing").alias("wrong_gold_rows"))


def repair_months(warehouse: Warehouse) -> DataFrame:
    """Rebuild only the months that fail `verify_months`, and return the verification results."""
    results = checkpoint(verify_months(warehouse))
    failed_silver_months = partition_values(
        results.filter(~F.col("silver_ok")), F.col("month")
    )
    failed_gold_months = partition_values(
        results.filter(F.col("wrong_gold_rows") > 0), F.col("month")
    )
    publish.refresh_silver(warehouse, failed_silver_months)
    totals.recompute_months(warehouse, failed_gold_months)
    publish.refresh_gold(warehouse, failed_gold_months)
    return results


def list_silver_files(warehouse: Warehouse) -> DataFrame:
    """List each stored silver file with its `pickup_month`, `file_name`, `file_size` and `rows`."""
    by_file = warehouse.silver_trips.read().groupBy(
        "pickup_month", "_metadata.file_name", "_metadata.file_size"
    )
    return by_file.agg(F.count("*").alias("rows"))


def compact_silver(
    warehouse: Warehouse, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact the small silver files created by late-arriving trips. Large files are left unchanged.

    Each month is compacted separately to avoid shuffling trips. Returns each month's row and file
    counts before and after compaction.
    """
    publish.recover_silver(warehouse)
    silver = warehouse.silver_trips
    files_before = checkpoint(list_silver_files(warehouse))
    months_to_compact = (
        files_before.filter(F.col("file_size") < small_bytes)
        .groupBy(F.col("pickup_month").cast("string").alias("month"))
        .agg(
            F.collect_list("file_name").alias("names"), F.sum("file_size").alias("size")
        )
        .filter(F.size("names") > 1)
        .collect()
    )
    if months_to_compact:
        folders = silver.partitions()
        small_files = [
            f"{folders[month]}/{name}"
            for month, names, _ in months_to_compact
            for name in names
        ]
        compaction_steps = [
            partial(_append_merged, silver.within(folders[month]), names, size)
            for month, names, size in months_to_compact
        ]
        with publish.rewriting_silver(
            warehouse, [row.month for row in months_to_compact]
        ):
            run_concurrently(warehouse.spark, *compaction_steps)
            silver.folder.retire_children(small_files)
    log.info("silver: compacted %d months", len(months_to_compact))
    return _summarize_files_by_month(
        {"before": files_before, "after": list_silver_files(warehouse)}
    )


def _append_merged(month: Dataset, names: list[str], size: int) -> None:
    """Append a compacted copy of the named files. Their total `size` in bytes sets the file count."""
    df = month.scan([month.folder / name for name in names])
    month.append(df.coalesce(math.ceil(size / MERGED_FILE_BYTES)))


def _summarize_files_by_month(listings: dict[str, DataFrame]) -> DataFrame:
    first_df, second_df = (
        files.withColumn("moment", F.lit(name)) for name, files in listings.items()
    )
    row_counts = {
        name: F.when(F.col("moment") == name, F.col("rows")) for name in listings
    }
    return (
        first_df.unionByName(second_df)
        .groupBy("pickup_month")
        .agg(
            *[
                F.sum(row_count).alias(f"rows_{name}")
                for name, row_count in row_counts.items()
            ],
            *[
                F.count(row_count).alias(f"files_{name}")
                for name, row_count in row_counts.items()
            ],
        )
    )
