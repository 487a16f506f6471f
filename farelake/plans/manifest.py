"""The manifest tracks which files were loaded into bronze and when."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.schemas import TEXT, schema
from farelake.sources.datasets import Dataset
from farelake.sources.frames import create_local_df
from farelake.sources.warehouse import Warehouse


def file_names_to_df(spark: SparkSession, names: Collection[str]) -> DataFrame:
    """Create a DataFrame with the distinct names in a `source_file` column."""
    return create_local_df(
        spark, [(name,) for name in set(names)], schema(source_file=TEXT)
    )


def collect_file_names(files_df: DataFrame) -> list[str]:
    """Collect the sorted `source_file` values from a DataFrame with one row per file."""
    return sorted(row.source_file for row in files_df.select("source_file").collect())


def get_unloaded_files(warehouse: Warehouse, names: Collection[str]) -> list[str]:
    """Return the names that were neither loaded nor withdrawn, without opening any trip files."""
    files_df = file_names_to_df(warehouse.spark, names)
    return collect_file_names(
        _exclude_files(files_df, warehouse.manifest, warehouse.withdrawn_files)
    )


def get_pending_files(warehouse: Warehouse, names: Collection[str]) -> list[str]:
    """Like `get_unloaded_files`, but also exclude files rejected by the quality gate."""
    return get_unloaded_files(
        warehouse, set(names) - warehouse.rejected_files.partitions().keys()
    )


def read_current_entries(warehouse: Warehouse) -> DataFrame:
    """Read the manifest entries of loaded files that have not been withdrawn."""
    return _exclude_files(warehouse.manifest.read_or_empty(), warehouse.withdrawn_files)


def get_registered_files(warehouse: Warehouse, names: Collection[str]) -> list[str]:
    """Return the names that have a current manifest entry."""
    files_df = file_names_to_df(warehouse.spark, names)
    return collect_file_names(
        files_df.join(read_current_entries(warehouse), "source_file", "left_semi")
    )


def register_files(warehouse: Warehouse, pending: Collection[str]) -> None:
    """Add a manifest entry for each pending file, all with the same `processed_at`."""
    if pending or not warehouse.manifest.exists():
        warehouse.manifest.append(_build_entries(warehouse, pending))


def refresh_processed_at(warehouse: Warehouse, names: Collection[str]) -> None:
    """Upsert entries for the named files with a new `processed_at`. Other entries are unchanged."""
    updated_entries = _build_entries(warehouse, names)
    unchanged_entries = warehouse.manifest.read().join(
        updated_entries, "source_file", "left_anti"
    )
    warehouse.manifest.replace(unchanged_entries.unionByName(updated_entries))


def block_file(warehouse: Warehouse, name: str) -> None:
    """Mark the file as withdrawn so that future loads skip it."""
    entry = _build_entries(warehouse, [name]).withColumnRenamed("processed_at", "since")
    warehouse.withdrawn_files.append(_exclude_files(entry, warehouse.withdrawn_files))


def unblock_file(warehouse: Warehouse, name: str) -> None:
    """Remove a file from the manifest and the withdrawn list so that it is treated as new."""
    for dataset in (warehouse.manifest, warehouse.withdrawn_files):
        dataset.replace(dataset.read_or_empty().filter(F.col("source_file") != name))


def _exclude_files(files_df: DataFrame, *exclusions: Dataset) -> DataFrame:
    for dataset in exclusions:
        if dataset.exists():
            files_df = files_df.join(dataset.read(), "source_file", "left_anti")
    return files_df


def _build_entries(warehouse: Warehouse, names: Collection[str]) -> DataFrame:
    """Build a run's entries in one partition, so they are written atomically as one Parquet file."""
    files_df = file_names_to_df(warehouse.spark, names)
    return files_df.withColumn("processed_at", F.localtimestamp()).coalesce(1)
