"""Data quality and schema checks. They return results as rows and do not modify the stored layers."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators import quality
from farelake.operators.silver import invalid_trips
from farelake.plans import manifest
from farelake.product import DECLARED_SCHEMAS
from farelake.schemas import MANIFEST_SCHEMA
from farelake.sources.warehouse import Warehouse


def check_quality(warehouse: Warehouse) -> DataFrame:
    """Compute the four quality counters and check each against its declared threshold."""
    bronze = warehouse.trips()
    silver = warehouse.silver_trips.read()
    return quality.quality_counters(bronze, silver, warehouse.zones())


def check_quality_from_counts(warehouse: Warehouse) -> DataFrame:
    """Like `check_quality`, but use the counts stored by `count_new_files` without reading trips."""
    return quality.verdicts(
        quality.add_up_locations(read_fault_counts(warehouse), warehouse.zones())
    )


def read_fault_counts(warehouse: Warehouse) -> DataFrame:
    """Read the stored row and fault counts per loaded file and pickup location.

    Counts are tied to a manifest entry, so stale counts of reloaded or withdrawn files are excluded.
    """
    entries = manifest.read_current_entries(warehouse)
    return warehouse.fault_counts.read_or_empty().join(
        entries, MANIFEST_SCHEMA.names, "left_semi"
    )


def count_new_files(warehouse: Warehouse) -> None:
    """Store row and fault counts for the bronze files that have not been counted yet."""
    dataset = warehouse.fault_counts
    entries = manifest.read_current_entries(warehouse)
    uncounted_entries = entries.join(
        dataset.read_or_empty(), MANIFEST_SCHEMA.names, "left_anti"
    )
    if (
        names := warehouse.bronze_trips.partitions().keys()
        & manifest.collect_file_names(uncounted_entries)
    ):
        counts = quality.fault_counts(warehouse.bronze_trips.read(names))
        # Write each source file's counts to a single Parquet file so that they appear atomically.
        dataset.append(counts.join(entries, "source_file").repartition("source_file"))


def invalidate_fault_counts(warehouse: Warehouse, files: Collection[str]) -> None:
    """Delete the stored counts of files whose bronze rows change, so that they are recomputed."""
    dataset = warehouse.fault_counts
    if dataset.exists():
        dataset.replace(dataset.read().filter(~F.col("source_file").isin(list(files))))


def check_schemas(warehouse: Warehouse) -> DataFrame:
    """Compare the stored schema of each published dataset with its declared schema."""
    results = []
    for name, declared_schema in DECLARED_SCHEMAS.items():
        column_checks = quality.schema_check(
            warehouse.layers()[name].read_as_stored(), declared_schema
        )
        results.append(column_checks.select(F.lit(name).alias("dataset"), "*"))
    return reduce(DataFrame.unionByName, results)


def quarantine_invalid_trips(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Overwrite the quarantine dataset with the trips that fail validation, and read it back."""
    warehouse.invalid_trips.replace(invalid_trips(trips))
    return warehouse.invalid_trips.read()
