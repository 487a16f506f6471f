"""Table exports: one Parquet table per lake input, with `source_file` stored as a column."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.gold import gold_from_trips
from farelake.operators.silver import clean_zones
from farelake.schemas import (
    ARRIVAL_SCHEMA,
    BOOLEAN,
    LOOKUP_SCHEMA,
    MANIFEST_SCHEMA,
    RAW_TRIP_SCHEMA,
    schema,
)
from farelake.scratch import new_scratch_path
from farelake.sources.paths import LakePath
from farelake.sources.warehouse import Warehouse

# Explicit schemas avoid a Spark job for schema inference.
_KNOWN_SCHEMAS = {
    "raw_trips": RAW_TRIP_SCHEMA,
    "queued_trips": RAW_TRIP_SCHEMA,
    "weekly_trips": RAW_TRIP_SCHEMA,
    "zone_lookup": LOOKUP_SCHEMA,
    "processed_files": MANIFEST_SCHEMA,
    "queue_files": schema(ARRIVAL_SCHEMA, is_file=BOOLEAN),
}


class Export:
    """A folder that holds tables such as `raw_trips.parquet` and `zone_lookup.parquet`.

    It has no stored layers, so they are derived whenever they are asked for.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = LakePath(spark, folder)

    def path(self, table: str) -> LakePath:
        return self.folder / f"{table}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in _KNOWN_SCHEMAS:
            reader = reader.schema(_KNOWN_SCHEMAS[name])
        return reader.parquet(self.path(name).literal_glob)

    def queued_trips(self) -> DataFrame:
        return self.table("queued_trips")

    def pending_trips(self) -> DataFrame:
        return self.table("weekly_trips")

    def raw_trips(self) -> DataFrame:
        return self.table("raw_trips")

    def archived_trips(self) -> list[DataFrame]:
        return [self.table("archive_trips")]

    def lookup_records(self) -> DataFrame:
        return self.table("zone_lookup")

    def manifest(self) -> DataFrame:
        return self.table("processed_files")

    def trips(self) -> DataFrame:
        return self.raw_trips()

    def zones(self) -> DataFrame:
        return clean_zones(self.lookup_records())

    def gold(self) -> DataFrame:
        return gold_from_trips(self.trips(), self.zones())

    def stored_gold(self) -> DataFrame:
        warehouse = Warehouse(new_scratch_path(self.spark, "warehouse"))
        warehouse.gold_metrics.replace(self.gold())
        return warehouse.gold()
