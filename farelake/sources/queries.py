"""Queries over raw source data, upstream of the warehouse layers."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.conform import conform_and_union
from farelake.schemas import RAW_TRIP_SCHEMA
from farelake.sources.inputs import Data, open_source
from farelake.sources.trip_files import preview_file


def trip_file_preview(
    spark: SparkSession, data: Data, file_name: str = "yellow_tripdata_2025-12.parquet"
) -> DataFrame:
    """Return up to five rows from a raw trip file."""
    return preview_file(open_source(spark, data).raw_trips(), file_name)


def archive_schema_conform(spark: SparkSession, data: Data) -> DataFrame:
    """Union archived and current trips, conformed to the current schema."""
    source = open_source(spark, data)
    return conform_and_union(
        [*source.archived_trips(), source.raw_trips()], RAW_TRIP_SCHEMA
    )
