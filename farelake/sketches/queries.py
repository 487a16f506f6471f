"""Sketch-based reports on a lake or a table export.

Each sketch is written to a new `summary_path`, by default in the scratch directory, and read back.
"""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.bronze import deduplicate_trips_with_id
from farelake.scratch import materialize
from farelake.sketches import distinct, membership
from farelake.sources.inputs import Data, open_source


def approx_distinct_counts(
    spark: SparkSession, data: Data, summary_path: str | None = None
) -> DataFrame:
    """Estimate distinct trips and routes per month and overall, from stored monthly sketches."""
    sketches = distinct.build_monthly_sketches(open_source(spark, data).raw_trips())
    return distinct.estimate_distinct(materialize(sketches, summary_path))


def approx_resent_trip_screen(
    spark: SparkSession, data: Data, summary_path: str | None = None
) -> DataFrame:
    """Flag queued trips that may have been delivered before, using a stored Bloom filter."""
    source = open_source(spark, data)
    bloom_filter = materialize(
        membership.build_bloom_filter(source.trips()), summary_path
    )
    flagged_trips = membership.probe_bloom_filter(
        deduplicate_trips_with_id(source.queued_trips()), bloom_filter
    )
    return flagged_trips.select("raw_trip_id", "source_file", "maybe_resent")
