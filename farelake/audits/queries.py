"""Audit queries that run against a lake or a table export."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from farelake.audits import (
    amounts,
    clocks,
    columns,
    completeness,
    drift,
    feeds,
    files,
)
from farelake.schemas import RAW_TRIP_SCHEMA
from farelake.sources.inputs import Data, open_source


def redelivery_check(spark: SparkSession, data: Data) -> DataFrame:
    """Classify each queued file as new, or as an identical or changed redelivery of a raw file."""
    source = open_source(spark, data)
    return files.compare_redeliveries(source.queued_trips(), source.raw_trips())


def cross_file_duplicates(spark: SparkSession, data: Data) -> DataFrame:
    """Find file pairs that contain the same trips, which are counted more than once in gold."""
    return files.find_file_overlaps(open_source(spark, data).trips())


def file_period_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Count the trips in each monthly file that belong to a different month."""
    return files.audit_file_periods(open_source(spark, data).trips())


def trip_column_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Return null, distinct and negative counts and the value range, per file and column."""
    return columns.column_profile(open_source(spark, data).raw_trips())


def archive_drift_report(spark: SparkSession, data: Data) -> DataFrame:
    """Report the values that would be lost by converting archived files to the current schema."""
    archive_dfs = open_source(spark, data).archived_trips()
    return reduce(
        DataFrame.unionByName,
        [columns.drift_report(df, RAW_TRIP_SCHEMA) for df in archive_dfs],
    )


def fare_total_mismatch(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile fare totals with the sum of their component charges, per month and vendor."""
    return amounts.find_total_mismatches(open_source(spark, data).trips())


def reversal_matching(spark: SparkSession, data: Data) -> DataFrame:
    """Match each reversal to the charge it cancels."""
    return amounts.match_reversals(open_source(spark, data).trips())


def route_fare_outliers(spark: SparkSession, data: Data) -> DataFrame:
    """Find valid trips whose total amount is an outlier for their route."""
    return amounts.find_fare_outliers(open_source(spark, data).trips())


def clock_change_durations(
    spark: SparkSession, data: Data, zone: str = "America/New_York"
) -> DataFrame:
    """Return trips that span a DST transition, with their actual elapsed duration."""
    return clocks.find_dst_affected_trips(open_source(spark, data).trips(), zone)


def net_revenue_bridge(spark: SparkSession, data: Data) -> DataFrame:
    """Return monthly revenue net of redelivered and reversed trips."""
    return amounts.net_revenue(open_source(spark, data).trips())


def queued_file_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Check queued files for drift from historical amounts, distances, times and vendors."""
    source = open_source(spark, data)
    return drift.file_drift(source.queued_trips(), source.trips())


def month_completeness(spark: SparkSession, data: Data) -> DataFrame:
    """Return each month's completeness after every load, to show when its data becomes reliable."""
    source = open_source(spark, data)
    return completeness.monthly_load_history(source.trips(), source.manifest())


def vendor_feed_gaps(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each vendor's daily trips with its monthly share to find gaps in its feed."""
    return completeness.vendor_coverage(open_source(spark, data).trips())


def feed_convention_faults(
    spark: SparkSession, data: Data, time_zone: str = "America/New_York"
) -> DataFrame:
    """Flag vendors whose pending files use kilometres, cents, UTC or swapped card and cash codes."""
    source = open_source(spark, data)
    return feeds.detect_convention_faults(
        source.pending_trips(), source.trips(), time_zone
    )


def feed_outages(spark: SparkSession, data: Data) -> DataFrame:
    """Find intervals in which the pending files are missing most or all of a vendor's trips."""
    source = open_source(spark, data)
    return feeds.detect_outages(source.pending_trips(), source.trips())
