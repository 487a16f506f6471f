"""Sessionize pickups by location. Sessions are intervals and can be merged in any order."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from farelake.functions.clock import time_bucket
from farelake.schemas import INT, LONG, PICKUP, TIME, schema

SESSION_SCHEMA = schema(
    pulocationid=INT, first_pickup=TIME, last_pickup=TIME, trip_count=LONG
)


def build_minute_sessions(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Build one session per location and pickup minute. Valid for session gaps of a minute or more.

    The session count is bounded by the time range, so a location's sessions fit in one task even
    when its trips do not.
    """
    session_columns = {
        "first_pickup": F.col(PICKUP),
        "last_pickup": F.col(PICKUP),
        "trip_count": F.lit(1),
    }
    trips_with_location = trips.filter(F.col("pulocationid").isNotNull())
    return merge_sessions_by_minute(
        trips_with_location.withColumns(session_columns), *extra_keys
    )


def merge_sessions_by_minute(sessions: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge each location's sessions that start in the same minute, without sorting."""
    minute = time_bucket(F.col("first_pickup"), 60).alias("minute")
    return _aggregate_sessions(
        sessions.groupBy("pulocationid", *extra_keys, minute)
    ).drop("minute")


def merge_sessions(sessions: DataFrame, gap: timedelta, *extra_keys: str) -> DataFrame:
    """Merge sessions that overlap or are at most `gap` apart, per location and `extra_keys`."""
    keys = ["pulocationid", *extra_keys]
    window = Window.partitionBy(keys).orderBy("first_pickup")
    previous_max_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.col("first_pickup") - F.col("reached") > F.lit(gap)
    session_start = F.max(F.when(exceeds_gap, F.col("first_pickup"))).over(window)
    labeled_df = sessions.withColumn("reached", previous_max_end).withColumn(
        "started", session_start
    )
    return _aggregate_sessions(labeled_df.groupBy(*keys, "started")).drop("started")


def _aggregate_sessions(groups: GroupedData) -> DataFrame:
    return groups.agg(
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("trip_count").alias("trip_count"),
    )
