"""Fleet metrics: peak concurrent trips and wait time until the next pickup.

Both use a sweep-line algorithm. Events are aggregated by timestamp and partitioned into short time
buckets, so a task sorts one bucket's timestamps rather than all trips for a day or location.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import day_start, time_bucket
from farelake.functions.trips import is_valid
from farelake.operators.bronze import valid_trips
from farelake.operators.ordering import preceding
from farelake.schemas import DROPOFF, PICKUP


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count and its first timestamp for each day with a pickup.

    Each interval is summarised by its `net` change in concurrency and its maximum increase from
    the start (`rise`). These summaries are rolled up from timestamps to minutes, then to days.
    """
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)

    # A zero-delta midnight event captures the peak on days that never exceed the carried-over count.
    deltas = [(pickup, 1), (dropoff, -1), (day_start(pickup), 0)]
    events = [
        F.struct(ts.alias("at"), F.lit(delta).alias("step")) for ts, delta in deltas
    ]
    per_timestamp = (
        valid_trips(trips)
        .select(F.inline(F.array(events)))
        .groupBy("at")
        .agg(
            F.sum("step").alias("net"),
            F.count_if(F.col("step") > 0).alias("trips_started"),
        )
        .withColumn("rise", F.col("net"))
    )
    per_minute = _merge_intervals(
        per_timestamp.withColumn("minute", time_bucket(F.col("at"), 60)), "minute"
    )
    per_day = _merge_intervals(
        per_minute.withColumn("pickup_date", F.col("at").cast("date")), "pickup_date"
    )

    # This unpartitioned window processes only one row per calendar day.
    carryover = F.coalesce(
        F.sum("net").over(preceding(order=["pickup_date"])), F.lit(0)
    )
    return per_day.select(
        "pickup_date",
        "trips_started",
        (carryover + F.col("rise")).alias("peak_trips"),
        F.col("at").alias("peak_at"),
    ).filter(F.col("trips_started") > 0)


def _merge_intervals(intervals: DataFrame, bucket_col: str) -> DataFrame:
    """Roll up consecutive intervals by `bucket_col`; `at` is the earliest timestamp of the peak."""
    offset = F.coalesce(
        F.sum("net").over(preceding(bucket_col, order=["at"])), F.lit(0)
    )
    merged = (
        intervals.withColumn("depth", -(offset + F.col("rise")))
        .groupBy(bucket_col)
        .agg(
            F.sum("net").alias("net"),
            F.sum("trips_started").alias("trips_started"),
            F.min(F.struct("depth", "at")).alias("top"),
        )
    )
    max_increase = -F.col("top.depth")
    return merged.select(
        bucket_col, "net", "trips_started", "top.at", max_increase.alias("rise")
    )


def next_pickup_wait(
    trips: DataFrame, max_wait: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return dropoff counts and the average wait for the next pickup, per location and hour of day.

    `followed` and the average cover dropoffs with a pickup within `max_wait`. Time buckets are
    `max_wait` long, so that pickup is either in the dropoff's bucket or is the first in the next.
    Copying that first pickup into the previous bucket lets each bucket be processed independently.
    """
    bucket_seconds = int(max_wait.total_seconds())
    pickup = f"struct(pulocationid AS locationid, {PICKUP} AS at, true AS is_pickup)"
    dropoff = f"struct(dolocationid AS locationid, {DROPOFF} AS at, false AS is_pickup)"
    events = valid_trips(trips).selectExpr(f"inline(array({pickup}, {dropoff}))")
    lookahead_pickups = (
        trips.filter(is_valid())
        .withColumn("slot", time_bucket(F.col(PICKUP), bucket_seconds) - 1)
        .groupBy(F.col("pulocationid").alias("locationid"), "slot")
        .agg(F.min(PICKUP).alias("at"), F.lit(True).alias("is_pickup"))
    )
    per_timestamp = (
        events.withColumn("slot", time_bucket(F.col("at"), bucket_seconds))
        .unionByName(lookahead_pickups)
        .filter(F.col("locationid").isNotNull())
        .groupBy("locationid", "slot", "at")
        .agg(
            F.bool_or("is_pickup").alias("has_pickup"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
    )
    lookahead_window = preceding("locationid", "slot", order=[F.desc("at")])
    wait = F.min(F.when(F.col("has_pickup"), F.col("at"))).over(
        lookahead_window
    ) - F.col("at")

    within_max_wait = F.col("wait") <= F.lit(max_wait)
    matched_count = F.sum(F.when(within_max_wait, F.col("dropoffs")).otherwise(0))
    wait_seconds = F.when(
        within_max_wait, F.col("wait").cast("decimal(18,6)").cast("double")
    )
    return (
        per_timestamp.withColumn("wait", wait)
        .filter(F.col("dropoffs") > 0)
        .groupBy("locationid", F.hour("at").alias("dropoff_hour"))
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            matched_count.alias("followed"),
            F.try_divide(F.sum(wait_seconds * F.col("dropoffs")), matched_count).alias(
                "avg_wait_seconds"
            ),
        )
    )
