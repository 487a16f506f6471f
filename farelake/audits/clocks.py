"""Audit of trip durations distorted by daylight saving time (DST) transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import elapsed_seconds
from farelake.functions.trips import trip_minutes
from farelake.operators.bronze import deduplicate_trips_with_id
from farelake.schemas import DROPOFF, PICKUP


def find_dst_affected_trips(trips: DataFrame, time_zone: str) -> DataFrame:
    """Return trips whose wall-clock and elapsed minutes differ in `time_zone`, with both values."""
    elapsed_minutes = elapsed_seconds(F.col(PICKUP), F.col(DROPOFF), time_zone) / 60.0
    return deduplicate_trips_with_id(
        trips.filter(trip_minutes() != elapsed_minutes)
    ).select(
        "raw_trip_id",
        F.col(PICKUP).alias("pickup_datetime"),
        F.col(DROPOFF).alias("dropoff_datetime"),
        trip_minutes().alias("wall_minutes"),
        elapsed_minutes.alias("elapsed_minutes"),
    )
