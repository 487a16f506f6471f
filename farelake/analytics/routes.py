"""Route metrics: duration percentiles and directional imbalance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import (
    has_route,
    has_distinct_endpoints,
    pickup_month,
    trip_seconds,
)
from farelake.operators.bronze import valid_trips
from farelake.operators.ordering import exact_percentiles
from farelake.schemas import ROUTE_KEY


def duration_percentiles(
    trips: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return exact duration percentiles in minutes for each route, without interpolation."""
    percentile_cols = {
        f"p{percentile}_minutes": percentile for percentile in percentiles
    }
    route_trips = valid_trips(trips.filter(has_route()))
    seconds_df = exact_percentiles(
        route_trips, ROUTE_KEY, trip_seconds(), percentile_cols
    )
    minutes_df = seconds_df.withColumns(
        {name: F.col(name) / 60.0 for name in percentile_cols}
    )
    return minutes_df.withColumnRenamed("size", "trip_count")


def direction_imbalance(trips: DataFrame) -> DataFrame:
    """Count trips each way per month and location pair, with an imbalance from 0 to 1 (one-way)."""
    is_low_to_high = F.col("pulocationid") < F.col("dolocationid")
    forward_count = F.count_if(is_low_to_high)
    reverse_count = F.count_if(~is_low_to_high)
    pair_key = [
        F.least(*ROUTE_KEY).alias("low_id"),
        F.greatest(*ROUTE_KEY).alias("high_id"),
    ]
    return (
        valid_trips(trips.filter(has_distinct_endpoints()))
        .groupBy(pickup_month().alias("month"), *pair_key)
        .agg(
            forward_count.alias("trips_low_to_high"),
            reverse_count.alias("trips_high_to_low"),
            (F.abs(forward_count - reverse_count) / F.count("*")).alias("imbalance"),
        )
    )
