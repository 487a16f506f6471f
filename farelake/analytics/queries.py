"""Analytics queries that run against a lake or a table export."""

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import fleet, routes
from farelake.sources.inputs import Data, open_source


def route_duration_percentiles(spark: SparkSession, data: Data) -> DataFrame:
    """Return the median and tail percentiles of trip duration for each route."""
    return routes.duration_percentiles(open_source(spark, data).trips())


def route_direction_imbalance(spark: SparkSession, data: Data) -> DataFrame:
    """Compare monthly trip counts in each direction for every location pair."""
    return routes.direction_imbalance(open_source(spark, data).trips())


def peak_concurrent_trips(spark: SparkSession, data: Data) -> DataFrame:
    """Return the peak number of concurrent trips for each day."""
    return fleet.peak_concurrency(open_source(spark, data).trips())


def zone_next_pickup_wait(spark: SparkSession, data: Data) -> DataFrame:
    """Return the average wait between a dropoff and the next pickup in the same location."""
    return fleet.next_pickup_wait(open_source(spark, data).trips())
