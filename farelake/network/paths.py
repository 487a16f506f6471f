"""All-pairs shortest paths between locations, weighted by median trip duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import has_distinct_endpoints, trip_seconds
from farelake.operators.bronze import valid_trips
from farelake.operators.ordering import exact_percentiles
from farelake.schemas import ROUTE_KEY
from farelake.scratch import materialize

_ENDPOINT_COLUMNS = ["origin_id", "destination_id"]


def build_median_time_edges(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the median `seconds` per route with at least `min_trips` positive-duration trips."""
    eligible_trips = valid_trips(trips.filter(has_distinct_endpoints())).filter(
        trip_seconds() > 0
    )
    medians = exact_percentiles(
        eligible_trips, ROUTE_KEY, trip_seconds(), {"seconds": 50}
    )
    return (
        medians.filter(F.col("size") >= min_trips)
        .drop("size")
        .toDF(*_ENDPOINT_COLUMNS, "seconds")
    )


def find_fastest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `travel_seconds` for each reachable pair, breaking ties by fewest `legs`.

    Uses path doubling. Any optimal path longer than `max_legs` has an optimal prefix of exactly
    that many legs, so only those paths are extended, and the search ends when none remain.
    """
    edges = materialize(edges)

    # Encode cost as seconds * stride + legs, so a single `min` compares seconds first, then legs.
    stride = 2 * edges.select("origin_id").distinct().count() + 1
    legs = F.col("cost") % stride
    best_paths = edges.select(
        *_ENDPOINT_COLUMNS, (F.col("seconds") * stride + 1).alias("cost")
    )

    # The frontier is expensive to extend relative to its size, so repartition for full parallelism.
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    max_legs = 1
    while not (frontier := best_paths.filter(legs == max_legs)).isEmpty():
        extended_paths = (
            frontier.repartition(num_partitions, "origin_id")
            .toDF("origin_id", "via", "first_cost")
            .join(best_paths.toDF("via", "destination_id", "second_cost"), "via")
            .filter(F.col("origin_id") != F.col("destination_id"))
            .select(
                *_ENDPOINT_COLUMNS,
                (F.col("first_cost") + F.col("second_cost")).alias("cost"),
            )
        )
        best_paths = materialize(
            best_paths.unionByName(extended_paths)
            .groupBy(_ENDPOINT_COLUMNS)
            .agg(F.min("cost").alias("cost"))
        )
        max_legs *= 2
    seconds = F.expr(f"cost DIV {stride}")
    return best_paths.select(
        *_ENDPOINT_COLUMNS,
        seconds.alias("travel_seconds"),
        legs.cast("int").alias("legs"),
    )
