"""Gold transformations: trip count, revenue and mean distance per month and pair of zone names.

Trips are pre-aggregated to exact totals per month and pair of location ids. Only those totals are
shuffled and joined to the lookup, so high-volume zones do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import money
from farelake.functions.keys import row_id
from farelake.functions.trips import pickup_month
from farelake.operators.bronze import valid_trips
from farelake.operators.zones import join_pickup_and_dropoff_zones
from farelake.schemas import GOLD_KEY, INT, LONG, ROUTE_KEY, TEXT, TIME, schema

FILE_TOTALS_SCHEMA = schema(
    month=TIME,
    pulocationid=INT,
    dolocationid=INT,
    trips=LONG,
    revenue=money.MONEY_ACCUMULATOR_SCHEMA,
    distance=money.MONEY_ACCUMULATOR_SCHEMA,
    source_file=TEXT,
)


def route_totals(
    trips: DataFrame, *extra_keys: str, **extra_measures: Column
) -> DataFrame:
    """Aggregate trips to mergeable totals per `month` and route, with any extra keys and measures."""
    return trips.groupBy("month", *ROUTE_KEY, *extra_keys).agg(
        F.count("*").alias("trips"),
        money.accumulate_amounts("total_amount").alias("revenue"),
        money.accumulate_amounts("trip_distance").alias("distance"),
        *[measure.alias(name) for name, measure in extra_measures.items()],
    )


def aggregate_file_totals(trips: DataFrame) -> DataFrame:
    """Aggregate valid raw or bronze trips to route totals per source file."""
    valid_df = valid_trips(trips, by_file=True).withColumn("month", pickup_month())
    return route_totals(valid_df, "source_file")


def aggregate_silver_totals(silver: DataFrame) -> DataFrame:
    """Aggregate valid silver trips to route totals."""
    return route_totals(
        silver.filter("is_valid_record").withColumnRenamed("pickup_month", "month")
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals, such as per-file totals, into one row per month and route."""
    return totals.groupBy("month", *ROUTE_KEY).agg(*_measure_merge_exprs())


def _measure_merge_exprs() -> list[Column]:
    accumulator_exprs = [
        money.merge_accumulators(name).alias(name) for name in ("revenue", "distance")
    ]
    return [F.sum("trips").alias("trips"), *accumulator_exprs]


def gold_from_totals(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Build gold metrics from one or a few totals per month and route. Rounding happens only here.

    Ids with the same zone name are merged, unmatched ids are grouped under a null name, and an id
    with several lookup rows counts its trips under each. Totals per month are bounded by the number
    of routes, so they are repartitioned by month. That partitioning also suits writing one file per
    month and ranking within a month.
    """
    enriched_df = join_pickup_and_dropoff_zones(totals, zones, "zone")
    merged_df = (
        enriched_df.repartition("month").groupBy(GOLD_KEY).agg(*_measure_merge_exprs())
    )
    return merged_df.select(
        row_id(GOLD_KEY).alias("gold_record_id"),
        *GOLD_KEY,
        F.col("trips").alias("trip_count"),
        money.total_or_null(F.col("revenue")).alias("total_revenue"),
        money.mean(F.col("distance")).alias("avg_distance"),
    )


def gold_from_silver(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Build gold metrics from silver trips."""
    return gold_from_totals(aggregate_silver_totals(silver), zones)


def gold_from_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build gold metrics directly from raw or bronze rows, without computing trip ids."""
    valid_df = valid_trips(trips).withColumn("month", pickup_month())
    return gold_from_totals(route_totals(valid_df), zones)
