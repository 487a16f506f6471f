"""Approximate distinct trip and route counts from HyperLogLog sketches, mergeable across months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.keys import fingerprint
from farelake.functions.trips import has_route, pickup_month
from farelake.schemas import PICKUP, ROUTE_KEY, TRIP_SCHEMA

# 2**14 registers: about 8 KB per sketch, for a standard error of 0.8%.
_PRECISION = 14


def build_monthly_sketches(trips: DataFrame) -> DataFrame:
    """Build bounded-size sketches for each pickup month. Only sketches are shuffled, never rows."""
    return (
        trips.filter(F.col(PICKUP).isNotNull())
        .select(
            pickup_month().alias("month"),
            fingerprint(TRIP_SCHEMA.names).alias("trip"),
            F.when(has_route(), fingerprint(ROUTE_KEY)).alias("route"),
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg("trip", _PRECISION).alias("trips"),
            F.hll_sketch_agg("route", _PRECISION).alias("routes"),
        )
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month and overall (`all`). A month may have several sketch rows."""
    month = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    periods = sketches.withColumn("period", F.explode(F.array(month, F.lit("all"))))
    return periods.groupBy("period").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("distinct_trips"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"),
    )
