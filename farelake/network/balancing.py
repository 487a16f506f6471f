"""Scaling an origin-destination matrix to new totals by iterative proportional fitting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.schemas import ROUTE_KEY
from farelake.scratch import checkpoint


def balance_flows(
    base: DataFrame, target: DataFrame, iterations: int = 10
) -> DataFrame:
    """Scale the `base` flows towards the per-location pickup and dropoff totals of `target`.

    Each iteration fits the pickup totals and then the dropoff totals. A window partition holds one
    location's routes, never individual trips. Routes missing from `base` are not added.
    """
    target = checkpoint(target)
    matrix = base.withColumnRenamed("trips", "base_trips")
    for endpoint in ROUTE_KEY:
        target_totals = target.groupBy(endpoint).agg(
            F.sum("trips").alias(f"{endpoint}_goal")
        )
        matrix = matrix.join(target_totals, endpoint, "left")

    flow = F.col("balanced_trips")
    matrix = matrix.withColumn("balanced_trips", F.col("base_trips").cast("double"))
    for endpoint in ROUTE_KEY * iterations:
        factor = F.try_divide(
            f"{endpoint}_goal", F.sum(flow).over(Window.partitionBy(endpoint))
        )
        matrix = matrix.withColumn(
            "balanced_trips", flow * F.coalesce(factor, F.lit(0.0))
        )
    return matrix.select(*ROUTE_KEY, "base_trips", "balanced_trips")
