"""Catchments: connected components of the graph linking each location to its top destination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import has_distinct_endpoints
from farelake.network.flows import locations
from farelake.scratch import checkpoint


def find_catchments(flows: DataFrame) -> DataFrame:
    """Return each location's `main_destination` and its catchment's minimum id and size."""
    edges = checkpoint(flows.filter(has_distinct_endpoints()))
    top_destination = F.min_by(
        "dolocationid", F.struct(-F.col("trips"), "dolocationid")
    )
    main_destinations = edges.groupBy(F.col("pulocationid").alias("locationid")).agg(
        top_destination.alias("main_destination")
    )
    members = _with_cycle(
        locations(edges).join(main_destinations, "locationid", "left")
    )
    catchments = members.groupBy("cycle").agg(
        F.min("locationid").alias("catchment_id"), F.count("*").alias("catchment_size")
    )
    return members.join(catchments, "cycle").drop("cycle")


def _with_cycle(pointers: DataFrame) -> DataFrame:
    """Add `cycle`, the minimum id on the cycle reached by following main destinations.

    Each catchment has exactly one cycle, found by pointer jumping: every iteration doubles how far
    `ahead` points and tracks the minimum visited id in `lowest`. Once the distinct target count and
    the minimum ids stop decreasing, every pointer has reached and fully traversed its cycle.
    """
    state = checkpoint(
        pointers.withColumns(
            {
                "ahead": F.coalesce("main_destination", "locationid"),
                "lowest": F.col("locationid"),
            }
        )
    )
    metrics = _convergence_metrics(state)
    while True:
        successors = state.select("locationid", "ahead", "lowest").toDF(
            "ahead", "further", "cycle"
        )
        state = checkpoint(
            state.drop("cycle")
            .join(successors, "ahead")
            .select(
                *pointers.columns,
                "cycle",
                F.col("further").alias("ahead"),
                F.least("lowest", "cycle").alias("lowest"),
            )
        )
        previous_metrics = metrics
        metrics = _convergence_metrics(state)
        if metrics == previous_metrics:
            return state.drop("ahead", "lowest")


def _convergence_metrics(state: DataFrame) -> tuple:
    return tuple(state.agg(F.count_distinct("ahead"), F.sum("lowest")).first())
