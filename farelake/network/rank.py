"""PageRank of locations, modelling a taxi as a random walk over the observed trips."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.network.flows import locations
from farelake.scratch import checkpoint, materialize

_STEPS_PER_CHECK = 6

# Fraction of the previous update added to each step. With a city's bidirectional flows, this saves
# over a third of the iterations. On one-way cycles it slows convergence and is then disabled.
_MOMENTUM = 0.15


def compute_pagerank(
    flows: DataFrame, damping: float = 0.85, tolerance: float = 5e-5
) -> DataFrame:
    """Return each location's `pickups` and `score`. Scores sum to 1; `tolerance` is relative.

    Redistributing the score of dangling nodes uniformly only rescales the solution, so it suffices
    to solve weight = 1 + damping * inflow and normalise at the end, avoiding a global sum per step.
    If no residual exceeds e, the relative error of each weight is at most e.
    """
    edges = materialize(_links(checkpoint(flows)))
    state = locations(edges).withColumns({"weight": F.lit(1.0), "previous": F.lit(1.0)})
    outflow = F.col("weight") * F.when(F.col("pickups") == 0, 1.0).otherwise(
        1 - damping
    )
    momentum, previous_residual = _MOMENTUM, math.inf
    while True:
        for _ in range(_STEPS_PER_CHECK):
            state = _pagerank_step(state, edges, damping, momentum)
        state = checkpoint(state)
        residual, total_weight, mean_outflow = state.agg(
            F.max("miss"), F.sum("previous"), F.avg(outflow)
        ).first()
        if residual is None or residual <= tolerance / 2:
            score = F.col("previous") / F.lit(total_weight)
            return state.select("locationid", "pickups", score.alias("score"))
        if residual > previous_residual * damping**_STEPS_PER_CHECK:
            momentum = 0.0
        previous_residual = residual
        # At the fixed point, the weight leaving the graph per step equals the weight entering it.
        # Rescaling to restore that balance removes the slowest-decaying error component.
        state = state.withColumns(
            {name: F.col(name) / mean_outflow for name in ("weight", "previous")}
        )


def _links(flows: DataFrame) -> DataFrame:
    """Compute transition probabilities, adding zero-weight self-loops to retain every location."""
    self_loops = locations(flows).selectExpr(
        "locationid AS pulocationid", "locationid AS dolocationid", "0L AS trips"
    )
    pickups = F.sum("trips").over(Window.partitionBy("pulocationid"))
    share = F.coalesce(F.try_divide("trips", "pickups"), F.lit(0.0))
    return (
        flows.unionByName(self_loops)
        .withColumn("pickups", pickups)
        .withColumn("share", share)
    )


def _pagerank_step(
    state: DataFrame, edges: DataFrame, damping: float, momentum: float
) -> DataFrame:
    """Return the updated `weight`, along with the `previous` weight and its residual (`miss`)."""

    def self_loop_value(expression: str) -> str:
        return f"max({expression}) FILTER (WHERE pulocationid = dolocationid)"

    target = f"1 + {damping}D * sum(weight * share)"
    source_weights = state.selectExpr(
        "locationid AS pulocationid", "weight", "previous"
    )
    contributions = source_weights.join(edges, "pulocationid").groupBy(
        F.expr("dolocationid AS locationid")
    )
    return contributions.agg(
        F.expr(f"{self_loop_value('pickups')} AS pickups"),
        F.expr(f"{self_loop_value('weight')} AS previous"),
        F.expr(f"abs({target} - {self_loop_value('weight')}) AS miss"),
        F.expr(
            f"{target} + {momentum}D * {self_loop_value('weight - previous')} AS weight"
        ),
    )
