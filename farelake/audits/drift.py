"""Detect distribution drift in files whose trips pass row-level validation.

The quality counters miss kilometres reported as miles, timestamps in the wrong time zone and
missing vendors. Each of these shifts a large share of trips into another bin of some measure.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.trips import trip_minutes
from farelake.operators.bronze import valid_trips
from farelake.schemas import LONG, PICKUP

_TOP_BIN_START = 1024


def _log2_bin(value: Column) -> Column:
    """Bin a value by the bit length of its integer part, giving bin edges at 2, 4, 8 and so on."""
    capped = F.when(value > _TOP_BIN_START, _TOP_BIN_START).otherwise(value)
    return F.length(F.bin(F.floor(capped)))


def _bin_distribution(valid_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the `count` and `share` of trips per measure and bin. Nulls get their own bin."""
    bin_exprs = {
        "total_amount": _log2_bin(F.col("total_amount")),
        "trip_distance": _log2_bin(F.col("trip_distance")),
        "minutes": _log2_bin(trip_minutes()),
        "pickup_hour": F.hour(PICKUP),
        "payment_type": F.col("payment_type"),
        "vendorid": F.col("vendorid"),
    }
    binned = valid_df.select(
        *group_cols, *[expr.cast(LONG).alias(name) for name, expr in bin_exprs.items()]
    )
    unpivoted = binned.unpivot(list(group_cols), list(bin_exprs), "measure", "band")
    total = F.sum("count").over(Window.partitionBy(*group_cols, "measure"))
    return (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .withColumn("share", F.col("count") / total)
    )


def file_drift(
    queued: DataFrame, history: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Compare the distribution of valid trips with the history, per queued file and measure.

    `shifted_share` is the total variation distance: the share of trips that must change bin for the
    distributions to match. `has_drifted` is true if it exceeds `tolerance` plus sampling error.
    """
    file_histograms = _bin_distribution(
        valid_trips(queued, by_file=True), "source_file"
    )
    baseline = _bin_distribution(valid_trips(history)).select(
        "measure", "band", "share"
    )
    join_condition = F.expr("measure = usual_measure AND band <=> usual_band")
    joined = file_histograms.join(
        baseline.toDF("usual_measure", "usual_band", "usual_share"),
        join_condition,
        "left",
    )

    share_diff = F.col("share") - F.coalesce("usual_share", F.lit(0.0))
    shifted_share = F.sum(F.greatest(share_diff, F.lit(0.0)))
    sampling_error = F.sqrt(F.count("*") / F.sum("count"))
    return joined.groupBy("source_file", "measure").agg(
        F.sum("count").alias("trip_count"),
        shifted_share.alias("shifted_share"),
        (shifted_share > tolerance + sampling_error).alias("has_drifted"),
    )
