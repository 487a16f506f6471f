"""Feed-level audits for faults that row-level checks miss: wrong conventions and vendor outages.

Both audits compute the log-likelihood ratio (LLR) of a fault versus normal behaviour, reported as
`evidence`. An LLR of x is reached by chance about once in e**x trials.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import day_start
from farelake.functions.trips import trip_minutes
from farelake.operators.bronze import valid_trips
from farelake.operators.ordering import preceding, running
from farelake.schemas import LONG, PICKUP
from farelake.scratch import materialize

_KILOMETRES_PER_MILE = 1.609344
_BINS_PER_LOG_UNIT = 8
_CARD, _CASH = 1, 2


def _log_bin(value: Column) -> Column:
    """Bin a value on a log scale, so a unit change shifts the histogram without compressing it."""
    return F.when(
        (value > 0) & (value < math.inf), F.floor(F.log(value) * _BINS_PER_LOG_UNIT)
    )


def _fault_histograms(
    valid_df: DataFrame, time_zone: str, *group_cols: str
) -> DataFrame:
    """Count trips per `fault`, original bin (`band`) and bin after correction (`corrected`)."""
    speed = F.try_divide("trip_distance", trip_minutes())
    fare_per_minute = F.try_divide("total_amount", trip_minutes())
    local_pickup = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), PICKUP)
    payment = F.when(F.col("payment_type").isin(_CARD, _CASH), F.col("payment_type"))
    faults = {
        "kilometres": (_log_bin(speed), _log_bin(speed / _KILOMETRES_PER_MILE)),
        "cents": (_log_bin(fare_per_minute), _log_bin(fare_per_minute / 100)),
        "utc_times": (F.hour(PICKUP), F.hour(local_pickup)),
        "card_and_cash_swapped": (payment, _CARD + _CASH - payment),
    }
    stack_args = []
    for name, (original_bin, corrected_bin) in faults.items():
        stack_args += [F.lit(name), original_bin.cast(LONG), corrected_bin.cast(LONG)]
    stack_expr = F.stack(F.lit(len(faults)), *stack_args).alias(
        "fault", "band", "corrected"
    )
    stacked = valid_df.select(*group_cols, stack_expr).dropna(
        subset=["band", "corrected"]
    )
    return stacked.groupBy(stacked.columns).count()


def detect_convention_faults(
    pending: DataFrame, history: DataFrame, time_zone: str, min_llr: float = 8.0
) -> DataFrame:
    """Return the LLR (`evidence`) and an `is_present` flag per pending file, vendor and `fault`.

    A fault is present if correcting it raises the log-likelihood of the valid trips under the
    historical distribution by at least `min_llr`.
    """
    history_by_bin = _fault_histograms(valid_trips(history), time_zone).groupBy(
        "fault", "band"
    )
    baseline = materialize(history_by_bin.agg(F.log1p(F.sum("count"))))
    histograms = _fault_histograms(
        valid_trips(pending, by_file=True), time_zone, "source_file", "vendorid"
    )
    for bin_col in ("band", "corrected"):
        histograms = histograms.join(
            baseline.toDF("fault", bin_col, f"{bin_col}_fit"),
            ["fault", bin_col],
            "left",
        )
    trip_llr = F.zeroifnull("corrected_fit") - F.zeroifnull("band_fit")
    llr = F.sum(F.col("count") * trip_llr)
    return histograms.groupBy("source_file", "vendorid", "fault").agg(
        F.sum("count").alias("trip_count"),
        llr.alias("evidence"),
        (llr >= min_llr).alias("is_present"),
    )


def detect_outages(
    pending: DataFrame,
    history: DataFrame,
    remaining_fraction: float = 0.2,
    min_llr: float = 12.0,
) -> DataFrame:
    """Return the intervals in which most or all of a vendor's valid trips are missing.

    Each hour is scored by the LLR of an outage that leaves `remaining_fraction` of the vendor's
    trips versus its historical share. An interval is a maximal run of hours over which the LLR
    accumulates, from `first_hour` to `last_hour`. Every vendor in the history is checked regardless
    of volume, unless it is the only vendor and there are no other trips to compare against.
    """
    history, pending = (
        valid_trips(df.dropna(subset="vendorid")) for df in (history, pending)
    )
    vendor_counts = materialize(history.groupBy("vendorid").count())
    share = F.col("share")
    shares = vendor_counts.withColumn(
        "share", F.col("count") / vendor_counts.agg(F.sum("count")).scalar()
    )
    vendors = shares.filter(share < 1).select("vendorid", "share")

    hour = day_start(F.col(PICKUP)) + F.make_dt_interval(hours=F.hour(PICKUP))
    hourly_counts = materialize(pending.groupBy(hour.alias("hour"), "vendorid").count())
    hourly_totals = hourly_counts.groupBy("hour").agg(
        F.sum("count").alias("all_vendors")
    )
    days = hourly_counts.agg(F.collect_set(day_start(F.col("hour")))).scalar()
    hour_spine = (
        vendors.withColumn("days", days)
        .select("vendorid", "share", F.explode("days").alias("day"))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("hour", F.col("day") + F.make_dt_interval(hours="hour"))
        .join(hourly_totals, "hour")
    )

    observed = F.zeroifnull("count")
    llr = observed * math.log(remaining_fraction) - F.col("all_vendors") * F.log1p(
        share * (remaining_fraction - 1)
    )
    scored = hour_spine.join(hourly_counts, ["hour", "vendorid"], "left").withColumn(
        "evidence", llr
    )
    # The second pass trims hours that were included only because of a larger outage nearby.
    trimmed = _split_outage_intervals(
        _split_outage_intervals(scored.withColumn("stretch", F.lit(0)))
    )
    candidates = trimmed.groupBy("vendorid", "stretch").agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.sum(observed).alias("trip_count"),
        F.sum((F.col("all_vendors") - observed) * share / (1 - share)).alias(
            "expected_trips"
        ),
        F.sum("evidence").alias("evidence"),
    )
    return candidates.filter(F.col("evidence") >= min_llr).drop("stretch")


def _split_outage_intervals(hourly_df: DataFrame) -> DataFrame:
    """Split each `stretch` into runs of hours with a positive LLR CUSUM both forward and backward.

    The windows contain one row per vendor and hour, regardless of trip volume.
    """
    keys = ("vendorid", "stretch")
    for direction, order in {"before": F.asc("hour"), "after": F.desc("hour")}.items():
        cumulative = hourly_df.withColumn(
            direction, F.sum("evidence").over(running(*keys, order=[order]))
        )
        prior_min = F.least(
            F.min(direction).over(preceding(*keys, order=[order])), F.lit(0.0)
        )
        hourly_df = cumulative.withColumn(direction, F.col(direction) > prior_min)
    in_outage = F.col("before") & F.col("after")
    with_run_id = hourly_df.withColumn(
        "run", F.count_if(~in_outage).over(running(*keys, order=["hour"]))
    )
    return with_run_id.filter(in_outage).withColumn(
        "stretch", F.struct("stretch", "run")
    )
