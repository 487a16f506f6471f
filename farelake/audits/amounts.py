"""Amount audits: mismatched totals, reversals and per-route fare outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.money import exact_difference, exact_sum, to_cents
from farelake.functions.trips import has_route, is_valid, pickup_month
from farelake.operators.bronze import (
    distinct_trips,
    deduplicate_trips_with_id,
    identity,
)
from farelake.operators.ordering import exact_percentiles, rank_by_hex_id
from farelake.schemas import CHARGE_COLUMNS, DROPOFF, PICKUP, ROUTE_KEY, TRIP_SCHEMA
from farelake.scratch import checkpoint, materialize

# Columns that match a reversal to its charge, together with the absolute amount.
_TRIP_KEY_COLUMNS = ["vendorid", PICKUP, DROPOFF, *ROUTE_KEY]


def find_total_mismatches(trips: DataFrame) -> DataFrame:
    """Reconcile `total_amount` with the sum of its nine charge columns, per month and vendor."""
    abs_diff = F.abs(
        exact_difference(
            F.col("total_amount"), [F.col(name) for name in CHARGE_COLUMNS]
        )
    )
    checked = distinct_trips(
        trips.filter(F.col("total_amount").isNotNull()).withColumn("gap", abs_diff)
    )
    return checked.groupBy(pickup_month().alias("month"), "vendorid").agg(
        F.count("*").alias("checked_rows"),
        F.count_if(F.col("gap") != 0).alias("mismatched_rows"),
        exact_sum("gap").alias("total_abs_gap"),
        F.max("gap").alias("max_abs_gap"),
    )


def match_reversals(trips: DataFrame) -> DataFrame:
    """Return each negative amount with the id of the charge it cancels, or null if unmatched.

    Among rows with the same vendor, times, route and absolute amount, the n-th reversal by id
    matches the n-th charge. Matching on rank keeps the join one-to-one regardless of group size.
    """
    amount = F.col("total_amount")
    match_key = F.struct(*_TRIP_KEY_COLUMNS, F.abs(amount).alias("size"))

    # Most charges have no reversal. Prefilter by hash to avoid computing their ids and ranks.
    hashed = trips.withColumn("hash", F.xxhash64(match_key))
    reversal_hashes = materialize(hashed.filter(amount < 0).select("hash").distinct())
    candidates = hashed.filter(amount != 0).join(reversal_hashes, "hash", "left_semi")

    deduped = deduplicate_trips_with_id(candidates).select(
        match_key.alias("ride"), "total_amount", "raw_trip_id"
    )
    ranked = rank_by_hex_id(
        checkpoint(deduped), ["ride", "total_amount"], "raw_trip_id"
    )
    pairs = ranked.groupBy("ride", "rank").agg(
        F.max(F.when(amount < 0, F.col("raw_trip_id"))).alias("reversal_id"),
        F.min(amount).alias("total_amount"),
        F.max(F.when(amount > 0, F.col("raw_trip_id"))).alias("charge_id"),
    )
    return pairs.filter(F.col("reversal_id").isNotNull()).drop("ride", "rank")


def net_revenue(trips: DataFrame) -> DataFrame:
    """Build a monthly revenue bridge from the valid trips counted in gold to net trips and revenue.

    `resent` covers duplicates of a trip beyond the first file that contains it. `reversed` covers
    the remaining charges cancelled by a reversal, with each reversal counted once.
    """
    amount = F.col("total_amount")
    is_reversal = F.coalesce(amount < 0, F.lit(False))
    deduped = (
        trips.filter(is_valid() | is_reversal)
        .groupBy(*identity(TRIP_SCHEMA.names), *_TRIP_KEY_COLUMNS, amount)
        .agg(F.count_distinct("source_file").alias("files"))
    )
    per_key = deduped.groupBy(*_TRIP_KEY_COLUMNS, F.abs(amount).alias("size")).agg(
        F.sum(F.when(~is_reversal, F.col("files"))).alias("valid"),
        F.count_if(~is_reversal).alias("charges"),
        F.count_if(is_reversal).alias("reversals"),
    )
    valid = F.col("valid")
    charges = F.col("charges")
    cancelled = F.least("charges", "reversals")
    bridge_counts = {
        "valid": valid,
        "resent": valid - charges,
        "reversed": cancelled,
        "net": charges - cancelled,
    }
    agg_exprs = []
    for name, count in bridge_counts.items():
        agg_exprs.append(F.sum(count).alias(f"{name}_trips"))
        agg_exprs.append((F.sum(count * F.col("cents")) / 100).alias(f"{name}_revenue"))
    with_cents = per_key.filter(charges > 0).withColumn(
        "cents", F.zeroifnull(to_cents(F.col("size")))
    )
    return with_cents.groupBy(pickup_month().alias("month")).agg(*agg_exprs)


def find_fare_outliers(
    trips: DataFrame, iqr_multiplier: int = 3, min_trips: int = 10
) -> DataFrame:
    """Return valid trips with amounts over `iqr_multiplier` IQRs outside their route's quartiles.

    Routes with fewer than `min_trips` amounts are skipped. Ids are computed only for outliers.
    """
    eligible = trips.filter(
        is_valid() & has_route() & F.col("total_amount").isNotNull()
    )
    percentile_cols = {"q1": 25, "q3": 75}
    quartiles = exact_percentiles(
        distinct_trips(eligible), ROUTE_KEY, F.col("total_amount"), percentile_cols
    )
    baseline = materialize(quartiles.filter(F.col("size") >= min_trips).drop("size"))

    amount, q1, q3 = (to_cents(F.col(name)) for name in ("total_amount", "q1", "q3"))
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(amount < q1 - margin, "low").when(amount > q3 + margin, "high")
    outliers = deduplicate_trips_with_id(
        eligible.join(baseline, ROUTE_KEY).filter(side.isNotNull())
    )
    return outliers.select(
        "raw_trip_id", *ROUTE_KEY, "total_amount", "q1", "q3", side.alias("side")
    )
