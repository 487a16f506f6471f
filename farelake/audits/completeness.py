"""Completeness audits: late-arriving trips and gaps in vendor feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import money
from farelake.functions.trips import pickup_month
from farelake.operators.bronze import valid_trips
from farelake.operators.ordering import running
from farelake.schemas import PICKUP
from farelake.scratch import checkpoint


def monthly_load_history(trips: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each month's cumulative valid trip count and revenue after every load.

    Files missing from the manifest are treated as one final load with a null `processed_at`.
    """
    loads = (
        valid_trips(trips, by_file=True)
        .groupBy(pickup_month().alias("month"), "source_file")
        .agg(
            F.count("*").alias("trips"),
            money.accumulate_amounts("total_amount").alias("revenue"),
        )
        .join(manifest, "source_file", "left")
        .groupBy("month", "processed_at")
        .agg(
            F.sum("trips").alias("trips_added"),
            money.merge_accumulators("revenue").alias("revenue"),
        )
    )
    running_window = running("month", order=[F.asc_nulls_last("processed_at")])
    trips_added = F.sum("trips_added")
    return loads.select(
        "month",
        "processed_at",
        "trips_added",
        trips_added.over(running_window).alias("trip_count"),
        money.total(money.merge_accumulators("revenue", running_window)).alias(
            "revenue"
        ),
        (
            trips_added.over(running_window)
            / trips_added.over(Window.partitionBy("month"))
        ).alias("completeness"),
    )


def vendor_coverage(trips: DataFrame, z_threshold: float = 4.0) -> DataFrame:
    """Compare each vendor's daily valid trip count with the count expected from its monthly share.

    In each month a vendor is active, it has a row for every day with trips from any vendor. `is_gap`
    flags a shortfall above both half the expected count and `z_threshold` Poisson standard deviations.
    """
    pickup_date = F.col(PICKUP).cast("date")
    counts = checkpoint(
        valid_trips(trips.filter(F.col("vendorid").isNotNull()))
        .groupBy(
            F.trunc(pickup_date, "month").alias("month"),
            pickup_date.alias("pickup_date"),
            "vendorid",
        )
        .agg(F.count("*").alias("trip_count"))
    )
    daily_totals = counts.groupBy("pickup_date").agg(
        F.sum("trip_count").alias("all_vendors")
    )
    vendor_totals = counts.groupBy("month", "vendorid").agg(
        F.sum("trip_count").alias("trips")
    )
    date_spine = vendor_totals.withColumn(
        "share", F.col("trips") / F.sum("trips").over(Window.partitionBy("month"))
    ).withColumn(
        "day_number", F.explode(F.sequence(F.lit(0), F.day(F.last_day("month")) - 1))
    )

    expected = F.col("share") * F.col("all_vendors")
    shortfall = expected - F.col("trip_count")
    return (
        date_spine.withColumn("pickup_date", F.date_add("month", "day_number"))
        .join(daily_totals, "pickup_date")
        .join(counts.drop("month"), ["pickup_date", "vendorid"], "left")
        .fillna(0, ["trip_count"])
        .select(
            "pickup_date",
            "vendorid",
            "trip_count",
            expected.alias("expected_trips"),
            (
                shortfall > F.greatest(expected / 2, z_threshold * F.sqrt(expected))
            ).alias("is_gap"),
        )
    )
