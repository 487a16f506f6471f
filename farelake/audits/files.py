"""File-level audits: redeliveries, overlaps and trips outside the file's month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import money
from farelake.functions.trips import pickup_month
from farelake.operators.bronze import distinct_trips, identity
from farelake.schemas import PICKUP, TIME, TRIP_SCHEMA
from farelake.scratch import checkpoint, materialize

_MONTH_IN_NAME = r"\Ayellow_tripdata_((?!0000)[0-9]{4}-[0-9]{2})"


def compare_redeliveries(queued: DataFrame, raw: DataFrame) -> DataFrame:
    """Classify each queued file as `new`, `identical` or `changed` against the same-named raw file.

    Files are compared as multisets of rows: order is ignored, but duplicates count.
    """
    queued_files = materialize(queued.select("source_file").distinct())
    matching_raw = raw.join(queued_files, "source_file", "left_semi")

    def hash_and_tag(df: DataFrame, is_queued: bool) -> DataFrame:
        hashed = df.select("source_file", *identity(TRIP_SCHEMA.names))
        return hashed.withColumn("is_queued", F.lit(is_queued))

    hash_counts = (
        hash_and_tag(queued, True)
        .unionByName(hash_and_tag(matching_raw, False))
        .groupBy("source_file", "high_bits", "low_bits")
        .agg(
            F.count_if("is_queued").alias("queued"),
            F.count_if(~F.col("is_queued")).alias("raw"),
        )
    )
    count_diff = F.col("queued") - F.col("raw")
    per_file = hash_counts.groupBy("source_file").agg(
        F.sum("queued").alias("queued_rows"),
        F.sum("raw").alias("raw_rows"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("rows_only_queued"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("rows_only_raw"),
    )
    status = (
        F.when(F.col("raw_rows") == 0, "new")
        .when(F.col("rows_only_queued") + F.col("rows_only_raw") == 0, "identical")
        .otherwise("changed")
    )
    return per_file.select("source_file", status.alias("status"), *per_file.columns[1:])


def find_file_overlaps(trips: DataFrame) -> DataFrame:
    """Return overlapping file pairs with their shared trip count, amount and share of the smaller file.

    Trips are first aggregated by the *set* of files that contain them. Pairs are then generated
    from those few sets rather than from individual trips.
    """
    per_trip = trips.groupBy(*identity(TRIP_SCHEMA.names), "total_amount").agg(
        F.sort_array(F.collect_set("source_file")).alias("files")
    )
    file_sets = per_trip.groupBy("files").agg(
        F.count("*").alias("trips"),
        money.accumulate_amounts("total_amount").alias("amount"),
    )
    exploded = checkpoint(
        file_sets.select("*", F.posexplode("files").alias("position", "file_a"))
    )
    later_files = F.slice("files", F.col("position") + 2, F.size("files"))
    pairs = (
        exploded.withColumn("file_b", F.explode(later_files))
        .groupBy("file_a", "file_b")
        .agg(
            F.sum("trips").alias("shared_trips"),
            money.total(money.merge_accumulators("amount")).alias("shared_amount"),
        )
    )
    trip_counts = exploded.groupBy("file_a").agg(F.sum("trips").alias("size_a"))
    with_counts = pairs.join(trip_counts, "file_a").join(
        trip_counts.toDF("file_b", "size_b"), "file_b"
    )
    overlap = F.col("shared_trips") / F.least("size_a", "size_b")
    return with_counts.select(*pairs.columns, overlap.alias("overlap"))


def audit_file_periods(trips: DataFrame) -> DataFrame:
    """Count each file's trips picked up in, before and after the month in its file name."""
    monthly_counts = (
        distinct_trips(trips, by_file=True)
        .groupBy("source_file", pickup_month().alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.min(PICKUP).alias("first"),
            F.max(PICKUP).alias("last"),
        )
    )
    parsed_month = F.regexp_extract("source_file", _MONTH_IN_NAME, 1).try_cast(TIME)
    month = F.col("month")
    file_month = F.col("file_month")
    period_conditions = {
        "in_month": month == file_month,
        "before_month": month < file_month,
        "after_month": month > file_month,
        "undated": month.isNull() | file_month.isNull(),
    }
    count_exprs = [
        F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(name)
        for name, condition in period_conditions.items()
    ]
    return (
        monthly_counts.withColumn("file_month", parsed_month)
        .groupBy("source_file", "file_month")
        .agg(
            F.sum("rows").alias("bronze_rows"),
            *count_exprs,
            F.min("first").alias("first_pickup"),
            F.max("last").alias("last_pickup"),
        )
    )
