"""Bronze layer rules: deduplicate rows within each file, preserve values and assign stable ids.

Functions that take `trips` accept raw rows (the trip columns and `source_file`) or bronze rows.
Bronze rows are detected by `raw_trip_id`; they are already deduplicated and are not shuffled again.
Frequent duplicates are dropped before the shuffle, so even billions of copies cause no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.keys import NULL_TEXT, fingerprint, row_id
from farelake.functions.packing import shuffle_packed
from farelake.functions.trips import is_valid, pickup_month
from farelake.operators.repeats import split_duplicate_candidates
from farelake.schemas import (
    DOUBLE,
    DROPOFF,
    LOOKUP_SCHEMA,
    LOOKUP_FILE,
    PICKUP,
    RAW_TRIP_SCHEMA,
    ROUTE_KEY,
)
from farelake.scratch import materialize
from farelake.sizing import ROWS_PER_TASK, task_count

_FLAG_COLUMN = "store_and_fwd_flag"
_MEASURE_COLUMNS = [field.name for field in RAW_TRIP_SCHEMA if field.dataType == DOUBLE]
_FILE_AND_TIME_COLUMNS = ["source_file", PICKUP, DROPOFF]
_ROWS_PER_PROBE = 1000

# Below this row count, a full shuffle is cheaper than the extra jobs needed to avoid most of it.
_LARGE_LOAD_ROWS = 1_000_000

# Maximum fraction of a file's trips treated as late-arriving. Any more count as its regular period.
_MAX_LATE_FRACTION = 0.1

# These vary per trip. Codes and fixed fees are low-cardinality and compress well in the shuffle.
_HIGH_CARDINALITY_COLUMNS = [
    *ROUTE_KEY,
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
]


def _is_bronze(trips: DataFrame) -> bool:
    return "raw_trip_id" in trips.columns


def identity(columns: list[str]) -> list[Column]:
    """Return a 128-bit fingerprint of the columns as `high_bits` and `low_bits`.

    Grouping by the fingerprint keeps the columns themselves out of the shuffle. Across ten trillion
    rows, the probability of any collision is below one in a trillion.
    """
    return [
        fingerprint(columns, 0).alias("high_bits"),
        fingerprint(columns, 1).alias("low_bits"),
    ]


def with_row_identity(trips: DataFrame) -> DataFrame:
    """Add `high_bits` and `low_bits`, which match between rows exactly when `raw_trip_id` would."""
    helper_columns = {
        "negative_zeros": _negative_zero_bitmask(),
        "flag_text": F.coalesce(_FLAG_COLUMN, F.lit(NULL_TEXT)),
    }
    hash_columns = [
        name for name in RAW_TRIP_SCHEMA.names if name != _FLAG_COLUMN
    ] + list(helper_columns)
    return (
        trips.withColumns(helper_columns)
        .select("*", *identity(hash_columns))
        .drop(*helper_columns)
    )


def _negative_zero_bitmask() -> Column:
    """Return a bitmask with one bit set for each measure that is -0.0."""
    bits = (
        f"IF({name} = 0 AND power({name}, -1) < 0, {1 << bit}, 0)"
        for bit, name in enumerate(_MEASURE_COLUMNS)
    )
    return F.expr(" | ".join(bits))


def distinct_trips(trips: DataFrame, by_file: bool = False) -> DataFrame:
    """Deduplicate trips like `deduplicate_trips_with_id`, but without adding ids.

    Only columns used downstream are shuffled. Set `by_file` if `source_file` is one of them. The
    result is the same, but Spark's hash aggregate only supports strings as grouping keys, so it
    would otherwise fall back to a sort aggregate.
    """
    if _is_bronze(trips):
        return trips
    fingerprint_columns = ["high_bits", "low_bits"]
    keys = [*fingerprint_columns, "source_file"] if by_file else fingerprint_columns
    return with_row_identity(trips).dropDuplicates(keys).drop(*fingerprint_columns)


def valid_trips(trips: DataFrame, by_file: bool = False) -> DataFrame:
    """Return the valid, deduplicated trips that metrics are computed on."""
    return distinct_trips(trips.filter(is_valid()), by_file)


def deduplicate_trips_with_id(trips: DataFrame) -> DataFrame:
    """Deduplicate trips and add `raw_trip_id`, preserving the original values."""
    if _is_bronze(trips):
        return trips
    return _with_trip_id(deduplicate_raw_rows(trips))


def _with_trip_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("raw_trip_id", row_id(RAW_TRIP_SCHEMA.names))


def prepare_trips_for_write(trips: DataFrame) -> DataFrame:
    """Deduplicate trips, add ids and partition them so that writing by file needs no extra shuffle.

    A trip with a unique file, timestamps and route cannot be a duplicate. In a large load, such
    trips stay in their input partition, and only duplicate candidates are shuffled and compared by
    value. Late-arriving trips are shuffled with the candidates, so that expiring them does not
    rewrite the bulk of their file.
    """
    if _is_bronze(trips):
        return trips
    row_count, max_group_size = _estimate_size_and_skew(trips)
    should_split = row_count >= _LARGE_LOAD_ROWS and max_group_size <= ROWS_PER_TASK
    if should_split and (
        split := _split_duplicate_candidates_and_late_trips(trips, row_count)
    ):
        candidates, unique_trips = split
        deduplicated = deduplicate_trips_with_id(
            repartition_by_file_and_time(materialize(candidates), packed=True)
        )
        return _with_trip_id(unique_trips).unionByName(deduplicated)
    return deduplicate_trips_with_id(
        _range_partition_trips(trips, row_count, max_group_size, packed=True)
    )


def _split_duplicate_candidates_and_late_trips(
    trips: DataFrame, rows: int
) -> tuple[DataFrame, ...] | None:
    """Split duplicate candidates and late-arriving trips from all other trips.

    A trip is late if it precedes its file's first month, which is estimated from a sample. The
    estimate is materialized so that both sides of the split use the same cutoff.
    """
    sample = trips.select("source_file", PICKUP).sample(1 / _ROWS_PER_PROBE, seed=0)
    first_month = F.percentile_approx(pickup_month(), _MAX_LATE_FRACTION).alias(
        "first_month"
    )
    cutoffs = materialize(sample.groupBy("source_file").agg(first_month))
    with_cutoff = trips.join(F.broadcast(cutoffs), "source_file", "left")
    is_late = F.col(PICKUP) < F.col("first_month")
    split = split_duplicate_candidates(
        with_cutoff, [*_FILE_AND_TIME_COLUMNS, *ROUTE_KEY], rows, is_late
    )
    return split and tuple(df.select(trips.columns) for df in split)


def deduplicate_raw_rows(trips: DataFrame) -> DataFrame:
    """Return one full raw row per id, deduplicating by value to keep the id out of the shuffle.

    Value equality and id equality differ in two cases. Grouping normalises -0.0 to 0.0 while the id
    distinguishes them, so the signs are preserved in a bitmask. A null flag and the string NULL
    produce the same id, so they are grouped together.
    """
    deduplicated = trips.withColumns(
        {
            "negative_zeros": _negative_zero_bitmask(),
            "has_flag": F.col(_FLAG_COLUMN).isNotNull(),
            _FLAG_COLUMN: F.coalesce(_FLAG_COLUMN, F.lit(NULL_TEXT)),
        }
    ).dropDuplicates([*RAW_TRIP_SCHEMA.names, "negative_zeros"])
    restored_columns = {
        name: F.expr(f"IF(negative_zeros & {1 << bit} = 0, {name}, -0.0D)")
        for bit, name in enumerate(_MEASURE_COLUMNS)
    }
    restored_columns[_FLAG_COLUMN] = F.when(F.col("has_flag"), F.col(_FLAG_COLUMN))
    return deduplicated.withColumns(restored_columns).drop("negative_zeros", "has_flag")


def repartition_by_file_and_time(trips: DataFrame, packed: bool = False) -> DataFrame:
    """Range-partition raw rows by source file and time into partitions of bounded size.

    Duplicates are co-located, so neither `deduplicate_trips_with_id` nor a write by file or month
    needs another shuffle. The partition count is estimated from a sample. If rows with the same
    timestamps could overflow a partition, they are deduplicated first and further columns are added
    to the partition key. Bronze rows are returned unchanged.

    Setting `packed` reduces shuffle size by about a quarter at a small CPU cost.
    """
    if _is_bronze(trips):
        return trips
    return _range_partition_trips(trips, *_estimate_size_and_skew(trips), packed)


def _estimate_size_and_skew(trips: DataFrame) -> tuple[int, int]:
    """Estimate the row count and the size of the largest group sharing a file and timestamps."""
    sample = trips.select(_FILE_AND_TIME_COLUMNS).sample(1 / _ROWS_PER_PROBE, seed=0)
    sample_counts = (
        sample.groupBy(_FILE_AND_TIME_COLUMNS)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    row_count, max_group_size = (
        (count or 0) * _ROWS_PER_PROBE for count in sample_counts
    )
    return row_count, max_group_size


def _range_partition_trips(
    trips: DataFrame, rows: int, max_group_size: int, packed: bool
) -> DataFrame:
    num_partitions = task_count(trips.sparkSession, rows)
    if max_group_size <= ROWS_PER_TASK:
        packed_columns = _HIGH_CARDINALITY_COLUMNS if packed else []
        return shuffle_packed(
            trips,
            packed_columns,
            lambda df: df.repartitionByRange(num_partitions, *_FILE_AND_TIME_COLUMNS),
        )
    extra_keys = [
        name
        for name in RAW_TRIP_SCHEMA.names
        if name not in (*_FILE_AND_TIME_COLUMNS, _FLAG_COLUMN)
    ]
    return deduplicate_raw_rows(trips).repartitionByRange(
        num_partitions, *_FILE_AND_TIME_COLUMNS, *extra_keys
    )


def with_lookup_id(records: DataFrame) -> DataFrame:
    """Add the `source_file` lineage column and `raw_lookup_id` to lookup records."""
    with_lineage = records.withColumn("source_file", F.lit(LOOKUP_FILE))
    return with_lineage.withColumn(
        "raw_lookup_id", row_id([*LOOKUP_SCHEMA.names, "source_file"])
    )


def deduplicate_lookup_with_id(records: DataFrame) -> DataFrame:
    """Return one unchanged record per `raw_lookup_id`, keeping the minimum for determinism."""
    min_record = F.min(F.struct(*LOOKUP_SCHEMA.names, "source_file")).alias("record")
    deduplicated = with_lookup_id(records).groupBy("raw_lookup_id").agg(min_record)
    return deduplicated.select("record.*", "raw_lookup_id")


def with_load_timestamp(rows: DataFrame) -> DataFrame:
    """Add `load_timestamp`, set for all rows to the start time of the query that writes them."""
    return rows.withColumn("load_timestamp", F.localtimestamp())
