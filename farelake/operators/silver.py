"""Silver transformations: standardize names and types, and flag invalid rows without dropping them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.keys import row_id
from farelake.functions.trips import (
    failed_rule_names,
    is_valid,
    pickup_month,
    trip_minutes,
)
from farelake.operators.bronze import deduplicate_trips_with_id
from farelake.operators.conform import conform_to_schema
from farelake.schemas import (
    DROPOFF,
    PICKUP,
    SILVER_LOOKUP_SCHEMA,
    SILVER_TRIP_SCHEMA,
    TEXT,
)

# Columns hashed to produce trip_id, in order.
_TRIP_ID_FIELDS = [
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_month",
    "trip_duration_minutes",
    "trip_distance",
    "total_amount",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "raw_trip_id",
]


def clean_trips(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one silver row per bronze row, with the bronze `extra_columns` appended.

    `trip_id` is derived from the unique `raw_trip_id`, so it is also unique without a shuffle.
    """
    standardized_df = deduplicate_trips_with_id(trips).withColumns(
        {
            "pickup_datetime": F.col(PICKUP),
            "dropoff_datetime": F.col(DROPOFF),
            "pickup_month": pickup_month(),
            "trip_duration_minutes": trip_minutes(),
            "payment_type": F.col("payment_type").try_cast("int"),
            "is_valid_record": is_valid(),
        }
    )
    return standardized_df.withColumn("trip_id", row_id(_TRIP_ID_FIELDS)).select(
        *SILVER_TRIP_SCHEMA.names, *extra_columns
    )


def invalid_trips(trips: DataFrame) -> DataFrame:
    """Return invalid bronze rows with their first failed rule and the number of failed rules."""
    invalid_df = deduplicate_trips_with_id(trips.filter(~is_valid()))
    failed_rules = failed_rule_names()
    return invalid_df.withColumns(
        {"reason": F.get(failed_rules, 0), "rules_broken": F.size(failed_rules)}
    )


def clean_zones(records: DataFrame) -> DataFrame:
    """Drop lookup records without an id, cast the id to integer, trim strings and deduplicate.

    A malformed id becomes null and matches no trip. An id with two descriptions keeps both.
    """
    typed_df = conform_to_schema(
        records.dropna(subset=["locationid"]), SILVER_LOOKUP_SCHEMA
    )
    string_columns = [
        field.name for field in SILVER_LOOKUP_SCHEMA if field.dataType == TEXT
    ]
    return typed_df.withColumns(
        {name: F.trim(name) for name in string_columns}
    ).distinct()
