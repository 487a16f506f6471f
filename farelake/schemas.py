"""Schemas of the source files and the warehouse layers.

All timestamps are TIMESTAMP_NTZ (wall-clock time), so no result depends on the session time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by the given nullable columns."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The schema of a trip file. Every raw_trip_id depends on the column order, so it must not change.
TRIP_SCHEMA = schema(
    vendorid=INT,
    tpep_pickup_datetime=TIME,
    tpep_dropoff_datetime=TIME,
    passenger_count=LONG,
    trip_distance=DOUBLE,
    ratecodeid=LONG,
    store_and_fwd_flag=TEXT,
    pulocationid=INT,
    dolocationid=INT,
    payment_type=LONG,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    cbd_congestion_fee=DOUBLE,
)
RAW_TRIP_SCHEMA = schema(TRIP_SCHEMA, source_file=TEXT)
BRONZE_TRIP_SCHEMA = schema(RAW_TRIP_SCHEMA, load_timestamp=TIME, raw_trip_id=TEXT)
SILVER_TRIP_SCHEMA = schema(
    trip_id=TEXT,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    pickup_month=TIME,
    trip_duration_minutes=DOUBLE,
    trip_distance=DOUBLE,
    total_amount=DOUBLE,
    pulocationid=INT,
    dolocationid=INT,
    payment_type=INT,
    is_valid_record=BOOLEAN,
)

LOOKUP_SCHEMA = schema(locationid=TEXT, borough=TEXT, zone=TEXT, service_zone=TEXT)
BRONZE_LOOKUP_SCHEMA = schema(
    LOOKUP_SCHEMA, source_file=TEXT, load_timestamp=TIME, raw_lookup_id=TEXT
)
SILVER_LOOKUP_SCHEMA = schema(
    locationid=INT, borough=TEXT, zone=TEXT, service_zone=TEXT
)
ZONE_VERSION_SCHEMA = schema(SILVER_LOOKUP_SCHEMA, valid_from=TIME, valid_to=TIME)

GOLD_SCHEMA = schema(
    gold_record_id=TEXT,
    month=TIME,
    pickup_zone=TEXT,
    dropoff_zone=TEXT,
    trip_count=LONG,
    total_revenue=DOUBLE,
    avg_distance=DOUBLE,
)

MANIFEST_SCHEMA = schema(source_file=TEXT, processed_at=TIME)
FAULT_COUNTS_SCHEMA = schema(
    MANIFEST_SCHEMA,
    pulocationid=INT,
    trip_rows=LONG,
    invalid_time_records=LONG,
    negative_values=LONG,
    invalid_records_silver=LONG,
)
ARRIVAL_SCHEMA = schema(file_name=TEXT, arrived_at=TIME)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_KEY = ["pulocationid", "dolocationid"]
GOLD_KEY = ["month", "pickup_zone", "dropoff_zone"]
GOLD_METRICS = ["trip_count", "total_revenue", "avg_distance"]
SURCHARGE_COLUMNS = [
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
]
CHARGE_COLUMNS = ["fare_amount", "tip_amount", "tolls_amount", *SURCHARGE_COLUMNS]

# Source file names for trips and the zone lookup.
TRIP_FILE_PATTERN = "yellow_tripdata_*.parquet"
LOOKUP_FILE = "taxi_zone_lookup.csv"
