"""Column expressions for trips: pickup month, duration and validation rules.

All expressions use the source trip file's column names, which are preserved in bronze.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.clock import month_start, seconds_between
from farelake.schemas import DROPOFF, PICKUP, TRIP_FILE_PATTERN

# The failure condition of each rule, in reporting order. Comparisons with null do not count as
# failures, and neither do equal timestamps, zeros or NaN.
VALIDATION_RULES = {
    "missing_pickup": f"{PICKUP} IS NULL",
    "missing_dropoff": f"{DROPOFF} IS NULL",
    "dropoff_before_pickup": f"{DROPOFF} < {PICKUP}",
    "negative_distance": "trip_distance < 0",
    "negative_amount": "total_amount < 0",
}

MAX_MILES = 100
MAX_MINUTES = 180


def fails_validation(*rule_names: str) -> Column:
    """Return whether the trip fails any of the named rules; never null."""
    return F.expr(
        " OR ".join(f"coalesce({VALIDATION_RULES[name]}, false)" for name in rule_names)
    )


def is_valid() -> Column:
    """Return whether the trip passes all validation rules; never null."""
    return ~fails_validation(*VALIDATION_RULES)


def failed_rule_names() -> Column:
    """Return an array of the names of the rules the trip fails, in reporting order."""
    failures = [
        F.when(F.expr(condition), F.lit(name))
        for name, condition in VALIDATION_RULES.items()
    ]
    return F.array_compact(F.array(*failures))


def pickup_month() -> Column:
    """Return the pickup timestamp truncated to the start of its month."""
    return month_start(F.col(PICKUP))


def trip_seconds() -> Column:
    """Return the wall-clock trip duration in whole seconds."""
    return seconds_between(F.col(PICKUP), F.col(DROPOFF))


def trip_minutes() -> Column:
    """Return the wall-clock trip duration in minutes."""
    return trip_seconds() / 60.0


def is_plausible_trip() -> Column:
    """Return whether distance and duration are positive and within the limits for model training."""
    miles = F.col("trip_distance")
    return (
        (miles > 0) & (miles <= MAX_MILES) & trip_seconds().between(1, MAX_MINUTES * 60)
    )


def is_from_trip_file() -> Column:
    """Return whether `source_file` matches the file name pattern used for ingestion."""
    prefix, suffix = TRIP_FILE_PATTERN.split("*")
    return F.col("source_file").startswith(prefix) & F.col("source_file").endswith(
        suffix
    )


def has_route() -> Column:
    """Return whether both location IDs are non-null."""
    return F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()


def has_distinct_endpoints() -> Column:
    """Return whether the pickup and dropoff location IDs differ; null if either is null."""
    return F.col("pulocationid") != F.col("dolocationid")
