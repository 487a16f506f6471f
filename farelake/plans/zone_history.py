"""Track zone versions as a type 2 slowly changing dimension (SCD2).

Gold restates all months using the latest lookup, while the history preserves a zone's name as of
pickup time. `valid_from` is inclusive and `valid_to` is exclusive; a null bound is open-ended.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import money
from farelake.operators.bronze import valid_trips
from farelake.operators.silver import clean_zones
from farelake.schemas import PICKUP, SILVER_LOOKUP_SCHEMA, TIME, ZONE_VERSION_SCHEMA
from farelake.sources.warehouse import Warehouse


def update_zone_history(
    warehouse: Warehouse,
    lookup_records: DataFrame,
    effective_from: datetime | None = None,
) -> None:
    """Apply a lookup snapshot at `effective_from`, closing missing versions and inserting new ones.

    `effective_from` is optional only for the initial load and must not precede the latest change.
    Whitespace padding and duplicates create no new versions, so reapplying a lookup is idempotent.
    """
    history = warehouse.zone_history.read_or_empty()
    if effective_from is None and not history.isEmpty():
        raise ValueError("a revised lookup needs the time from which it holds")
    if any(effective_from < change_ts for change_ts in _get_change_timestamps(history)):
        raise ValueError(f"the zone history has changes after {effective_from}")

    effective_ts = F.lit(effective_from and effective_from.isoformat()).cast(TIME)
    version = F.struct(*SILVER_LOOKUP_SCHEMA.names).alias("version")
    is_current = F.col("valid_to").isNull()
    current_versions = history.filter(is_current).select(
        version, "valid_from", F.lit(True).alias("known")
    )
    zones = clean_zones(lookup_records).dropna(subset=["locationid"])
    joined = current_versions.join(
        zones.select(version, F.lit(True).alias("listed")), "version", "full"
    )
    updated_versions = joined.select(
        "version.*",
        F.when(F.col("known"), F.col("valid_from"))
        .otherwise(effective_ts)
        .alias("valid_from"),
        F.when(F.col("listed").isNull(), effective_ts).alias("valid_to"),
    )
    warehouse.zone_history.replace(
        updated_versions.unionByName(history.filter(~is_current))
    )


def aggregate_trips_by_zone_version(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Return `pickups` and `revenue` of valid trips per zone version, using a point-in-time join.

    Trips are pre-aggregated by location ID and `era`, the interval between two history changes.
    """
    change_timestamps = [
        F.lit(change_ts.isoformat()).cast(TIME)
        for change_ts in _get_change_timestamps(history)
    ]
    prior_changes = [
        F.when(F.col(PICKUP) >= change_ts, change_ts) for change_ts in change_timestamps
    ]
    interval_start = F.array_max(F.array(F.lit(None).cast(TIME), *prior_changes)).alias(
        "era"
    )
    by_interval = valid_trips(trips).groupBy("pulocationid", interval_start)
    totals = by_interval.agg(
        F.count("*").alias("pickups"),
        money.accumulate_amounts("total_amount").alias("revenue"),
    )

    join_condition = F.expr("""locationid = pulocationid
        AND (valid_from IS NULL OR valid_from <= era)
        AND (valid_to IS NULL OR era IS NULL OR era < valid_to)""")
    by_version = history.join(totals, join_condition, "left").groupBy(
        ZONE_VERSION_SCHEMA.names
    )
    return by_version.agg(
        F.zeroifnull(F.sum("pickups")).alias("pickups"),
        F.zeroifnull(money.total(money.merge_accumulators("revenue"))).alias("revenue"),
    )


def _get_change_timestamps(history: DataFrame) -> list[datetime]:
    """Return the distinct timestamps at which versions start or end, one per revision."""
    timestamps = (
        history.select(F.explode(F.array("valid_from", "valid_to"))).dropna().distinct()
    )
    return [timestamp for (timestamp,) in timestamps.collect()]
