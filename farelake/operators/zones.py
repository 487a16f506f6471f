"""Join the zone lookup to rows by location id.

No broadcast hint is used. Spark broadcasts the lookup automatically while it is small enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOCATION_COLUMN_BY_ROLE = {"pickup": "pulocationid", "dropoff": "dolocationid"}


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Return the minimum `zone` and `borough` per non-null id, so that joins cannot fan out."""
    valid_zones = zones.filter(F.col("locationid").isNotNull())
    min_exprs = [F.min(name).alias(name) for name in ("zone", "borough")]
    return valid_zones.groupBy("locationid").agg(*min_exprs)


def join_pickup_and_dropoff_zones(
    df: DataFrame, zones: DataFrame, attribute: str
) -> DataFrame:
    """Add `pickup_<attribute>` and `dropoff_<attribute>`, which are null for unmatched ids.

    Each input row appears once per combination of matching pickup and dropoff lookup rows.
    """
    for role, join_key in LOCATION_COLUMN_BY_ROLE.items():
        lookup_df = zones.select("locationid", attribute).toDF(
            join_key, f"{role}_{attribute}"
        )
        df = df.join(lookup_df, join_key, "left")
    return df
