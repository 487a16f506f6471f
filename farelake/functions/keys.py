"""Row keys: published hash IDs and a cheap fingerprint for duplicate detection."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Serialization format for all published IDs. Changing either value invalidates existing row IDs.
FIELD_SEPARATOR = "||"
NULL_TEXT = "NULL"


def row_id(columns: Sequence[str]) -> Column:
    """Return the standard row ID: the hex SHA-256 of the values as a delimited string.

    Null collides with the string NULL, and a separator inside a value is indistinguishable from
    one between values.
    """
    string_exprs = ", ".join(
        f"coalesce(string(`{name}`), '{NULL_TEXT}')" for name in columns
    )
    return F.expr(f"sha2(concat_ws('{FIELD_SEPARATOR}', {string_exprs}), 256)")


def unambiguous_id(columns: Sequence[str]) -> Column:
    """Return the hex SHA-256 of the values as a JSON array, so distinct values get distinct IDs."""
    return F.sha2(
        F.to_json(F.array([F.col(name).cast("string") for name in columns])), 256
    )


def fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a deterministic 64-bit row hash. Combine two seeds for 128 bits.

    This avoids string formatting, so it is much cheaper than `row_id`. Spark's hash skips nulls, so
    each value is followed by a null flag to keep (1, null) and (null, 1) from colliding.
    """
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return F.expr(f"xxhash64({seed}, {hash_inputs})")
