"""Arithmetic on timezone-naive (TIMESTAMP_NTZ) timestamps.

`date_trunc`, `unix_timestamp` and `timestampdiff` interpret naive timestamps in the session time
zone and shift them around DST transitions. These functions only use a time zone if passed one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_BEFORE_1970 = 62_135_596_800


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month").cast("timestamp_ntz")


def day_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def to_whole_seconds(timestamp: Column) -> Column:
    """Return the seconds since 0001-01-01 00:00:00, truncating fractional seconds."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("long")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.floor(to_whole_seconds(timestamp) / bucket_seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed wall-clock seconds from `start` to `end`, truncating both to seconds."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def elapsed_seconds(start: Column, end: Column, timezone: str) -> Column:
    """Like `seconds_between`, but account for UTC offset changes such as DST in `timezone`.

    Nonexistent or ambiguous local times use the offset in effect before the transition.
    """
    return _to_unix_seconds(end, timezone) - _to_unix_seconds(start, timezone)


def _to_unix_seconds(timestamp: Column, timezone: str) -> Column:
    """Convert local time to Unix seconds. Unlike `convert_timezone`, this resolves the zone once."""
    as_if_utc = F.timestamp_seconds(to_whole_seconds(timestamp) - _SECONDS_BEFORE_1970)
    return F.unix_seconds(F.to_utc_timestamp(as_if_utc, timezone))
