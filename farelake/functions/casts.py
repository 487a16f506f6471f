"""Safe casts for dirty input. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, TimestampType

from farelake.schemas import TEXT, TIME

# Spark's casts accept more than these formats (tabs, bare years, time zone suffixes), so strings
# are validated against a regex first.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def _parse(text: Column, pattern: str, target_type: DataType) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(target_type))


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast `value` from `source_type` to `target_type`, returning null if invalid or out of range.

    Strings may be padded with spaces. Integers must be digits with an optional sign, and timestamps
    must match yyyy-MM-dd HH:mm:ss. Fractional values are truncated when cast to an integer type.
    Timezone-aware timestamps keep the UTC value stored in the source file.
    """
    if source_type == target_type:
        return value
    if source_type == TEXT and isinstance(target_type, IntegralType):
        return _parse(value, _INTEGER_PATTERN, target_type)
    if source_type == TEXT and target_type == TIME:
        return _parse(value, _TIMESTAMP_PATTERN, target_type)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.when(value < 2.0**63, value.try_cast(target_type))
    if isinstance(source_type, TimestampType) and target_type == TIME:
        since_epoch = F.unix_micros(value) * F.expr("INTERVAL '0.000001' SECOND")
        return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return value.try_cast(target_type)
