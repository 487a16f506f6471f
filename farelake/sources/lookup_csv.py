"""Readers for the raw zone lookup CSV."""

from pyspark.sql import DataFrame

from farelake.schemas import LOOKUP_SCHEMA, TEXT, schema
from farelake.sources.paths import LakePath

# Backslashes are literal, and quotes inside a quoted field are escaped by doubling.
_DEFAULT_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "mode": "PERMISSIVE",
}


class InvalidLookupHeaderError(ValueError):
    """Raised when a required column is missing or duplicated in the zone lookup header."""


def read_lookup_by_header(path: LakePath, **csv_options: str) -> DataFrame:
    """Like `read_lookup_csv`, but match columns by name, ignoring case and order."""
    options = _DEFAULT_CSV_OPTIONS | csv_options
    raw_columns = path.spark.read.options(**options).csv(path.literal_glob).columns
    header = [name.strip().lower() for name in raw_columns]
    if invalid_columns := [
        name for name in LOOKUP_SCHEMA.names if header.count(name) != 1
    ]:
        raise InvalidLookupHeaderError(
            f"{path.name} needs one column each for: {', '.join(invalid_columns)}"
        )
    positional_schema = schema(
        **{f"field_{index}": TEXT for index in range(len(header))}
    )
    raw_df = (
        path.spark.read.schema(positional_schema)
        .options(**options)
        .csv(path.literal_glob)
    )
    return raw_df.selectExpr(
        *[f"field_{header.index(name)} AS {name}" for name in LOOKUP_SCHEMA.names]
    )


def read_lookup_csv(path: LakePath, **csv_options: str) -> DataFrame:
    """Read the zone lookup as four untrimmed string columns, matched by position.

    Blank lines are skipped. Empty and missing fields become null, and extra fields are dropped.
    `csv_options` are additional options for Spark's CSV reader, such as `sep`.
    """
    return (
        path.spark.read.schema(LOOKUP_SCHEMA)
        .options(**_DEFAULT_CSV_OPTIONS | csv_options)
        .csv(path.literal_glob)
    )
