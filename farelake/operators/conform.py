"""Helpers for conforming DataFrames to a target schema."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from farelake.functions.casts import safe_cast


def fields_by_name(schema: StructType) -> dict[str, StructField]:
    """Index the schema's fields by lowercase name for case-insensitive matching."""
    return {field.name.lower(): field for field in schema}


def quoted_column(field: StructField) -> Column:
    """Return the field's column, quoting its name to handle dots and backticks."""
    return F.col("`" + field.name.replace("`", "``") + "`")


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the target schema, keeping every row.

    Missing columns and values that cannot be cast become null. Extra columns are dropped.
    """
    if df.schema == target_schema:
        return df
    source_fields = fields_by_name(df.schema)

    def conform_column(target_field: StructField) -> Column:
        source_field = source_fields.get(target_field.name.lower())
        if source_field is None:
            return F.lit(None).cast(target_field.dataType)
        return safe_cast(
            quoted_column(source_field), source_field.dataType, target_field.dataType
        )

    return df.select(
        [conform_column(field).alias(field.name) for field in target_schema]
    )


def conform_and_union(dfs: Iterable[DataFrame], target_schema: StructType) -> DataFrame:
    """Conform one or more DataFrames to the target schema and union them."""
    return reduce(
        DataFrame.unionByName, [conform_to_schema(df, target_schema) for df in dfs]
    )
