"""Column-level audits: value profiling and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from farelake.functions.casts import safe_cast
from farelake.operators.conform import quoted_column, fields_by_name
from farelake.schemas import DOUBLE, LONG, TEXT, TIME, TRIP_SCHEMA

# Store each value in the struct field for its type to avoid string conversion and precision loss.
_VALUE_FIELD_TYPES = {"whole": LONG, "real": DOUBLE, "time": TIME, "text": TEXT}


def _to_typed_struct(position: int, field: StructField) -> Column:
    data_type = LONG if isinstance(field.dataType, IntegralType) else field.dataType
    field_exprs = []
    for value_field, value_type in _VALUE_FIELD_TYPES.items():
        value = field.name if value_type == data_type else "NULL"
        field_exprs.append(
            f"CAST({value} AS {value_type.simpleString()}) AS {value_field}"
        )
    return F.expr(f"struct({position} AS position, {', '.join(field_exprs)})")


def column_profile(df: DataFrame) -> DataFrame:
    """Return row, null, exact distinct and negative counts plus min/max, per file and trip column.

    All metrics are derived from value frequencies computed in a single scan.
    """
    typed_structs = F.array(
        [
            _to_typed_struct(position, field)
            for position, field in enumerate(TRIP_SCHEMA)
        ]
    )
    unpivoted = df.select("source_file", F.inline(typed_structs))
    frequencies = unpivoted.groupBy(unpivoted.columns).count()

    is_null = F.expr(
        " AND ".join(f"{value_field} IS NULL" for value_field in _VALUE_FIELD_TYPES)
    )
    numeric_value = F.coalesce("real", F.col("whole").cast(DOUBLE))
    numeric_flags = [isinstance(field.dataType, NumericType) for field in TRIP_SCHEMA]
    is_numeric = F.lit(numeric_flags)[F.col("position")]

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        frequencies.groupBy("source_file", "position")
        .agg(
            F.lit(TRIP_SCHEMA.names)[F.col("position")].alias("column_name"),
            F.sum("count").alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.when(is_numeric, count_rows_where(numeric_value < 0)).alias(
                "negative_count"
            ),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
        .drop("position")
    )


def drift_report(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Report drift from `target_schema` and the values lost in conversion, per file and column."""
    source_fields = fields_by_name(df.schema)
    target_fields = fields_by_name(target_schema)
    names = [
        name for name in {**target_fields, **source_fields} if name != "source_file"
    ]
    findings = F.array(
        [
            _column_drift(name, source_fields.get(name), target_fields.get(name))
            for name in names
        ]
    )
    per_file = df.groupBy("source_file").agg(findings.alias("findings"))
    return per_file.select("source_file", F.inline("findings"))


def _column_drift(
    name: str, source_field: StructField | None, target_field: StructField | None
) -> Column:
    zero = F.lit(0).cast(LONG)
    non_null_count = F.count(quoted_column(source_field)) if source_field else zero
    if source_field is None:
        status, lost_count = "missing", zero
    elif target_field is None:
        status, lost_count = "extra", non_null_count
    elif source_field.dataType == target_field.dataType:
        status, lost_count = "same", zero
    else:
        converted = safe_cast(
            quoted_column(source_field), source_field.dataType, target_field.dataType
        )
        status = "retyped"
        lost_count = non_null_count - F.count(converted)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.lit(status).alias("status"),
        non_null_count.alias("filled"),
        lost_count.alias("lost"),
    )
