"""Lossless packing of numeric values into two bytes instead of eight to reduce shuffle size.

Most codes are small integers and most amounts are a small number of whole cents. Rows with any
other value, such as a large amount, a fraction of a cent, NaN or -0.0, are left unpacked.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from farelake.schemas import DOUBLE, INT, LONG

_MAX_PACKED_VALUE = 2**15 - 1


def shuffle_packed(
    df: DataFrame, columns: Collection[str], shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack `columns`, apply `shuffle`, then unpack them. `shuffle` cannot read the packed columns.

    Only integer and double columns are packed. They come last in the result.
    """
    numeric_fields = [
        field
        for field in df.schema
        if field.name in columns and field.dataType in (INT, LONG, DOUBLE)
    ]
    if not numeric_fields:
        return shuffle(df)
    field_names = [field.name for field in numeric_fields]
    is_packable = F.expr(
        " AND ".join(
            f"coalesce({_is_packable_sql(field)}, true)" for field in numeric_fields
        )
    )
    packed_values = F.array(
        [F.expr(f"smallint({_scaled_value_sql(field)})") for field in numeric_fields]
    )
    narrowed_df = df.withColumn("narrow", F.when(is_packable, packed_values))
    packed_df = narrowed_df.withColumn(
        "wide", F.when(F.col("narrow").isNull(), F.struct(field_names))
    )
    unpacked_columns = {
        field.name: _unpack_field(field, index)
        for index, field in enumerate(numeric_fields)
    }
    return (
        shuffle(packed_df.drop(*field_names))
        .withColumns(unpacked_columns)
        .drop("narrow", "wide")
    )


def _scaled_value_sql(field: StructField) -> str:
    return (
        f"rint(`{field.name}` * 100)" if field.dataType == DOUBLE else f"`{field.name}`"
    )


def _is_packable_sql(field: StructField) -> str:
    value = f"`{field.name}`"
    scaled_value = _scaled_value_sql(field)
    if field.dataType != DOUBLE:
        return f"{value} >= -{_MAX_PACKED_VALUE} AND {value} <= {_MAX_PACKED_VALUE}"
    fits_as_cents = (
        f"abs({scaled_value}) <= {_MAX_PACKED_VALUE} AND {scaled_value} / 100 = {value}"
    )
    return f"IF({value} = 0, power({value}, -1) > 0, {fits_as_cents})"


def _unpack_field(field: StructField, index: int) -> Column:
    scaled_value = F.col("narrow")[index].cast(field.dataType)
    return F.coalesce(
        scaled_value / 100 if field.dataType == DOUBLE else scaled_value,
        F.col("wide")[field.name],
    )
