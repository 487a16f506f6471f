"""Monetary sums and means that are exact, mergeable and independent of row order.

Summing amounts as doubles gives results that depend on partitioning and can round incorrectly.
Casting to decimal fixes that, but formats every value as a string. Instead, an *accumulator* splits
each value into whole cents and a remainder in billionths. Both parts are integers, which doubles
sum exactly up to 2**53. Very large, infinite and NaN values are summed separately, so they neither
overflow when converted to cents nor cause precision loss in the other values.
"""

import operator
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from farelake.schemas import DOUBLE, LONG, schema

MONEY_ACCUMULATOR_SCHEMA = schema(
    cents=DOUBLE, billionths=DOUBLE, huge=DOUBLE, count=LONG
)
_LARGE_AMOUNT_THRESHOLD = 1e13


def sum_columns(columns: list[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents (as a double), rounding half away from zero."""
    rounded_cents = F.rint(amount * 100)
    return F.when(rounded_cents / 100 == amount, rounded_cents).otherwise(
        F.rint(F.round(amount, 2) * 100)
    )


def exact_difference(amount: Column, components: list[Column]) -> Column:
    """Subtract `components` from `amount`, rounding each to cents first. Null components count as 0."""
    terms = [amount, *[-F.coalesce(component, F.lit(0.0)) for component in components]]
    cents = [
        F.when(F.abs(term) < _LARGE_AMOUNT_THRESHOLD, to_cents(term)).otherwise(0.0)
        for term in terms
    ]
    large_terms = [
        F.when(F.abs(term) < _LARGE_AMOUNT_THRESHOLD, 0.0).otherwise(F.round(term, 2))
        for term in terms
    ]
    return sum_columns(cents) / 100 + sum_columns(large_terms)


def accumulate_amounts(*columns: str) -> Column:
    """Aggregate the columns' non-null values into an accumulator of their exact sum and count."""
    regular_exprs = [
        f"if(abs(`{name}`) < {_LARGE_AMOUNT_THRESHOLD:.0e}, `{name}`, 0)"
        for name in columns
    ]
    large_exprs = [
        f"if(abs(`{name}`) < {_LARGE_AMOUNT_THRESHOLD:.0e}, 0, `{name}`)"
        for name in columns
    ]
    cents_exprs = [f"rint({value} * 100)" for value in regular_exprs]
    remainder_exprs = [
        f"rint(({value} - {cents} / 100) * 1e9)"
        for value, cents in zip(regular_exprs, cents_exprs)
    ]

    def sum_exprs(exprs: list[str]) -> Column:
        return F.expr(" + ".join(f"coalesce(sum({expr}), 0)" for expr in exprs))

    return F.struct(
        sum_exprs(cents_exprs).alias("cents"),
        sum_exprs(remainder_exprs).alias("billionths"),
        sum_exprs(large_exprs).alias("huge"),
        sum_columns([F.count(name) for name in columns]).alias("count"),
    )


def merge_accumulators(column: str, window: WindowSpec | None = None) -> Column:
    """Merge accumulators without rounding error, as an aggregate or over a `window`."""

    def sum_field(field: str) -> Column:
        field_sum = F.sum(f"{column}.{field}")
        return field_sum.over(window) if window else field_sum

    return F.struct(
        *[sum_field(field).alias(field) for field in MONEY_ACCUMULATOR_SCHEMA.names]
    )


def _exact_cents(accumulator: Column) -> Column:
    return accumulator["cents"] + accumulator["billionths"] / 1e7


def _cents_to_amount(cents: Column, large_amount: Column) -> Column:
    """Combine `cents` and `large_amount` into one amount, rounded half away from zero to cents."""
    return F.when(large_amount == 0, F.round(cents) / 100).otherwise(
        F.round(large_amount + cents / 100, 2)
    )


def total(accumulator: Column) -> Column:
    """Return the accumulator's sum, rounded half away from zero to cents, or 0 if it is empty."""
    return _cents_to_amount(_exact_cents(accumulator), accumulator["huge"])


def total_or_null(accumulator: Column) -> Column:
    """Like `total`, but return null if the accumulator is empty."""
    return F.when(accumulator["count"] > 0, total(accumulator))


def mean(accumulator: Column) -> Column:
    """Return the accumulator's mean, rounded half away from zero to cents, or null if it is empty."""
    count = accumulator["count"]
    return _cents_to_amount(
        F.try_divide(_exact_cents(accumulator), count),
        F.try_divide(accumulator["huge"], count),
    )


def exact_sum(*columns: str) -> Column:
    """Aggregate the columns' non-null values into a sum rounded to cents, or 0 if there are none."""
    return total(accumulate_amounts(*columns))
