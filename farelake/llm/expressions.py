"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(null_to_empty(text), WHITESPACE_PATTERN), "")


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it at each reference, and per array element inside a lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column, step: int = 1) -> Column:
    """Return `range(0, count, step)` as an array column; empty unless `count` is positive."""
    empty_array = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        empty_array
    )


def hash_bucket(n_buckets: Column | int, *values: Column | str) -> Column:
    """Hash `values` to a deterministic bucket from 0 to `n_buckets` - 1."""
    return F.pmod(F.xxhash64(*values), F.lit(n_buckets))
