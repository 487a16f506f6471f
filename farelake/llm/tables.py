"""Join and materialisation helpers that avoid shuffling full document text where possible."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farelake.llm.sieve import BloomFilter
from farelake.scratch import materialize
from farelake.sources.paths import LakePath

BROADCAST_BYTES = 32 << 20

# Upstream shuffle files are no longer needed once a table is materialised. Arrow batches of text
# are kept small because the JVM and Python hold several copies of each.
_MATERIALISE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise `df` at a new `path` or in the shared folder, so it survives executor loss.

    Materialise an aggregate before joining it back on its key. Otherwise Spark reuses the
    aggregate's partitioning for the join and cannot split a skewed key across tasks.
    """
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _MATERIALISE_CONF}
    try:
        for key, value in _MATERIALISE_CONF.items():
            conf.set(key, value)
        return materialize(df, path)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def load_or_materialise(folder: LakePath, build: Callable[[], DataFrame]) -> DataFrame:
    """Load a previously completed table from `folder`, or materialise the result of `build`.

    Each attempt writes to its own subfolder, so partial output from a failed one is never read.
    """
    attempt_paths = (folder / name for name in folder.visible_names())
    if completed_path := next(filter(LakePath.is_complete, attempt_paths), None):
        return folder.spark.read.parquet(completed_path.literal_glob)
    return materialise(build(), folder.dated_child().uri)


def materialise_lookup(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Materialise `df` for a join, with a broadcast hint if estimated to fit in BROADCAST_BYTES."""
    table = materialise(df)
    estimated_bytes = table.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(table) if estimated_bytes <= BROADCAST_BYTES else table


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality."""
    right_aliases = {key: f"other_{key}" for key in keys}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


class DocumentLookup:
    """A narrow, materialised lookup table for a subset of documents, joined to them on `keys`.

    The table is broadcast if its estimated size fits in BROADCAST_BYTES. Otherwise a Bloom filter
    of its keys is broadcast, within the same limit, and only possible matches are shuffled. The
    remaining documents are scanned a second time instead. Both strategies are null-safe and
    return the same rows.
    """

    def __init__(self, df: DataFrame, keys: list[str], row_bytes: Column | int = 64):
        self._table, self._keys = materialise(df), keys
        self.count, estimated_bytes = self._table.agg(
            F.count("*"), F.sum(F.lit(row_bytes))
        ).first()
        self._sieve = None
        if (estimated_bytes or 0) > BROADCAST_BYTES:
            self._sieve = BloomFilter(
                self._table.select(keys), self.count, BROADCAST_BYTES
            )

    def joined_to(self, rows: DataFrame, how: str) -> DataFrame:
        """Join `rows` to the lookup table. Supports inner, left, left_semi and left_anti joins."""
        if self._sieve is None:
            return null_safe_join(rows, F.broadcast(self._table), self._keys, how)
        candidates, unmatched = self._sieve.split(rows)
        joined = null_safe_join(candidates, self._table, self._keys, how)
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(unmatched, allowMissingColumns=True)


def pack_row(df: DataFrame, **derived: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `derived`."""
    return df.select(F.struct("*").alias("row"), *_alias_columns(derived))


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct and append `results`, replacing any columns of the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in names), *_alias_columns(results)
    )


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the row with the smallest hash for each id. All rows with a null id are kept.

    Only rows with duplicate ids are shuffled.
    """
    packed = pack_row(df, id=F.col(id_column))
    counts = packed.filter(F.col("id").isNotNull()).groupBy("id").count()
    duplicate_ids = DocumentLookup(
        counts.filter(F.col("count") > 1).select("id"), ["id"]
    )
    if not duplicate_ids.count:
        return df
    min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    deduplicated = (
        duplicate_ids.joined_to(packed, "left_semi").groupBy("id").agg(min_hash_row)
    )
    return unpack_row(
        duplicate_ids.joined_to(packed, "left_anti").unionByName(deduplicated)
    )


def numbered(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[Column],
    weight: Column | int = 1,
) -> DataFrame:
    """Add `position`: the exclusive running sum of `weight` per key, by `bucket` then `order`.

    The default weight gives consecutive row numbers from 0. Each bucket is sorted independently
    and offset by the total weight of earlier buckets, so keys may be arbitrarily skewed.
    """

    def exclusive_running_sum(amount: Column, window: WindowSpec) -> Column:
        return (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )

    bucketed = df.withColumn("lane", bucket)
    bucket_keys = [*keys, "lane"]
    totals = bucketed.groupBy(*bucket_keys).agg(F.sum(F.lit(weight)).alias("total"))
    offset = exclusive_running_sum(
        F.col("total"), Window.partitionBy(*keys).orderBy("lane")
    )
    bucket_offsets = materialise_lookup(
        totals.select(*bucket_keys, offset.alias("start"))
    )
    local_position = exclusive_running_sum(
        F.lit(weight), Window.partitionBy(*bucket_keys).orderBy(order)
    )
    joined = null_safe_join(
        bucketed.withColumn("position", local_position), bucket_offsets, bucket_keys
    )
    return joined.withColumn("position", F.col("start") + F.col("position")).drop(
        "lane", "start"
    )


def with_range_bucket(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add `range`, a bucket id that increases with `order` and is balanced for any distribution.

    Spark collects a sample of `order` to find the boundaries, so it must not contain long text.
    """
    return materialise(
        df.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
