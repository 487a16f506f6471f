"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.schemas import LONG, TEXT, schema
from farelake.sources.frames import create_local_df

DOCUMENT_SCHEMA = schema(doc_id=LONG, text=TEXT, source=TEXT)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  words",
    "a\xa0b \x0b c\r\n",
    "É 𝒳 \x00 \ufeff 字",
]
# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = "row id size group order lane count rank start position copies words new a.b".split()


def documents_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents_from_rows(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(export_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(export_dir, f"{table}.parquet")).to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with `num_edits` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index, (removed, added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[index : index + removed] = random_words(rng, added)
    return words


@contextmanager
def planned_as_large(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and count the records written by shuffles that include `column`."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return written + sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
