"""Counts and digests for reconciling formatted conversations with their source data."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.llm.chat import ChatTemplate, parse_turns, extract_loss_text
from farelake.llm.tables import materialise

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars per conversation.

    turns_sha256 covers every turn's role and text, each followed by a newline. loss_chars and
    loss_sha256 cover the text selected by the loss mask. Empty input produces no rows.

    The parts of a large conversation are parsed in parallel. Partial SHA-256 digests cannot be
    merged, so the parts are then hashed incrementally in order, a few at a time.
    """
    parsed_df = _parse_formatted(formatted_df, template)
    digests_df = parsed_df.where("whole").select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    parts_df = materialise(parsed_df.where(~F.col("whole")))
    if parts_df.isEmpty():
        return digests_df
    schema = digests_df.schema.toNullable()
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    multipart_digests_df = sorted_df.mapInArrow(
        lambda batches: _hash_conversation_parts(batches, to_arrow_schema(schema)),
        schema,
    )
    return digests_df.unionByName(materialise(multipart_digests_df))


def _parse_formatted(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    text, newline = F.col("text"), F.lit("\n")
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns(text, template),
            "loss": extract_loss_text(text, F.col("loss_spans"), template),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    return parsed_df.select(
        "conv_id",
        "part",
        "whole",
        "loss",
        F.array_join(lines, "").alias("lines"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.length(text).cast("long").alias("formatted_chars"),
    )


def _hash_conversation_parts(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hasher = hashlib.sha256()
        loss_hasher = hashlib.sha256()
        counts = Counter()
        for part in parts:
            turns_hasher.update(part["lines"].encode())
            loss_hasher.update(part["loss"].encode())
            counts.update({name: part[name] for name in _COUNT_COLUMNS})
        digests = {
            "turns_sha256": turns_hasher.hexdigest(),
            "loss_sha256": loss_hasher.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **digests}], schema
        )
