"""Format chat turns as training texts with loss masks, using only Spark expressions.

Each conversation's turns are collected as structs, sorted, and concatenated by an array
aggregation that merges consecutive turns with the same role into one message. Special tokens in
roles and texts are escaped, which prevents turn injection and lets `parse_turns` recover every
turn. Conversations too large for one row are first split into parts.
"""

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.expressions import indices, let, null_to_empty
from farelake.llm.tables import DocumentLookup, with_range_bucket, numbered

# Bytes counted per turn in addition to its role and text. This also caps the turns per part.
TURN_OVERHEAD = 64
# The aggregation copies its text at every step, so long conversations are formatted in chunks.
_TURNS_PER_CHUNK = 32
_PREFIX_CHARS = 64
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Special tokens used to format a conversation. The defaults produce:

        <s><|role|>user<|text|>Hi<|more|>Ready?<|end|><|role|>assistant<|text|>Yes<|end|></s>

    `reserved` lists additional tokens that the model's tokenizer treats as special.
    """

    begin: str = "<s>"
    role: str = "<|role|>"
    text: str = "<|text|>"
    more: str = "<|more|>"
    close: str = "<|end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        for token in self.controls:
            n_containing_tokens = sum(token in other for other in self.controls) - 1
            if len(token) < 2 or "\\" in token or n_containing_tokens:
                raise ValueError(
                    f"{token!r} is too short, has a backslash or is part of another"
                )
            suffixes = (token[start:] for start in range(1, len(token)))
            if any(
                other.startswith(suffix)
                for suffix in suffixes
                for other in self.controls
            ):
                raise ValueError(f"the end of {token!r} could begin a control string")

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.role,
            self.text,
            self.more,
            self.close,
            self.end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Double each backslash, and insert one after the first character of each special token."""
        token_pattern = "|".join(map(re.escape, self.controls))
        backslash_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(backslash_escaped, f"(?s)(?={token_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: tuple[str, ...] = ("assistant",),
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Aggregate (conv_id, turn, role, text) into `text`, `loss_spans`, `n_turns` and `n_messages`.

    `loss_spans` holds the zero-based start and end code point offsets of each escaped text whose
    role is in `loss_roles`. Null roles and texts are treated as empty strings. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows are kept. Rows with a null
    conv_id form one conversation. Other columns are ignored, and empty input produces no rows.

    A conversation of up to `part_bytes` produces one row, with `part` 0 and `whole` true. A larger
    one is distributed across tasks and produces several well-formed texts, ordered by `part`. Each
    holds the turns that start within one range of `part_bytes`, so no turn is split or dropped.
    """
    if part_bytes < 1:
        raise ValueError("a part has at least one byte")
    conversations_df = _collect_turns(turns_df, part_bytes)
    sorted_turns = F.col("turns")
    formatted_chunks = F.transform(
        indices(F.size(sorted_turns), _TURNS_PER_CHUNK),
        lambda start_index: _format_turn_chunk(
            sorted_turns, start_index, template, loss_roles
        ),
    )
    conversation = let(
        formatted_chunks,
        lambda chunks: _concat_chunks(chunks, F.size(sorted_turns), template),
    )
    return conversations_df.select("*", F.inline(F.array(conversation))).drop("turns")


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into its original, unmerged (role, text) turns."""

    def split_on(value: Column, token: str) -> Column:
        return F.split(value, re.escape(token))

    def parse_message(header_and_body: Column) -> Column:
        role = template.unescape(split_on(header_and_body[0], template.role)[1]).alias(
            "role"
        )
        texts = F.transform(
            split_on(header_and_body[1], template.more), template.unescape
        )
        return F.transform(
            texts, lambda turn_text: F.struct(role, turn_text.alias("text"))
        )

    messages = F.filter(
        split_on(text, template.close), lambda message: message != template.end
    )
    return F.flatten(
        F.transform(
            messages,
            lambda message: let(split_on(message, template.text), parse_message),
        )
    )


def extract_loss_text(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a separator."""

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    # UTF-32 uses four bytes per code point, so spans are located without scanning preceding text.
    span_texts = let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s)),
    )
    return template.unescape(F.array_join(span_texts, ""))


def _collect_turns(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Collect the sorted turns of each conversation or part as (conv_id, part, whole, turns)."""

    def collect_by_part(df: DataFrame, part: Column, whole: bool) -> DataFrame:
        by_part = df.groupBy("conv_id", part.cast("long").alias("part"))
        sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")
        return by_part.agg(F.lit(whole).alias("whole"), sorted_turns)

    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"), F.col("turn").alias("number"), role, text
    )
    structs_df = turns_df.select("conv_id", turn.alias("turn"))
    turn_bytes = (
        F.octet_length("turn.role").cast("long")
        + F.octet_length("turn.text")
        + TURN_OVERHEAD
    )
    sizes_df = structs_df.groupBy("conv_id").agg(F.sum(turn_bytes).alias("size"))
    oversized_ids = DocumentLookup(
        sizes_df.filter(F.col("size") > part_bytes).select("conv_id"), ["conv_id"]
    )
    if not oversized_ids.count:
        return collect_by_part(structs_df, F.lit(0), whole=True)

    # The text prefix is only used for range partitioning; sorting uses the full text.
    range_key = F.col("turn").withField(
        "text", F.left("turn.text", F.lit(_PREFIX_CHARS))
    )
    bucketed_df = with_range_bucket(
        oversized_ids.joined_to(structs_df, "left_semi"), [F.col("conv_id"), range_key]
    )
    offsets_df = numbered(
        bucketed_df, ["conv_id"], F.col("range"), [F.col("turn")], turn_bytes
    )
    parts_df = collect_by_part(
        offsets_df, F.floor(F.col("position") / part_bytes), whole=False
    )
    return collect_by_part(
        oversized_ids.joined_to(structs_df, "left_anti"), F.lit(0), whole=True
    ).unionByName(parts_df)


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _format_turn_chunk(
    turns: Column,
    start_index: Column,
    template: ChatTemplate,
    loss_roles: tuple[str, ...],
) -> Column:
    """Format the chunk of turns at `start_index` as a (role, text, spans, messages) struct."""

    def make_state(
        role: Column, text: Column, spans: Column, n_messages: Column
    ) -> Column:
        field_names = ("role", "text", "spans", "messages")
        return F.struct(
            *map(Column.alias, (role, text, spans, n_messages), field_names)
        )

    def append_turn(acc: Column, turn: Column) -> Column:
        is_same_role = acc["role"].eqNullSafe(turn["role"])
        close_token = F.when(acc["role"].isNull(), "").otherwise(template.close)
        header = (
            F.lit(template.role),
            template.escape(turn["role"]),
            F.lit(template.text),
        )
        prefix = F.when(is_same_role, template.more).otherwise(
            F.concat(close_token, *header)
        )

        def append_body(body: Column) -> Column:
            start = F.length(acc["text"]) + F.length(prefix)
            extended_spans = F.array_append(
                acc["spans"], _span(start, start + F.length(body))
            )
            spans = F.when(turn["role"].isin(*loss_roles), extended_spans).otherwise(
                acc["spans"]
            )
            n_messages = acc["messages"] + (~is_same_role).cast("int")
            return make_state(
                turn["role"], F.concat(acc["text"], prefix, body), spans, n_messages
            )

        return let(template.escape(turn["text"]), append_body)

    initial_state = make_state(
        F.get(turns, start_index - 1)["role"],
        F.lit(""),
        F.array().cast(_SPANS_TYPE),
        F.lit(0),
    )
    return F.aggregate(
        F.slice(turns, start_index + 1, _TURNS_PER_CHUNK), initial_state, append_turn
    )


def _concat_chunks(chunks: Column, n_turns: Column, template: ChatTemplate) -> Column:
    """Concatenate formatted chunks into one conversation, shifting spans by each chunk's offset."""
    chunk_offsets = F.aggregate(
        chunks,
        F.array(F.lit(len(template.begin))),
        lambda acc, chunk: F.array_append(
            acc, F.element_at(acc, -1) + F.length(chunk["text"])
        ),
    )

    def shift_spans(chunk: Column, offset: Column) -> Column:
        return F.transform(
            chunk["spans"], lambda s: _span(s["start"] + offset, s["end"] + offset)
        )

    body = F.array_join(F.transform(chunks, lambda chunk: chunk["text"]), "")
    n_messages = F.aggregate(
        chunks, F.lit(0), lambda acc, chunk: acc + chunk["messages"]
    )
    return F.struct(
        F.concat(
            F.lit(template.begin), body, F.lit(template.close + template.end)
        ).alias("text"),
        F.flatten(
            F.zip_with(chunks, F.slice(chunk_offsets, 1, F.size(chunks)), shift_spans)
        ).alias("loss_spans"),
        n_turns.cast("long").alias("n_turns"),
        n_messages.cast("long").alias("n_messages"),
    )
