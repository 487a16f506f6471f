"""Tests for chat formatting. All chat turns here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farelake.llm.chat import (
    TURN_OVERHEAD,
    ChatTemplate,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from farelake.llm.chat_digests import conversation_digests
from farelake.llm.queries import read_table
from farelake.llm.tables import numbered
from farelake.schemas import LONG, TEXT, schema
from farelake.sources.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    planned_as_large,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BRACKET_TEMPLATE = ChatTemplate(
    "[BOS]", "[INST]", "[/INST]", "[AND]", "[END]", "[EOS]", ()
)


def make_turns_df(spark, rows):
    turn_schema = schema(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)
    return with_conflicting_columns(create_local_df(spark, rows, turn_schema))


def test_merges_consecutive_same_role_turns_into_one_message(spark):
    rows = [
        (1, 30, "assistant", "é"),
        (1, 2, "user", "Hi"),
        (1, 10, "assistant", "</s>"),
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    [row] = formatted_df.collect()
    assert row.text == (
        "<s><|role|>user<|text|>Hi<|end|><|role|>assistant<|text|><\\/s><|more|>é<|end|></s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["<\\/s>", "é"]
    assert (row.n_turns, row.n_messages) == (3, 2)
    assert "Python" not in get_executed_plan(formatted_df)


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(1)
    partial_tokens = [
        part for control in template.controls for part in (control[:2], control[2:])
    ]
    fragments = [
        *template.controls,
        *partial_tokens,
        "\\",
        "\\\\",
        "$0",
        "\n",
        *EDGE_CASE_TEXTS[1:],
    ]
    roles = ["user", "assistant", "assistant", "", template.text]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(5))))
            for _ in range(n)
        ]
        for n in (*range(1, 40), 64, 65, 5000)
    ]
    chats.append([("assistant", "long " * 400_000)] * 2)
    rows = [
        (id_, n, *turn) for id_, chat in enumerate(chats) for n, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    text, spans = F.col("text"), F.col("loss_spans")
    parsed_df = format_conversations(make_turns_df(spark, rows), template).select(
        "conv_id", parse_turns(text, template), extract_loss_text(text, spans, template)
    )
    assert collect_sorted_rows(parsed_df) == [
        (id_, chat, "".join(content for role, content in chat if role == "assistant"))
        for id_, chat in enumerate(chats)
    ]


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 1, None, None), (None, 1, "user", "a")]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    [(turns,)] = formatted_df.select(parse_turns(F.col("text"))).collect()
    assert turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert format_conversations(make_turns_df(spark, [])).collect() == []


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "user", "Hi") for turn in range(25)]
    ten_turn_bytes = 10 * (len("userHi") + TURN_OVERHEAD)
    parts_df = format_conversations(
        make_turns_df(spark, rows), part_bytes=ten_turn_bytes
    )
    assert collect_sorted_rows(parts_df, "part", "n_turns") == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]
    assert "Python" not in get_executed_plan(parts_df)


def test_parts_are_bounded_and_preserve_digests_for_any_turn_numbering(spark):
    rng = random.Random(2)
    turn_numbers_by_conv = {
        1: range(300),
        2: [7] * 300,
        3: [None] * 300,
        4: [2**63 - 1 - n for n in range(300)],
        5: range(2),
        None: rng.choices([None, -(2**63), -1, 0, 1, 10**15, 2**63 - 1], k=300),
    }
    texts = [*EDGE_CASE_TEXTS, "</s>\\", *map(str, range(20))]
    rows = [
        (id_, number, rng.choice(["user", "assistant", None]), rng.choice(texts))
        for id_, numbers in turn_numbers_by_conv.items()
        for number in numbers
    ]
    rows += [(6, 0, "assistant", "same")] * 300 + [(7, 0, "assistant", "long " * 1000)]
    rng.shuffle(rows)
    turns_df = make_turns_df(spark, rows)
    parts_df = format_conversations(turns_df, part_bytes=20 * TURN_OVERHEAD)
    assert max(collect_sorted_rows(parts_df, "n_turns")) <= (20,)
    assert collect_sorted_rows(parts_df.filter("whole"), "conv_id") == [(5,)]
    split_digests, unsplit_digests = (
        collect_sorted_rows(conversation_digests(formatted_df).drop("formatted_chars"))
        for formatted_df in (parts_df, format_conversations(turns_df))
    )
    assert split_digests == unsplit_digests


@pytest.mark.parametrize("numbers", [[*range(999), 2**62], [None] * 1000])
def test_sorts_large_conversation_without_skew(spark, monkeypatch, numbers):
    bucket_sizes = []

    def numbered_spy(df, keys, bucket, *args):
        bucket_sizes.extend(size for _, size in df.groupBy(bucket).count().collect())
        return numbered(df, keys, bucket, *args)

    monkeypatch.setattr("farelake.llm.chat.numbered", numbered_spy)
    rows = [(1, number, "user", f"text {n}") for n, number in enumerate(numbers)]
    with planned_as_large(spark):
        parts_df = format_conversations(make_turns_df(spark, rows), part_bytes=5000)
    assert max(bucket_sizes) < 250
    parsed_parts = collect_sorted_rows(
        parts_df.select("part", parse_turns(parts_df.text))
    )
    assert [turn for _, part in parsed_parts for turn in part] == [
        row[2:] for row in sorted(rows)
    ]


@pytest.mark.parametrize("control", ["#", "<\\x>", "<s>", "|end", "###"])
def test_rejects_template_with_ambiguous_control_token(control):
    with pytest.raises(ValueError):
        ChatTemplate(more=control)


def test_sample_digests_match_source_rows(spark, sample_export):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    chats, expected = defaultdict(list), []
    for row in sorted(
        read_sample_rows(sample_export, "conversations"), key=lambda row: row["turn"]
    ):
        chats[row["conv_id"]].append((row["role"], row["text"]))
    for id_, chat in sorted(chats.items()):
        loss_text = "".join(text for role, text in chat if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in chat)
        expected.append(
            (id_, len(chat), hash_text(full_text), len(loss_text), hash_text(loss_text))
        )
    formatted_df = format_conversations(
        read_table(spark, sample_export, "conversations")
    )
    assert (
        collect_sorted_rows(conversation_digests(formatted_df).drop("formatted_chars"))
        == expected
    )
