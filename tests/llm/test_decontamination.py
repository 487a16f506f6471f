import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import queries
from farelake.llm.decontamination import (
    drop_leaks,
    find_leaks,
    flag_leaks,
    min_substring_edit_distance,
)
from farelake.schemas import LONG, TEXT, schema
from farelake.sources.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    apply_random_edits,
    documents_from_rows,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Synthetic benchmark questions written for these tests.
QUESTION = "Which of the seven große rivers flows north, past the old mill?"
CHINESE = "哪一条河向北流过旧磨坊"


def make_items_df(spark, texts):
    return create_local_df(
        spark, list(enumerate(texts)), schema(item_id=LONG, text=TEXT)
    )


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 4))
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("vocabulary, block_bytes", [(4, 1 << 20), (5000, 300)])
def test_leaks_match_brute_force(spark, vocabulary, block_bytes):
    rng = random.Random(vocabulary)
    items = [random_words(rng, length, vocabulary) for length in (7, 8, 10, 14, 25, 70)]
    texts = [
        random_words(rng, rng.choice([0, 20]), vocabulary)
        + apply_random_edits(rng, item, rng.randint(0, len(item) // 3))
        + random_words(rng, rng.choice([0, 20]), vocabulary)
        for item in items * 15
    ]
    leaks_df = find_leaks(
        documents_from_texts(spark, map(" ".join, texts)),
        make_items_df(spark, map(" ".join, items)),
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(leaks_df) == [
        (doc_id, item_id, len(item), distance, len(item) < 8)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, text))
        <= (len(item) // 5 if len(item) >= 8 else 0)
    ]


def test_reports_exact_matches_of_short_items_separately(spark):
    # A synthetic benchmark question and documents that quote it, written for this test.
    short_item = "Who built the old stone mill?"
    texts = [
        f"Quiz: {short_item.upper()}",
        short_item.replace("old", "new"),
        f"{short_item} {QUESTION}",
        "no",
    ]
    docs_df = documents_from_texts(spark, texts)
    leaks_df = find_leaks(
        docs_df, make_items_df(spark, [short_item, "quiz", "?", QUESTION])
    )
    columns = ("doc_id", "n_short_items", "contaminated", "n_items", "item_id")
    assert collect_sorted_rows(flag_leaks(docs_df, leaks_df), *columns) == [
        (0, 2, False, 0, None),
        (1, 0, False, 0, None),
        (2, 1, True, 1, 3),
        (3, 0, False, 0, None),
    ]
    assert collect_sorted_rows(drop_leaks(docs_df, leaks_df), "doc_id") == [
        (0,),
        (1,),
        (3,),
    ]


def test_detects_reformatted_items_and_keeps_clean_edge_case_rows(spark):
    split_index = QUESTION.index("rivers")
    reformatted = QUESTION.upper().replace(" ", "--\n")
    contaminated = [reformatted, "filler " * 500_000 + QUESTION, f"问：{CHINESE}？"]
    clean = [*EDGE_CASE_TEXTS, QUESTION[:split_index], QUESTION[split_index:]]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(contaminated + clean)]
    docs_df = with_conflicting_columns(
        documents_from_rows(spark, [*rows, rows[0], rows[-1], (None, "", None)])
    )
    leaks_df = find_leaks(
        docs_df, make_items_df(spark, [None, "", QUESTION, QUESTION, CHINESE, "one"])
    )

    flagged_df = flag_leaks(docs_df, leaks_df).filter("contaminated")
    expected = [(0, 2, 2), (0, 2, 2), (1, 2, 2), (2, 1, 4)]
    assert collect_sorted_rows(flagged_df, "doc_id", "n_items", "item_id") == expected
    clean_df = docs_df.filter("doc_id > 2 OR doc_id IS NULL")
    assert collect_sorted_rows(drop_leaks(docs_df, leaks_df)) == collect_sorted_rows(
        clean_df
    )


@pytest.mark.parametrize(
    "texts, items", [([], [QUESTION]), ([QUESTION], []), ([None], [QUESTION])]
)
def test_empty_or_null_input_has_no_leaks(spark, texts, items):
    assert (
        find_leaks(
            documents_from_texts(spark, texts), make_items_df(spark, items)
        ).collect()
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_export):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].casefold()))

    items = list(map(normalize_text, read_sample_rows(sample_export, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_sample_rows(sample_export, "documents")
    }
    expected = {id_: any(item in text for item in items) for id_, text in texts.items()}
    result_df = queries.benchmark_leaks(spark, sample_export)
    assert any(expected.values())
    assert dict(collect_sorted_rows(result_df, "doc_id", "contaminated")) == expected
