from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import queries
from farelake.llm.expressions import word_count
from farelake.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    fit_budget,
    plan_mix,
    source_targets,
)
from farelake.schemas import DOUBLE, LONG, TEXT, schema
from farelake.sources.frames import create_local_df
from tests.llm.corpus import (
    documents_from_rows,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 4), min_size=1, max_size=5),
    st.data(),
)
def test_fit_budget_minimizes_absolute_error(histogram, data):
    lengths, counts = map(np.array, zip(*sorted(histogram.items())))
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    selected_counts = fit_budget(lengths, counts, budget)
    candidates = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(selected_counts @ lengths - budget) == min(
        abs(lengths @ candidate - budget) for candidate in candidates
    )


def test_large_budget_is_met_exactly_with_uniform_sampling_rate():
    lengths = np.arange(10, 20_000, 3)
    counts, budget = 10**10 // lengths, 3 * 10**13 + 1
    selected_counts = fit_budget(lengths, counts, budget)
    assert selected_counts @ lengths == budget
    assert selected_counts / counts == pytest.approx(
        budget / (lengths @ counts), rel=0.01
    )


def test_fit_budget_handles_outlier_document_length():
    lengths = np.array([100, 1_000_000])
    assert fit_budget(lengths, np.array([1000, 1]), 1_050_000) @ lengths == 1_050_000


def test_redistributes_excess_budget_from_capped_sources(spark):
    rows = [
        ("a", 1000, 1.0),
        ("b", 10, 2.0),
        ("c", 140, 1.0),
        ("d", 0, 3.0),
        (None, 50, 0.0),
    ]
    sources_df = create_local_df(
        spark, rows, schema(source=TEXT, source_size=LONG, weight=DOUBLE)
    )
    targets = dict(
        collect_sorted_rows(source_targets(sources_df, None, 3), "source", "target")
    )
    assert targets == pytest.approx({"a": 750, "b": 30, "c": 420, "d": 0, None: 0})
    assert (
        dict(
            collect_sorted_rows(
                source_targets(sources_df, 10**9, 2), "source", "target"
            )
        )["a"]
        == 2000
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = documents_from_rows(
        spark, [(0, "", name) for name in ("b", None, "B", "é", "b", "")]
    )
    expected = {"": 1, "B": 2, "b": 3, "é": 1, None: 2}
    assert dict(assign_cyclic_weights(docs_df, (1, 2, 3)).collect()) == expected


def test_edge_case_mix_meets_targets_and_is_deterministic_per_seed(spark):
    rows = [(n, "two words", "hot") for n in range(600)]
    rows += [(1000 + n, "w " * n, None) for n in range(30)]
    rows += [(2000, None, None), (None, "no id", None), (1001, "w ", None)]
    rows += [(3000, "left out", "unweighted"), (3001, "left out", "not a number")]
    docs_df = with_conflicting_columns(documents_from_rows(spark, rows))
    weight_rows = [("hot", 1.0), (None, 2.0), ("not a number", float("nan"))]
    weights_df = create_local_df(spark, weight_rows, schema(source=TEXT, weight=DOUBLE))

    def build_plan(df, seed: int):
        return plan_mix(
            df, weights_df, length=word_count("text"), budget=1500, seed=seed
        )

    plan_df = build_plan(docs_df, 1)
    mixed_df = apply_mix(docs_df, plan_df)
    words_by_source = Counter()
    for text, source in collect_sorted_rows(mixed_df, "text", "source"):
        words_by_source[source] += len(split_words(text))
    assert mixed_df.columns == docs_df.columns
    assert words_by_source == {"hot": 500, None: 1000}
    assert collect_sorted_rows(
        build_plan(docs_df.repartition(3), 1)
    ) == collect_sorted_rows(plan_df)
    assert collect_sorted_rows(build_plan(docs_df, 2)) != collect_sorted_rows(plan_df)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)], [(1, "long " * 500_000, "web")]]
)
def test_handles_empty_and_single_document_tables(spark, rows):
    plan_df = queries.word_mix_plan(documents_from_rows(spark, rows))
    assert collect_sorted_rows(plan_df, "id", "copies") == [
        (id_, int(bool(text))) for id_, text, _ in rows
    ]


def test_sample_mix_meets_targets_to_nearest_word(spark, sample_export):
    mix = queries.source_mix(spark, sample_export).collect()
    words_by_source = Counter()
    word_counts = {
        r["doc_id"]: len(split_words(r["text"]))
        for r in read_sample_rows(sample_export, "documents")
    }
    assert sorted(row[:2] for row in mix) == sorted(word_counts.items())
    for row in mix:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        words_by_source[row.source] += row.taken
    targets = {row.source: row.target for row in mix}
    assert sum(targets.values()) == pytest.approx(sum(word_counts.values()))
    assert words_by_source == pytest.approx(targets, abs=0.5)
