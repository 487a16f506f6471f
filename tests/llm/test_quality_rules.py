import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farelake.llm import queries
from farelake.llm.quality_rules import (
    QualityRules,
    RatioModel,
    fit_ratio_model,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    documents_from_rows,
    get_executed_plan,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

NEUTRAL_MODEL = RatioModel((0,), (0,))
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def ngrams(text: str) -> list:
    words = split_words(text)
    return words + list(zip(words, words[1:]))


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    unique_words = [f"w{n}" for n in range(50)]
    texts = EDGE_CASE_TEXTS + [
        "a a a",
        "a a a a",
        "x\n\nx\n \n \nx\r\nx ",
        "#*$%&|<>",
        "ab c d a bc d",
    ]
    texts += [" ".join(unique_words[:count]) for count in (49, 50)]
    texts += [
        " ".join(unique_words[:45] + unique_words[:num_repeated])
        for num_repeated in (15, 16)
    ]
    texts += [
        " ".join(random_words(rng, count, 6)) for count in (*range(70), 255, 256, 257)
    ]
    texts += ["la " * 200_000, " ".join(random_words(rng, 200_000, 80))]
    scored_df = evaluate_quality(documents_from_texts(spark, texts), NEUTRAL_MODEL)
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)]
    assert collect_sorted_rows(scored_df, "doc_id", *METRIC_COLUMNS) == expected


def test_hash_prefix_collisions_are_not_counted_as_repeats(spark):
    # These trigrams collide on the 47-bit hash prefix used as the sort key at this text length.
    trigram_a = "c75 c6 c106"
    trigram_b = "c290 c145 c129"
    filler = " ".join(f"w{n}" for n in range(100_000))
    texts = [
        f"{trigram_a} {filler} {trigram_b}",
        f"{trigram_a} {filler} {trigram_b} {trigram_a}",
    ]
    scored_df = evaluate_quality(documents_from_texts(spark, texts), NEUTRAL_MODEL)
    assert collect_sorted_rows(scored_df, "doc_id", "n_repeat_words") == [
        (0, 0),
        (1, 6),
    ]


def test_scores_are_mean_log_ratios_and_determine_kept_flag(spark):
    rng = random.Random(2)
    trusted_texts = [" ".join(random_words(rng, 60, 8)) for _ in range(30)]
    texts = trusted_texts + [
        " ".join(random_words(rng, 60, 8)).upper() for _ in range(10)
    ]
    trusted_counts, raw_counts = (
        Counter(g for text in corpus for g in ngrams(text))
        for corpus in (trusted_texts, texts)
    )
    trusted_fraction = trusted_counts.total() / raw_counts.total()

    def reference_score(text: str) -> float:
        log_ratios = [
            math.log((trusted_counts[g] + 5) / (trusted_fraction * raw_counts[g] + 5))
            for g in ngrams(text)
        ]
        return sum(log_ratios) / len(log_ratios)

    model = fit_ratio_model(
        documents_from_texts(spark, trusted_texts), documents_from_texts(spark, texts)
    )
    scored_df = evaluate_quality(documents_from_texts(spark, texts), model)
    passing_texts = [text for text in trusted_texts if not reference_metrics(text)[-1]]
    assert collect_sorted_rows(scored_df, "doc_id", "score", "kept") == [
        (n, pytest.approx(reference_score(text), abs=0.02), text in passing_texts)
        for n, text in enumerate(texts)
    ]


def test_filter_preserves_rows_without_shuffle_or_python_udf(spark):
    text = " ".join(random_words(random.Random(3), 60))
    rows = [(1, text, None), (1, text, None), (None, text, "web"), (2, None, None)]
    documents_df = with_conflicting_columns(documents_from_rows(spark, rows))
    filtered_df = filter_by_quality(
        documents_df, fit_ratio_model(documents_df.limit(0), documents_df)
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents_df.filter("text IS NOT NULL")
    )
    assert filtered_df.columns == documents_df.columns
    assert not any(
        node in get_executed_plan(filtered_df)
        for node in ("Exchange", "Python", "Arrow")
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents_from_texts(spark, []).withColumnRenamed("source", "KEPT")
    scored_df = evaluate_quality(empty_df, fit_ratio_model(empty_df, empty_df))
    assert scored_df.select("kept").collect() == []


def test_keeps_high_quality_and_drops_low_quality_sample_documents(
    spark, sample_export
):
    results_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_export).collect()
    }
    for document in read_sample_rows(sample_export, "documents"):
        metrics = tuple(
            results_by_id[document["doc_id"]][name] for name in METRIC_COLUMNS
        )
        assert metrics == reference_metrics(document["text"])
    labels = read_sample_rows(sample_export, "labels")
    labelled_results = [
        (row["quality"], results_by_id[row["doc_id"]]) for row in labels
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled_results if not row.base_failed
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] >= 0.8 * (
        confusion_matrix[0, False] + confusion_matrix[0, True]
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_keeps_high_quality_documents_with_held_out_labels(spark, sample_export, size):
    export_dir = str(Path(sample_export).with_name(size))
    documents_df, labels_df = (
        queries.read_table(spark, export_dir, t) for t in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    model = queries.ratio_model_from_labels(
        documents_df, labels_df.filter(~is_held_out)
    )
    high_quality_df = documents_df.join(
        labels_df.filter(is_held_out & (F.col("quality") == 1)), "doc_id", "left_semi"
    )
    assert set(
        collect_sorted_rows(
            evaluate_quality(high_quality_df, model).filter("NOT base_failed"), "kept"
        )
    ) == {(True,)}


def test_duplicate_training_texts_do_not_affect_results(spark):
    rng = random.Random(4)
    texts = [" ".join(random_words(rng, 100)) for _ in range(60)]

    def fit_and_evaluate(trusted_texts: list[str], raw_texts: list[str]) -> list[tuple]:
        model = fit_ratio_model(
            documents_from_texts(spark, trusted_texts),
            documents_from_texts(spark, raw_texts),
        )
        scored_df = evaluate_quality(documents_from_texts(spark, texts), model)
        return collect_sorted_rows(scored_df, "doc_id", "score", "kept")

    results_with_duplicates = fit_and_evaluate(
        texts[:20] + [texts[0]] * 500, texts + [texts[0], texts[-1]] * 500
    )
    assert all(is_kept for _, _, is_kept in results_with_duplicates)
    assert results_with_duplicates == fit_and_evaluate(texts[:20], texts)


def test_min_score_is_derived_from_leave_one_out_scores(spark):
    rng = random.Random(5)
    texts = [
        " ".join(random_words(rng, 80, vocab_size)) for vocab_size in (20, 200, 50, 50)
    ]
    raw_df = documents_from_texts(spark, texts)

    def leave_one_out_score(doc_id: int) -> float:
        model = fit_ratio_model(
            documents_from_texts(spark, [texts[1 - doc_id]]), raw_df
        )
        assert model.min_score == -math.inf
        return (
            evaluate_quality(raw_df, model)
            .filter(F.col("doc_id") == doc_id)
            .first()
            .score
        )

    low, high = sorted(map(leave_one_out_score, (0, 1)))
    model = fit_ratio_model(documents_from_texts(spark, texts[:2]), raw_df)
    assert model.min_score == pytest.approx(low - 5.5 * (high - low), abs=0.01)


def test_rejects_corrupted_texts_when_trusted_set_is_contaminated(spark):
    rng = random.Random(6)
    clean_texts = [" ".join(random_words(rng, 100, 50)) for _ in range(200)]
    # Synthetic corrupted texts for this test.
    corrupted_texts = ["!! ".join(random_words(rng, 100, 50)) for _ in range(30)]
    documents_df = documents_from_texts(spark, clean_texts + corrupted_texts)
    model = fit_ratio_model(
        documents_from_texts(spark, clean_texts[:80] + corrupted_texts[:1]),
        documents_df,
    )
    assert collect_sorted_rows(
        filter_by_quality(documents_df, model), "doc_id"
    ) == list(zip(range(200)))
    assert (
        filter_by_quality(documents_df, model, QualityRules(min_score=-9)).count()
        == 230
    )
