import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm import queries
from farelake.llm.classifier import SubwordClassifier, TrainingConfig, train_classifier
from farelake.schemas import INT, TEXT, schema
from farelake.sources.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SMALL_TRAINING_CONFIG = TrainingConfig(rows=1 << 12)
SUFFIXES = ("ung", "tion", "ski")


def make_examples_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, schema(text=TEXT, label=INT))
    )


def score_texts(spark, model: SubwordClassifier, texts) -> np.ndarray:
    scored_df = documents_from_texts(spark, texts).select(
        "doc_id", model.probabilities(spark, "text")
    )
    return np.array([probs for _, probs in collect_sorted_rows(scored_df)])


def test_classifies_unseen_words_by_suffix(spark, tmp_path):
    rng = random.Random(1)

    def make_text(label: int) -> str:
        return " ".join(f"{rng.getrandbits(24):x}{SUFFIXES[label]}" for _ in range(10))

    examples_df = make_examples_df(
        spark, [(make_text(n % 3), n % 3) for n in range(150)]
    )
    model = train_classifier(examples_df, SMALL_TRAINING_CONFIG, labels=3)
    retrained_model = train_classifier(
        examples_df.union(examples_df).repartition(5), SMALL_TRAINING_CONFIG, labels=3
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)

    unseen = [make_text(n % 3) for n in range(30)] + [
        "x " * 100_000 + f"{make_text(2)} " * 30_000
    ]
    probs = score_texts(spark, model, unseen)
    assert probs.argmax(axis=1).tolist() == [n % 3 for n in range(30)] + [2]
    model.save(spark, str(tmp_path / "model"))
    loaded_model = SubwordClassifier.load(spark, str(tmp_path / "model"))
    assert score_texts(spark, loaded_model, unseen[:1]) == pytest.approx(
        probs[:1], abs=1e-5
    )


def test_edge_case_inputs_yield_valid_probabilities(spark):
    rows = [(text, label) for text in EDGE_CASE_TEXTS for label in (0, 1, None, 7)]
    probs = score_texts(
        spark,
        train_classifier(make_examples_df(spark, rows), SMALL_TRAINING_CONFIG),
        EDGE_CASE_TEXTS,
    )
    assert probs.sum(axis=1) == pytest.approx(1)
    assert probs[0].tolist() == probs[1].tolist()


def test_probabilities_are_uniform_without_usable_examples(spark):
    oversized_df = make_examples_df(spark, [("word " * 10, 1)])
    for examples_df in (oversized_df, oversized_df.filter(F.lit(False))):
        model = train_classifier(examples_df, TrainingConfig(rows=64, max_bytes=20))
        assert score_texts(spark, model, ["word"]).tolist() == [[0.5, 0.5]]
    assert len(score_texts(spark, model, [])) == 0


def test_classifies_held_out_sample_documents(spark, sample_export):
    scores_by_id = {
        row.doc_id: row
        for row in queries.quality_scores(spark, sample_export).collect()
    }
    assert len(scores_by_id) == len(read_sample_rows(sample_export, "documents"))
    for id_, row in scores_by_id.items():
        assert row.held_out == (zlib.crc32(str(id_).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    labels = read_sample_rows(sample_export, "labels")
    held_out = [row for row in labels if scores_by_id[row["doc_id"]].held_out]
    for quality in (0, 1):
        predictions = [
            scores_by_id[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0
