"""A text classifier based on averaged subword embeddings (Joulin et al., 2017).

Words, character n-grams and word bigrams are hashed to rows of a shared embedding table. A document
is represented by its mean embedding, which a softmax layer maps to label probabilities. Both layers
are trained with SGD on a bounded sample; Spark then scores every text without truncation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.batches import (
    EncodedWords,
    hash_strings,
    hash_windows,
    slice_bounds,
    split_words,
)
from farelake.llm.expressions import null_to_empty
from farelake.llm.tables import materialise

CHARACTER_NGRAMS = (2, 3, 4)
# Row 0 is an end-of-text token that occurs once per text, so its weight encodes text length. Row 1
# is shared by all bigrams of a repeated word, so repetition is detected regardless of the word.
_END_ROW, _STUTTER_ROW, _RESERVED_ROWS = 0, 1, 2
# Caps each update to a text's mean embedding, so texts with few features can't destabilise training.
_MAX_STEP_SIZE = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, sample limits and learning rates.

    Training uses the first `max_examples` distinct examples in a seeded order, skipping any that
    would exceed `max_bytes` of text in total. Only this sample is collected. Each text averages
    thousands of embeddings, so they need a much higher learning rate than the output layer.
    """

    rows: int = 1 << 18
    dimensions: int = 8
    epochs: int = 8
    output_rate: float = 1.0
    embedding_rate: float = 500.0
    max_examples: int = 4000
    max_bytes: int = 16 << 20
    seed: int = 0


class Features(NamedTuple):
    """Embedding row indices for a batch of texts, split into word-level and text-level features."""

    words: EncodedWords
    word_owners: np.ndarray
    word_rows: np.ndarray
    text_owners: np.ndarray
    text_rows: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each text's embedding rows, counting every occurrence."""
        n_texts = len(self.words.offsets) - 1
        vocab_size = len(self.words.vocabulary)
        per_word = np.bincount(self.word_owners, values[self.word_rows], vocab_size)
        word_totals = np.bincount(
            self.words.text_of_each(), per_word[self.words.codes], n_texts
        )
        return word_totals + np.bincount(
            self.text_owners, values[self.text_rows], n_texts
        )


@dataclass(frozen=True, eq=False)
class SubwordClassifier:
    """A trained model: embeddings (rows x dimensions) and softmax weights (dimensions x labels)."""

    embeddings: np.ndarray
    output: np.ndarray

    def probabilities(self, spark: SparkSession, text: Column | str) -> Column:
        """Return an array column of label probabilities. Null text is scored as an empty string."""
        # The output projection is linear, so it can be applied to the embeddings before averaging.
        broadcast_logits = spark.sparkContext.broadcast(
            (self.embeddings @ self.output).T.copy()
        )

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            logits = broadcast_logits.value.astype(np.float64)
            for texts in batches:
                chunks = [
                    _predict(texts[start:end], logits)
                    for start, end in slice_bounds(texts)
                ]
                yield pa.array(
                    [row for chunk in chunks for row in chunk], pa.list_(pa.float64())
                )

        return F.arrow_udf(score, "array<double>")(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new Parquet table with one row per dimension."""
        columns = {
            "embeddings": list(self.embeddings.T.copy()),
            "output": list(self.output),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SubwordClassifier":
        table = spark.read.parquet(path).toArrow()
        return cls(
            np.stack(table["embeddings"].to_numpy()).T,
            np.stack(table["output"].to_numpy()),
        )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a seeded sample of up to `config.max_examples` label rows, joined to their text.

    Ids are sampled first and broadcast, so text is never shuffled regardless of the label count.
    """
    matched_labels = labels.join(documents.select(id_column), id_column, "left_semi")
    sort_keys = [F.xxhash64(id_column, F.lit(config.seed)), *matched_labels]
    sampled_labels = materialise(
        matched_labels.orderBy(sort_keys).limit(config.max_examples)
    )
    return documents.select(id_column, text_column).join(
        F.broadcast(sampled_labels), id_column
    )


def train_classifier(
    examples: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    labels: int = 2,
    text_column: str = "text",
    label_column: str = "label",
) -> SubwordClassifier:
    """Train a classifier to predict labels 0 to `labels` - 1 from text alone.

    Null or out-of-range labels are ignored, null text is treated as empty, and examples are
    deduplicated. With no examples, predictions are uniform. The model is independent of partitioning.
    """
    sample = _sample_examples(examples, config, labels, text_column, label_column)
    vectors = [_mean_weights(text.as_py(), config.rows) for text in sample["text"]]
    targets = np.eye(labels, dtype=np.float32)[sample["label"].to_numpy()]

    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.rows, config.dimensions), np.float32)
    shape = (config.dimensions, labels)
    output = rng.normal(0, config.dimensions**-0.5, shape).astype(np.float32)
    order = np.concatenate(
        [rng.permutation(len(vectors)) for _ in range(config.epochs)]
    )
    for step, example_idx in enumerate(order):
        decay = 1 - step / len(order)
        rows, weights = vectors[example_idx]
        active_embeddings = embeddings.take(rows, axis=0)
        mean = weights @ active_embeddings
        error = _softmax(mean @ output) - targets[example_idx]
        learning_rate = decay * min(
            config.embedding_rate, _MAX_STEP_SIZE / (weights @ weights)
        )
        embeddings[rows] = active_embeddings - np.outer(
            weights, output @ error * learning_rate
        )
        output -= np.outer(
            mean, error * (decay * config.output_rate / (1 + mean @ mean))
        )
    return SubwordClassifier(embeddings, output)


def extract_features(texts: pa.Array, n_rows: int) -> Features:
    """Extract text features and hash them into an embedding table with `n_rows` rows."""

    def hash_to_row(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * (n_rows - _RESERVED_ROWS) >> 32).astype(
            np.int32
        ) + _RESERVED_ROWS

    words = split_words(texts)
    word_ids = np.arange(len(words.vocabulary), dtype=np.int32)
    word_hashes = hash_strings(words.vocabulary)
    feature_word_ids = [word_ids]
    word_rows = [hash_to_row(word_hashes)]
    padded = "".join(
        f" {word} " for word in words.vocabulary.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    char_word_ids = np.repeat(word_ids, pc.utf8_length(words.vocabulary).to_numpy() + 2)
    for width in CHARACTER_NGRAMS:
        same_word = char_word_ids[: 1 - width] == char_word_ids[width - 1 :]
        feature_word_ids.append(char_word_ids[width - 1 :][same_word])
        word_rows.append(hash_to_row(hash_windows(code_points, width)[same_word]))

    text_ids = words.text_of_each()
    same_text = text_ids[1:] == text_ids[:-1]
    bigram_rows = hash_to_row(hash_windows(word_hashes[words.codes], 2))
    bigram_rows[words.codes[1:] == words.codes[:-1]] = _STUTTER_ROW
    return Features(
        words,
        np.concatenate(feature_word_ids),
        np.concatenate(word_rows),
        np.concatenate((text_ids[1:][same_text], np.arange(len(texts)))),
        np.concatenate(
            (bigram_rows[same_text], np.full(len(texts), _END_ROW, np.int32))
        ),
    )


def _sample_examples(
    examples: DataFrame,
    config: TrainingConfig,
    labels: int,
    text_column: str,
    label_column: str,
) -> pa.Table:
    label = F.col(label_column).try_cast("int").alias("label")
    labelled = examples.select(null_to_empty(text_column).alias("text"), label)
    labelled = labelled.filter(F.col("label").between(0, labels - 1))
    ranked = labelled.withColumn(
        "rank", F.xxhash64("text", "label", F.lit(config.seed))
    )
    sizes = ranked.select("rank", F.octet_length("text")).distinct()
    ranks, remaining_bytes = [], config.max_bytes
    for rank, size in sizes.orderBy("rank").limit(config.max_examples).collect():
        if size <= remaining_bytes:
            ranks.append(rank)
            remaining_bytes -= size
    rank_df = examples.sparkSession.createDataFrame(
        pa.table({"rank": pa.array(ranks, pa.int64())})
    )
    sample = ranked.join(F.broadcast(rank_df), "rank", "left_semi").dropDuplicates(
        ["rank"]
    )
    return sample.toArrow().sort_by("rank")


def _mean_weights(text: str, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct embedding row indices and their weights in the mean embedding."""
    feats = extract_features(pa.array([text]), n_rows)
    freqs = np.bincount(feats.words.codes, minlength=len(feats.words.vocabulary))[
        feats.word_owners
    ]
    rows, inverse = np.unique(
        np.concatenate((feats.word_rows, feats.text_rows)), return_inverse=True
    )
    counts = np.bincount(
        inverse, np.concatenate((freqs, np.ones(len(feats.text_rows))))
    )
    return rows, (counts / counts.sum()).astype(np.float32)


def _predict(texts: pa.Array, logits: np.ndarray) -> np.ndarray:
    """Compute probabilities (texts x labels) from `logits` (labels x embedding rows)."""
    feats = extract_features(texts, logits.shape[1])
    sums = np.stack([feats.sums(label_logits) for label_logits in logits], axis=1)
    return _softmax(sums / feats.sums(np.ones(logits.shape[1]))[:, None])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
