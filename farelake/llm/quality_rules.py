"""Evaluate document quality using heuristic rules and similarity to a trusted corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. The trusted and raw corpora each
define a multinomial over the buckets, and a document's score is the mean log-likelihood ratio of
its n-grams under the two (Xie et al., 2023). Everything runs as native Spark expressions.

A trusted text scores higher than unseen text of equal quality, especially when the corpus is small.
To correct for this bias, the score threshold is calibrated on the leave-one-out scores of the
trusted texts.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.expressions import WORD_PATTERN, indices, let, null_to_empty, words
from farelake.llm.tables import deduplicate_by_id, pack_row, unpack_row

SYMBOLS = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
# Log ratios are stored as integer thousandths so that sums are exact and results deterministic.
_SCALE = 1000
# A trusted text is an outlier if it scores below the median by more than this multiple of the
# distance between the median and the fifth percentile.
_OUTLIER_FACTOR = 5

# Computes a text's score from its unigram hashes and bigram hashes.
Scorer = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on word count, percentage of repeated words and score that a document must meet.

    `min_score` defaults to the threshold fitted with the model.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float | None = None


@dataclass(frozen=True)
class RatioModel:
    """Log-likelihood ratios, in thousandths, for each unigram (`words`) and bigram (`pairs`) bucket.

    `min_score` is the lowest score expected of high-quality text outside the trusted corpus.
    """

    words: tuple[int, ...]
    pairs: tuple[int, ...]
    min_score: float = -math.inf

    def score(self, unigrams: Column, bigrams: Column) -> Column:
        """Return the mean log ratio of a text's hashed unigrams and bigrams, or 0 if it has none."""

        def sum_log_ratios(ngrams: Column, ratios: tuple[int, ...]) -> Column:
            lookup = _constant_array(ratios)
            zero = F.lit(0).cast("long")
            return F.aggregate(
                ngrams, zero, lambda acc, h: acc + lookup[_bucket(h, len(ratios))]
            )

        total = sum_log_ratios(unigrams, self.words) + sum_log_ratios(
            bigrams, self.pairs
        )
        return total / (_SCALE * F.greatest(2.0 * F.size(unigrams) - 1, F.lit(1)))


def fit_ratio_model(
    trusted: DataFrame,
    raw: DataFrame,
    *,
    num_buckets: int = 1 << 15,
    prior: float = 5.0,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> RatioModel:
    """Fit the n-gram log ratios and the score threshold on the distinct texts of both corpora.

    `prior` is a smoothing pseudocount, added to both a bucket's trusted count and the count expected
    from the raw corpus. It shrinks rare buckets towards a ratio of 1. If either corpus has no words,
    all ratios are 1 and only the base rules reject documents.

    The threshold is fitted on all trusted texts that pass the base `rules`. With fewer than two,
    the spread cannot be estimated and every score passes. Only counts per bucket and per score are
    collected to the driver.
    """
    trusted, raw = (
        _deduplicate_texts(corpus, text_column) for corpus in (trusted, raw)
    )
    trusted_counts, raw_counts = (
        _bucket_counts(corpus, "text", num_buckets) for corpus in (trusted, raw)
    )
    if not trusted_counts or not raw_counts:
        return RatioModel((0,), (0,))
    size_ratio = sum(trusted_counts.values()) / sum(raw_counts.values())

    def log_ratio(bucket: int) -> int:
        ratio = (trusted_counts.get(bucket, 0) + prior) / (
            size_ratio * raw_counts.get(bucket, 0) + prior
        )
        return round(_SCALE * math.log(ratio))

    ratios = tuple(map(log_ratio, range(2 * num_buckets)))
    scored = _with_quality_metrics(
        trusted,
        _leave_one_out_scorer(trusted_counts, raw_counts, num_buckets, prior),
        rules,
        "text",
    )
    histogram = (
        scored.filter(~F.col("base_failed"))
        .groupBy(F.floor(_SCALE * F.col("score")))
        .count()
    )
    min_score = _fit_min_score(dict(map(tuple, histogram.collect()))) / _SCALE
    return RatioModel(ratios[:num_buckets], ratios[num_buckets:], min_score)


def evaluate_quality(
    documents: DataFrame,
    model: RatioModel,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add each text's quality metrics, its score and the `base_failed` and `kept` flags.

    - n_words, word_chars: number of words, split on ASCII whitespace, and their total code points.
    - n_symbols: number of characters matching SYMBOLS.
    - n_dup_lines: number of non-blank lines that duplicate an earlier line.
    - n_repeat_words: number of words covered by a trigram that occurs more than once.

    A null text is treated as empty: all metrics and the score are 0, and it fails the base rules.
    Rows are evaluated independently and without a shuffle, so duplicates get identical results and
    empty input produces empty output. Existing columns with the output names are overwritten.
    """
    evaluated = _with_verdicts(documents, model, rules, text_column)
    return unpack_row(
        evaluated, **{name: F.col(name) for name in evaluated.columns if name != "row"}
    )


def filter_by_quality(
    documents: DataFrame,
    model: RatioModel,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that `evaluate_quality` flags as `kept`, unchanged."""
    return unpack_row(
        _with_verdicts(documents, model, rules, text_column).filter("kept")
    )


def _with_verdicts(
    documents: DataFrame, model: RatioModel, rules: QualityRules, text_column: str
) -> DataFrame:
    min_score = model.min_score if rules.min_score is None else rules.min_score
    passed = ~F.col("base_failed") & (F.col("score") >= min_score)
    return _with_quality_metrics(documents, model.score, rules, text_column).withColumn(
        "kept", passed
    )


def _with_quality_metrics(
    documents: DataFrame, scorer: Scorer, rules: QualityRules, text_column: str
) -> DataFrame:
    text = F.col("text")

    def build_metrics(tokens: Column, unigrams: Column, bigrams: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": _count_repeated_lines(text),
            "n_repeat_words": _count_repeated_words(unigrams, bigrams),
        }
        count_columns = (
            count.cast("long").alias(name) for name, count in counts.items()
        )
        return F.struct(*count_columns, scorer(unigrams, bigrams).alias("score"))

    def metrics_from_tokens(tokens: Column) -> Column:
        def metrics_from_hashes(unigrams: Column) -> Column:
            return let(
                _extend_ngram_hashes(unigrams, unigrams, 2),
                lambda bigrams: build_metrics(tokens, unigrams, bigrams),
            )

        return let(
            F.transform(tokens, lambda word: F.xxhash64(word)), metrics_from_hashes
        )

    # Emit the metrics from a generator so they are computed once, even if a later filter uses them.
    rows = pack_row(documents, text=null_to_empty(text_column))
    with_metrics = rows.select(
        "row", F.inline(F.array(let(words(text), metrics_from_tokens)))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < rules.min_words) | is_repetitive
    return with_metrics.withColumn("base_failed", failed)


def _deduplicate_texts(corpus: DataFrame, text_column: str) -> DataFrame:
    """Return `text` deduplicated by hash. Only texts that have duplicates are shuffled."""
    texts = corpus.select(null_to_empty(text_column).alias("text"))
    return deduplicate_by_id(
        texts.withColumn("hash", F.xxhash64("text")), "hash"
    ).select("text")


def _leave_one_out_scorer(
    trusted_counts: dict[int, int],
    raw_counts: dict[int, int],
    num_buckets: int,
    prior: float,
) -> Scorer:
    """Return a scorer that scores a trusted text as if it appeared only in the raw corpus."""
    trusted_lookup, raw_lookup = (
        _constant_array(counts.get(bucket, 0) for bucket in range(2 * num_buckets))
        for counts in (trusted_counts, raw_counts)
    )

    def mean_log_ratio(sorted_buckets: Column) -> Column:
        num_ngrams = F.size(sorted_buckets)
        size_ratio = (sum(trusted_counts.values()) - num_ngrams) / sum(
            raw_counts.values()
        )

        def is_run_boundary(index: Column) -> Column:
            return ~F.get(sorted_buckets, index).eqNullSafe(
                F.get(sorted_buckets, index - 1)
            )

        def sum_over_runs(bounds: Column) -> Column:
            def add_run(acc: Column, run: Column) -> Column:
                bucket = sorted_buckets[bounds[run]]
                run_length = bounds[run + 1] - bounds[run]
                ratio = (trusted_lookup[bucket] - run_length + prior) / (
                    size_ratio * raw_lookup[bucket] + prior
                )
                return acc + run_length * F.log(ratio)

            return F.aggregate(indices(F.size(bounds) - 1), F.lit(0.0), add_run)

        return let(
            F.filter(indices(num_ngrams + 1), is_run_boundary), sum_over_runs
        ) / F.greatest(num_ngrams, F.lit(1))

    def score(unigrams: Column, bigrams: Column) -> Column:
        unigram_buckets = F.transform(unigrams, lambda h: _bucket(h, num_buckets))
        bigram_buckets = F.transform(
            bigrams, lambda h: _bucket(h, num_buckets) + num_buckets
        )
        return let(
            F.sort_array(F.concat(unigram_buckets, bigram_buckets)), mean_log_ratio
        )

    return score


def _fit_min_score(score_counts: dict[int, int]) -> float:
    """Return the lowest non-outlier score, minus a margin for unseen high-quality texts.

    The margin is half that score's distance from the median, and wider for small samples, which
    underestimate the range.
    """
    scores = sorted(score_counts)
    total = sum(score_counts.values())
    if total < 2:
        return -math.inf
    cumulative_counts = list(accumulate(score_counts[score] for score in scores))
    p5, median = (
        scores[bisect_right(cumulative_counts, total // divisor)] for divisor in (20, 2)
    )
    outlier_cutoff = median - _OUTLIER_FACTOR * max(median - p5, 1)
    min_inlier = min(score for score in scores if score >= outlier_cutoff)
    return min_inlier - (0.5 + 10 / total) * max(median - min_inlier, 1)


def _constant_array(values: Iterable[int]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values), separators=",:")), "array<long>")


def _extend_ngram_hashes(prefix_hashes: Column, unigrams: Column, width: int) -> Column:
    """Compute the hashes of `width`-word n-grams from the hashes of their (n-1)-gram prefixes."""
    last_words = F.slice(unigrams, width, F.size(unigrams))
    return F.transform(
        last_words, lambda last, start: F.xxhash64(prefix_hashes[start], last)
    )


def _bucket(ngram_hash: Column, num_buckets: int) -> Column:
    return F.pmod(ngram_hash, F.lit(num_buckets)).cast("int")


def _bucket_counts(
    corpus: DataFrame, text_column: str, num_buckets: int
) -> dict[int, int]:
    """Count unigrams and bigrams per hash bucket. Bigram buckets are offset by `num_buckets`."""

    def zip_with_next(tokens: Column) -> Column:
        return F.arrays_zip(tokens, F.slice(tokens, 2, F.size(tokens)))

    word_pairs = corpus.select(F.inline(let(words(text_column), zip_with_next))).toDF(
        "word", "next"
    )
    word_hash = F.xxhash64("word")
    next_word = F.col("next")
    bigram_bucket = (
        _bucket(F.xxhash64(word_hash, F.xxhash64(next_word)), num_buckets) + num_buckets
    )
    buckets = F.stack(
        F.lit(2),
        _bucket(word_hash, num_buckets),
        F.when(next_word.isNotNull(), bigram_bucket),
    )
    counts = (
        word_pairs.select(buckets.alias("bucket")).dropna().groupBy("bucket").count()
    )
    return dict(map(tuple, counts.collect()))


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(unigrams: Column, bigrams: Column) -> Column:
    """Count the words covered by repeated windows, in O(n log n) however repetitive the text is.

    Windows are sorted by a key with their start offset in the low bits and their truncated hash in
    the high bits. Truncated hashes collide in a text of a million words, so candidate duplicates
    are verified with a second hash.
    """
    start_mask = F.pow(2, F.ceil(F.log2(F.size(unigrams) + 1))).cast("long") - 1

    def find_repeated_starts(mask: Column) -> Column:
        def pack_key(window_hash: Column, start: Column) -> Column:
            return window_hash.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(start)

        def rehash_key(start: Column) -> Column:
            return pack_key(
                F.xxhash64(
                    *(unigrams[start + offset] for offset in range(_WINDOW_WORDS))
                ),
                start,
            )

        candidates = _duplicate_window_starts(
            F.transform(
                _extend_ngram_hashes(bigrams, unigrams, _WINDOW_WORDS), pack_key
            ),
            mask,
        )
        return F.sort_array(
            _duplicate_window_starts(F.transform(candidates, rehash_key), mask)
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )

    return let(let(start_mask, find_repeated_starts), count_covered_words)


def _duplicate_window_starts(keys: Column, mask: Column) -> Column:
    """Return the start offset (the `mask` bits) of each key whose hash bits match another key's."""

    def find_duplicates(sorted_keys: Column) -> Column:
        def hash_matches(key: Column, index: Column) -> Column:
            return key.bitwiseXOR(F.get(sorted_keys, index)).bitwiseOR(mask) == mask

        return F.filter(
            sorted_keys,
            lambda key, i: hash_matches(key, i - 1) | hash_matches(key, i + 1),
        )

    return F.transform(
        let(F.sort_array(keys), find_duplicates), lambda key: key.bitwiseAND(mask)
    )
