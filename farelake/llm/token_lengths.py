"""Exact token statistics for a corpus, computed from one histogram of document lengths.

Each text is tokenized once, in full, and counted by length. Suffix sums over the histogram then
give totals, quantiles and the tokens retained under any context limit without rereading the text. A
corpus of n tokens has fewer than sqrt(2n) + 1 distinct lengths, which bounds all later steps.
"""

import base64
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.batches import slice_text_batches
from farelake.llm.tables import materialise

TokenCounter = Callable[[list[str]], list[int]]

# GPT-2-style pre-tokenization pattern, applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def length_histogram(
    documents: DataFrame, tokenizer_file: str | Path, text_column: str = "text"
) -> DataFrame:
    """Return (n_tokens, n_docs) for each distinct document length.

    `tokenizer_file` is a local `.tiktoken` rank file, `.json` tokenizer or SentencePiece `.model`,
    and is broadcast to the executors. No special tokens are added, and any that appear in a text
    are encoded as plain text. Null text has length 0, duplicate rows are counted separately, and
    empty input returns no rows.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _LOADERS:
        raise ValueError(f"{path.name} is none of {', '.join(_LOADERS)}")
    load_tokenizer = _LOADERS[path.suffix]
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        path.read_bytes()
    )

    def compute_lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = None
        for batch in slice_text_batches(batches):
            count_tokens = count_tokens or load_tokenizer(tokenizer_broadcast.value)
            yield pa.record_batch(
                {"n_tokens": count_tokens(batch["text"].fill_null("").to_pylist())}
            )

    lengths = (
        documents.select(text_column)
        .toDF("text")
        .mapInArrow(compute_lengths, "n_tokens long")
    )
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to a histogram, which may be a union of histograms from several corpora.

    docs_at_least and tokens_at_least cover documents of this length or longer, so the row for the
    shortest length holds the totals. truncated_tokens is the corpus size if every document is
    truncated to this length, and share_at_most is the fraction of documents left intact.
    """
    merged = materialise(
        histogram.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    )
    longest_first = Window.orderBy(F.desc("n_tokens"))
    suffix_window = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_sum = F.sum("n_docs")
    token_sum = F.sum(F.col("n_tokens") * F.col("n_docs"))
    excess_tokens = token_sum.over(suffix_window) - F.col("n_tokens") * doc_sum.over(
        suffix_window
    )
    docs_at_most = (
        doc_sum.over(full_window) - doc_sum.over(suffix_window) + F.col("n_docs")
    )
    return merged.withColumns(
        {
            "docs_at_least": doc_sum.over(suffix_window),
            "tokens_at_least": token_sum.over(suffix_window),
            "truncated_tokens": token_sum.over(full_window) - excess_tokens,
            "share_at_most": docs_at_most / doc_sum.over(full_window),
        }
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return document length quantiles as (share, n_tokens).

    n_tokens is the smallest length that covers that fraction of documents, or null if none does.
    """

    def compute_quantile(probability: float) -> Column:
        length = F.min(F.when(F.col("share_at_most") >= probability, F.col("n_tokens")))
        return F.struct(
            F.lit(float(probability)).alias("share"), length.alias("n_tokens")
        )

    return _aggregate_to_rows(profile, map(compute_quantile, probabilities))


def truncation_report(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return total_docs, total_tokens, docs_cut, tokens_cut and tokens_kept per context_limit."""

    def total_above(column: str, limit: int) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("n_tokens") > limit, F.col(column))), F.lit(0)
        )

    def build_report_row(limit: int) -> Column:
        docs_cut = total_above("docs_at_least", limit)
        total_tokens = total_above("tokens_at_least", -1)
        tokens_cut = total_above("tokens_at_least", limit) - docs_cut * limit
        return F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            total_above("docs_at_least", -1).alias("total_docs"),
            total_tokens.alias("total_tokens"),
            docs_cut.alias("docs_cut"),
            tokens_cut.alias("tokens_cut"),
            (total_tokens - tokens_cut).alias("tokens_kept"),
        )

    return _aggregate_to_rows(profile, map(build_report_row, limits))


def _aggregate_to_rows(profile: DataFrame, aggregates: Iterable[Column]) -> DataFrame:
    return profile.agg(F.array(*aggregates).alias("rows")).select(F.inline("rows"))


def _load_tiktoken(content: bytes) -> TokenCounter:
    import regex
    import tiktoken

    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    # The encoder's regex overflows its stack on very long whitespace runs. Match the same span
    # that it would produce for such a run, and encode that span separately without splitting.
    long_whitespace = regex.compile(r"(?<!\s)(\s{65536,})(?!\S)")

    def count_tokens(text: str) -> int:
        parts = long_whitespace.split(text) if len(text) > 65536 else [text]
        token_count = sum(len(encoding.encode_ordinary(part)) for part in parts[::2])
        if len(parts) > 1:
            whitespace_encoding = tiktoken.Encoding(
                "unsplit", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}
            )
            token_count += sum(
                len(whitespace_encoding.encode_ordinary(part)) for part in parts[1::2]
            )
        return token_count

    return lambda texts: [count_tokens(text) for text in texts]


def _load_tokenizer_json(content: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def _load_sentencepiece(content: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(processor.encode(text)) for text in texts]


# Each loader imports its library lazily, so only the one in use needs to be installed.
_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizer_json,
    ".model": _load_sentencepiece,
}
