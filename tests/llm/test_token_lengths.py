import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farelake.llm import queries
from farelake.llm.token_lengths import (
    length_histogram,
    length_profile,
    length_quantiles,
    truncation_report,
)
from farelake.schemas import LONG, schema
from farelake.sources.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def vocabulary(file_name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], file_name))


def reference_token_lengths(texts: list[str | None], file_name: str) -> list[int]:
    """Count tokens per text. Cross-check tiktoken files using the same vocabulary in `tokenizers`."""
    if file_name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=vocabulary(file_name))
        return [len(processor.encode(text or "")) for text in texts]
    tokenizer = Tokenizer.from_file(vocabulary(file_name.replace(".tiktoken", ".json")))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_histogram_counts_tokens_without_truncation(spark, name):
    texts = 2 * EDGE_CASE_TEXTS + [
        "<|endoftext|> </s>",
        "long text " * 20_000,
        f"a{' ' * 1_100_000}b",
    ]
    documents_df = with_conflicting_columns(documents_from_texts(spark, texts))
    histogram_df = length_histogram(documents_df, vocabulary(name))
    assert dict(histogram_df.collect()) == Counter(reference_token_lengths(texts, name))


def test_profile_gives_exact_truncation_totals_and_quantiles(spark):
    lengths = np.array([0, 0, 1, 3, 3, 3, 7, 20, 20, 10**10])
    histogram_df = create_local_df(
        spark, [(n, 1) for n in lengths], schema(n_tokens=LONG, n_docs=LONG)
    )
    profile_df = length_profile(histogram_df)
    limits = [*range(22), 10**11]
    assert collect_sorted_rows(profile_df, "n_tokens", "truncated_tokens") == [
        (n, np.minimum(lengths, n).sum()) for n in np.unique(lengths)
    ]
    assert collect_sorted_rows(
        truncation_report(profile_df, limits).drop("tokens_cut")
    ) == [
        (n, 10, lengths.sum(), (lengths > n).sum(), np.minimum(lengths, n).sum())
        for n in limits
    ]
    expected = {0: 0, 0.2: 0, 0.21: 1, 0.3: 1, 0.5: 3, 0.7: 7, 0.9: 20, 1: 10**10}
    assert dict(length_quantiles(profile_df, list(expected)).collect()) == expected


def test_empty_corpus_has_no_tokens(spark):
    histogram_df = length_histogram(
        documents_from_texts(spark, []), vocabulary(queries.DEFAULT_TOKENIZER)
    )
    profile_df = length_profile(histogram_df)
    assert collect_sorted_rows(truncation_report(profile_df, [8])) == [
        (8, 0, 0, 0, 0, 0)
    ]
    assert collect_sorted_rows(length_quantiles(profile_df, [0.5])) == [(0.5, None)]


def test_sample_token_lengths_match_reference(spark, sample_export):
    texts = [row["text"] for row in read_sample_rows(sample_export, "documents")]
    actual = dict(
        collect_sorted_rows(
            queries.token_length_profile(spark, sample_export), "n_tokens", "n_docs"
        )
    )
    assert actual == Counter(reference_token_lengths(texts, queries.DEFAULT_TOKENIZER))
