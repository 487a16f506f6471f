"""Detect benchmark contamination using approximate string matching with a pigeonhole filter.

An item that allows k word edits is split into k + 1 pieces, so any match must contain at least one
piece unchanged. An Aho-Corasick automaton finds all exact piece matches in one pass, and Myers'
bit-parallel algorithm verifies the edit distance around each hit. There are no false negatives.

Words are runs of letters, marks and digits, or single Chinese or Japanese characters, compared
after NFKC normalisation and case folding. Punctuation and whitespace are ignored.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import (
    EncodedWords,
    encode_lists,
    split_words,
    slice_text_batches,
)
from farelake.llm.expressions import hash_bucket
from farelake.llm.tables import DocumentLookup, pack_row, materialise, unpack_row

_NON_WORD_PATTERN = regex.compile(r"[^\p{L}\p{M}\p{N}\n]+")
_CJK_CHAR_PATTERN = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}]")
# Each word is encoded for the automaton as one code point below the surrogate range. Collisions
# can trigger extra verification but do not affect results.
_ALPHABET_SIZE = 0xD000


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    *,
    error_percent: int = 20,
    min_words: int = 8,
    block_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (id, item_id, item_words, distance, is_short) for each item found in a document.

    `items` has columns (item_id, text). `distance` is the minimum word-level Levenshtein distance
    to any span of the text. An item matches if this is at most `error_percent` of its word count,
    rounded down. Items with fewer than `min_words` words are flagged `is_short` and must match
    exactly. Texts that are null or have no words never match; either input may be empty.

    Items are broadcast in blocks of about `block_bytes`. Documents are scanned once per block and
    never shuffled. Rows with the same id, including null, are treated as one document or item.
    """
    if not 0 <= error_percent < 100 or min_words < 1:
        raise ValueError("need 0 <= error_percent < 100 and min_words >= 1")
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    # Deduplicate first: duplicates hash to the same block and could push it over the size limit.
    items = materialise(items.select("item_id", "text").distinct())
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    block_leaks = (
        _find_block_leaks(
            texts,
            items.filter(hash_bucket(n_blocks, *items) == block),
            error_percent,
            min_words,
        )
        for block in range(n_blocks)
    )
    closest = F.min(F.struct("distance", "item_words")).alias("closest")
    best_matches = (
        reduce(DataFrame.union, block_leaks).groupBy("id", "item_id").agg(closest)
    )
    leaks = best_matches.select(
        "id", "item_id", "closest.item_words", "closest.distance"
    )
    return leaks.withColumn("is_short", F.col("item_words") < min_words)


def flag_leaks(
    documents: DataFrame, leaks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Add `contaminated`, the match count `n_items`, and the closest `item_id` and its `distance`.

    Short items can match by chance, so they only count towards `n_short_items`.
    Ties are broken by smallest item_id. Existing columns with these names are overwritten.
    """
    is_short = F.col("is_short")
    summary = leaks.groupBy("id").agg(
        F.count_if(~is_short).alias("n_items"),
        F.count_if(is_short).alias("n_short_items"),
        F.min(F.when(~is_short, F.struct("distance", "item_id"))).alias("closest"),
    )
    rows = pack_row(documents, id=F.col(id_column))
    return unpack_row(
        DocumentLookup(summary, ["id"]).joined_to(rows, "left"),
        contaminated=F.col("closest").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
        item_id=F.col("closest.item_id"),
        distance=F.col("closest.distance"),
        n_short_items=F.coalesce("n_short_items", F.lit(0)),
    )


def drop_leaks(
    documents: DataFrame, leaks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Drop documents that `flag_leaks` would mark as contaminated, leaving the rest unchanged."""
    rows = pack_row(documents, id=F.col(id_column))
    contaminated_ids = leaks.filter(~F.col("is_short")).select("id").distinct()
    return unpack_row(
        DocumentLookup(contaminated_ids, ["id"]).joined_to(rows, "left_anti")
    )


def normalise_words(texts: pa.Array) -> EncodedWords:
    """Split texts into normalised words. Each distinct raw token is normalised only once."""
    raw = split_words(texts)
    vocab_text = "\n".join(raw.vocabulary.to_numpy(zero_copy_only=False))
    normalised = unicodedata.normalize("NFKC", vocab_text).casefold()
    segmented = _CJK_CHAR_PATTERN.sub(
        r" \g<0> ", _NON_WORD_PATTERN.sub(" ", normalised)
    )
    words = encode_lists(pc.ascii_split_whitespace(pa.array(segmented.split("\n"))))
    codes_per_token = pa.LargeListArray.from_arrays(words.offsets, words.codes).take(
        raw.codes
    )
    offsets = codes_per_token.offsets.to_numpy()[raw.offsets]
    return EncodedWords(words.vocabulary, codes_per_token.flatten().to_numpy(), offsets)


def min_substring_edit_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text` (Myers, 1999).

    Two bit vectors encode the +1 and -1 vertical deltas in the current column of the DP matrix.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) >> 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        matches = symbol_masks.get(symbol, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


class PieceIndex:
    """Aho-Corasick index of one block's item pieces. Word ids start at 1; 0 is out of vocabulary."""

    def __init__(self, texts: pa.Array, error_percent: int, min_words: int):
        words = normalise_words(texts)
        self._vocabulary = words.vocabulary
        self._error_percent = error_percent
        self._min_words = min_words
        self.items = [
            words.codes[start:end] + 1 for start, end in pairwise(words.offsets)
        ]
        postings_by_piece = defaultdict(list)
        for item_idx, word_ids in enumerate(self.items):
            if len(word_ids):
                n_pieces, symbols = self._budget(item_idx) + 1, _encode_as_symbols(
                    word_ids
                )
                boundaries = (
                    len(word_ids) * i // n_pieces for i in range(n_pieces + 1)
                )
                for start, end in pairwise(boundaries):
                    postings_by_piece[symbols[start:end]].append((item_idx, end))
        self._automaton = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self._automaton.add_word(piece, postings)
        self._automaton.make_automaton()

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, distance) for each match within the item's edit budget."""
        if not len(self._automaton):
            return
        words = normalise_words(texts)
        vocab_ids = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        word_ids = vocab_ids[words.codes]
        symbols = _encode_as_symbols(word_ids)
        for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            alignments = defaultdict(set)
            for last_pos, postings in self._automaton.iter(symbols[start:end]):
                for item_idx, piece_end in postings:
                    alignments[item_idx].add(last_pos + 1 - piece_end)
            for item_idx, starts in alignments.items():
                distance = self._distance(item_idx, word_ids[start:end], sorted(starts))
                if distance <= self._budget(item_idx):
                    yield row, item_idx, distance

    def _budget(self, item_idx: int) -> int:
        length = len(self.items[item_idx])
        return length * self._error_percent // 100 if length >= self._min_words else 0

    def _distance(self, item_idx: int, text: np.ndarray, starts: list[int]) -> int:
        """Return the minimum edit distance around the hits, merging overlaps to avoid rescans."""
        pattern = self.items[item_idx].tolist()
        max_edits = self._budget(item_idx)
        windows = []
        for start in starts:
            lo, hi = max(start - max_edits, 0), start + len(pattern) + max_edits
            if windows and lo <= windows[-1][1]:
                windows[-1][1] = hi
            else:
                windows.append([lo, hi])
        return min(
            min_substring_edit_distance(pattern, text[lo:hi].tolist())
            for lo, hi in windows
        )


def _encode_as_symbols(word_ids: np.ndarray) -> str:
    return (
        (word_ids % _ALPHABET_SIZE + 0x100).astype("<u2").tobytes().decode("utf-16-le")
    )


def _find_block_leaks(
    texts: DataFrame, items: DataFrame, error_percent: int, min_words: int
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items.toArrow())

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item_texts = (
            column.combine_chunks() for column in broadcast_items.value.columns
        )
        index = PieceIndex(item_texts, error_percent, min_words)
        lengths = np.array([len(item) for item in index.items], np.int64)
        for batch in slice_text_batches(batches):
            hits = np.array(list(index.search(batch["text"])), np.int64).reshape(-1, 3)
            rows, item_indices, distances = hits.T
            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows),
                    "item_id": item_ids.take(item_indices),
                    "item_words": lengths[item_indices],
                    "distance": distances,
                }
            )

    id_type = dict(texts.dtypes)["id"]
    item_type = dict(items.dtypes)["item_id"]
    schema = f"id {id_type}, item_id {item_type}, item_words long, distance long"
    leaks = materialise(texts.mapInArrow(scan, schema))
    broadcast_items.unpersist()
    return leaks
