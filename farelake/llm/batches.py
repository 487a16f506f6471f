"""Working on Arrow batches of texts inside tasks, a few megabytes at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


class EncodedWords(NamedTuple):
    """Texts as sequences of positions in their joint vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def text_of_each(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about SLICE_BYTES of whole texts each."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    return pairwise([0, *cuts.tolist(), len(texts)] if len(texts) else [])


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the size of their column `text`."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            yield batch[start:end]


def encode_lists(lists: pa.Array) -> EncodedWords:
    """Lists of strings as `Words`, without the empty strings."""
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    filled = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    offsets = lists.offsets.to_numpy()
    return EncodedWords(
        encoded.dictionary, codes[filled], prefix_sums(filled)[offsets - offsets[0]]
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """The runs of characters between ASCII white space. A null text has none."""
    return encode_lists(pc.ascii_split_whitespace(texts.fill_null("")))


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of `width` consecutive values."""
    count = max(len(values) - width + 1, 0)
    hashes = np.full(count, width, np.uint64)
    for shift in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += values[shift : shift + count]
    return splitmix64(hashes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over their range (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """The sums of the first 0, 1, ..., n values."""
    totals = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=totals[1:])
    return totals
