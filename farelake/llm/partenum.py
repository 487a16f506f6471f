"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Set sizes are grouped into *bands*, chosen so that similar sets fall in the same or adjacent bands
and their Hamming distance is bounded within a band. For each band, the 64-bit feature space is
partitioned into *parts* and each part into *cells*. There are enough parts that two similar sets
differ in at most `omitted` cells of at least one part. A set has one signature for every way to
omit that many cells from a part, so similar sets share at least one signature.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.batches import (
    hash_strings,
    hash_windows,
    prefix_sums,
    splitmix64,
    split_words,
)

# With more parts than the guarantee requires, similar sets share several signatures. Each set can
# then drop its most frequent signatures, which come from empty cells and boilerplate.
_PART_SURPLUS = 1.3
_EXTRA_PARTS = 2


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted hashes of each text's distinct `width`-word shingles, ASCII-lowercased.

    A text with fewer than `width` words forms a single shingle. A text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    windows = hash_windows(hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            shingles = np.sort(windows[start : end - width + 1])
            yield shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
        else:
            yield hash_windows(hashes[start:end], max(end - start, 1))


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a given Jaccard similarity threshold."""

    threshold: Fraction
    cells: int = 3
    omitted: int = 1
    _tops: list[int] = field(default_factory=lambda: [0], compare=False, repr=False)

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 <= self.omitted < self.cells:
            raise ValueError("need 0 < threshold <= 1 and 0 <= omitted < cells")

    def top(self, band: int) -> int:
        """Return the largest set size in a band. Band 0 contains only the empty set."""
        while len(self._tops) <= band:
            self._tops.append(self._largest_partner(self._tops[-1] + 1))
        return self._tops[band]

    def bands(self, size: int) -> list[int]:
        """Return the bands a set needs signatures for: its own, plus the next if it may match there."""
        while self._tops[-1] < size:
            self.top(len(self._tops))
        band = bisect_left(self._tops, size)
        if not band:
            return []
        return (
            [band, band + 1] if self._largest_partner(size) > self.top(band) else [band]
        )

    def signatures(self, features: np.ndarray, band: int) -> np.ndarray:
        """Compute the signatures of a sorted set. Each cell is a feature range, hashed by its sum."""
        num_cells = self._parts(band) * self.cells
        cell_starts = np.arange(num_cells, dtype=np.uint64) * np.uint64(
            2**64 // num_cells
        )
        bounds = np.append(np.searchsorted(features, cell_starts), len(features))
        cell_sums = np.diff(prefix_sums(features, np.uint64)[bounds]).reshape(
            -1, self.cells
        )
        subsets = list(combinations(range(self.cells), self.cells - self.omitted))
        projections = cell_sums[:, subsets].sum(axis=2).ravel()
        projection_ids = np.arange(len(projections), dtype=np.uint64) + np.uint64(
            band << 40
        )
        return splitmix64(projections + splitmix64(projection_ids))

    def least_shared(self, size: int, band: int) -> int:
        """Return the minimum signature overlap with any similar set, if the larger is in `band`."""
        num_parts = self._parts(band)
        max_match_size = min(self._largest_partner(size), self.top(band))
        per_part, remainder = divmod(
            self._most_differences(size + max_match_size), num_parts
        )
        return remainder * self._unharmed(per_part + 1) + (
            num_parts - remainder
        ) * self._unharmed(per_part)

    def signatures_per_feature(self) -> float:
        """Return the signatures per feature for large sets, used to estimate shuffle size."""
        size = 10_000
        return sum(map(self._parts, self.bands(size))) * self._unharmed(0) / size

    def similar(self, features: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the candidate sets that meet the threshold. Each must be non-empty."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        is_shared = (
            features.take(np.searchsorted(features, flattened), mode="clip")
            == flattened
        )
        intersection = np.add.reduceat(
            is_shared, prefix_sums(sizes)[:-1], dtype=np.int64
        )
        union = len(features) + sizes - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def _largest_partner(self, size: int) -> int:
        return size * self.threshold.denominator // self.threshold.numerator

    def _most_differences(self, combined_size: int) -> int:
        numerator, denominator = self.threshold.as_integer_ratio()
        return combined_size * (denominator - numerator) // (denominator + numerator)

    def _parts(self, band: int) -> int:
        min_parts = (self._most_differences(2 * self.top(band)) + 1) / (
            self.omitted + 1
        )
        return math.ceil(min_parts * _PART_SURPLUS) + _EXTRA_PARTS

    def _unharmed(self, differences: int) -> int:
        """Count the signatures of a part guaranteed to match when `differences` features differ."""
        if differences > self.omitted:
            return 0
        return math.comb(self.cells - differences, self.omitted - differences)
