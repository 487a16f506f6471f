"""Compare sets that share signatures in bounded-size tiles, without materialising candidate pairs.

A *neighbourhood* groups signatures that occur in mostly the same documents, so a document's set is
shuffled once rather than once per signature. Its documents are hashed into blocks, and a *tile* is
one block or a pair of blocks. Only blocks of *probe* documents are paired with every other block.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.expressions import hash_bucket
from farelake.llm.partenum import PartEnum
from farelake.llm.tables import materialise_lookup

# Fixed overhead added to each document's shingle count, so documents per block are bounded too.
_DOCUMENT_WEIGHT = 500


class Tile:
    """The documents of one tile, with an inverted index from signatures to unvisited documents."""

    def __init__(self, rows: pa.Table, scheme: PartEnum):
        self._scheme = scheme
        self._labels = rows["label"].to_pylist()
        self._sets = [
            np.frombuffer(raw, np.uint64) for raw in rows["shingles"].to_pylist()
        ]
        self._signatures = [
            scalar.values.to_numpy().tolist() for scalar in rows["signatures"]
        ]
        self._unvisited = defaultdict(set)
        for doc_index, signatures in enumerate(self._signatures):
            for signature in signatures:
                self._unvisited[signature].add(doc_index)

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        """Link each label to the smallest label in its connected component within the tile.

        Documents already known to be connected are never compared, so a cluster of duplicates
        costs about one comparison per document.
        """
        pending_by_label = defaultdict(list)
        for doc_index, label in enumerate(self._labels):
            pending_by_label[label].append(doc_index)
        for root_label in sorted(pending_by_label):
            frontier = self._visit(pending_by_label.pop(root_label, []))
            while frontier:
                for label in self._partner_labels(frontier.pop()):
                    frontier += self._visit(pending_by_label.pop(label))
                    yield root_label, label

    def all_links(self) -> Iterator[tuple[int, int]]:
        """Yield every similar pair in the tile, with the smaller label first."""
        for doc_index, label in enumerate(self._labels):
            self._visit([doc_index])
            for other_label in self._partner_labels(doc_index):
                yield min(label, other_label), max(label, other_label)

    def _visit(self, doc_indices: list[int]) -> list[int]:
        for doc_index in doc_indices:
            for signature in self._signatures[doc_index]:
                self._unvisited[signature].discard(doc_index)
        return doc_indices

    def _partner_labels(self, doc_index: int) -> set[int]:
        postings = (
            self._unvisited[signature] for signature in self._signatures[doc_index]
        )
        candidates = list(set().union(*postings))
        if not candidates:
            return set()
        is_similar = self._scheme.similar(
            self._sets[doc_index], [self._sets[i] for i in candidates]
        )
        return {
            self._labels[match_index]
            for match_index in compress(candidates, is_similar)
        }


TileSearch = Callable[[Tile], Iterator[tuple[int, int]]]


def block_counts(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Compute the number of `blocks` per neighbourhood; the first `probe_blocks` hold probes."""
    weight = F.col("size") + _DOCUMENT_WEIGHT
    probe_blocks, other_blocks = (
        F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / shingles_per_block)
        for condition in (F.col("probe"), ~F.col("probe"))
    )
    by_neighbourhood = members.groupBy("neighbourhood")
    return by_neighbourhood.agg(
        probe_blocks.alias("probe_blocks"),
        (probe_blocks + other_blocks).alias("blocks"),
    )


def find_links_in_tiles(
    members: DataFrame,
    shingle_sets: DataFrame,
    scheme: PartEnum,
    shingles_per_block: int,
    search: TileSearch,
) -> DataFrame:
    """Run `search` on each tile and return the links it finds as (a, b).

    If a neighbourhood has no probes, its first block is paired with every other block. `members`
    has (neighbourhood, id, label, size, signatures, probe) and `shingle_sets` has (id, shingles).
    """
    probe_blocks = F.col("probe_blocks")
    total_blocks = F.col("blocks")
    block = F.col("block")
    assigned_block = F.when(F.col("probe"), hash_bucket(probe_blocks, "id")).otherwise(
        probe_blocks + hash_bucket(total_blocks - probe_blocks, "id")
    )
    leading_blocks = F.greatest(probe_blocks, F.lit(1))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(block < leading_blocks, total_blocks).otherwise(leading_blocks) - 1,
    )
    tiled = (
        members.join(
            materialise_lookup(block_counts(members, shingles_per_block)),
            "neighbourhood",
        )
        .join(shingle_sets, "id")
        .withColumn("block", assigned_block)
        .withColumn("met", F.explode(paired_blocks))
        .filter((F.col("met") != block) | (total_blocks == 1))
        .withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
        .select("neighbourhood", "low", "high", "label", "signatures", "shingles")
    )

    def search_tile(rows: pa.Table) -> pa.Table:
        links = np.array(list(search(Tile(rows, scheme))), np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return tiled.groupBy("neighbourhood", "low", "high").applyInArrow(
        search_tile, "a long, b long"
    )
