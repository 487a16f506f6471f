"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, keeping the minimum id as the *representative*.
2. Prune representatives that share too few PartEnum signatures with the rest of the corpus.
3. Prefix-filter each set to enough of its rarest signatures to guarantee that similar sets match.
4. Compare sets that share a retained signature, in tiles of bounded size.

Candidates are never capped or sampled; only a 64-bit shingle hash collision can cause a missed pair.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.batches import slice_text_batches
from farelake.llm.components import connected_components
from farelake.llm.partenum import PartEnum, shingle_sets
from farelake.llm.signature_screen import find_candidate_documents
from farelake.llm.tables import (
    DocumentLookup,
    materialise_lookup,
    deduplicate_by_id,
    pack_row,
    materialise,
    unpack_row,
)
from farelake.llm.tiles import TileSearch, Tile, block_counts, find_links_in_tiles

_SIGNATURES_TYPE = "array<struct<band: int, spare: long, signatures: array<long>>>"
_SIGNATURES_ARROW_TYPE = pa.list_(
    pa.struct(
        {"band": pa.int32(), "spare": pa.int64(), "signatures": pa.list_(pa.int64())}
    )
)


class JaccardJoin:
    """Links documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `width` words
    forms a single shingle. Null or blank texts have empty sets and never match, even each other.
    Ids must be integers. Rows are deduplicated by id, and rows with a null id have no links and a
    null component. Empty input produces empty results.

    `block_shingles` bounds per-task memory and runtime without affecting results.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_shingles: int = 125_000,
    ):
        if width < 1:
            raise ValueError("a shingle has at least one word")
        self._width = width
        self._scheme = PartEnum(Fraction(threshold).limit_denominator(10**6))
        self._id_column = id_column
        self._block_shingles = block_shingles
        self._rows = pack_row(
            deduplicate_by_id(documents, id_column),
            id=F.col(id_column).cast("long"),
            text=F.col(text_column),
        )

    def components(self) -> DataFrame:
        """Return each document's id, n_shingles, component_id and representative_id.

        component_id is the minimum id in the connected component, and representative_id is the
        minimum id with an identical shingle set. Either may be the document's own id.
        """
        components = self._merged.toDF("representative", "component")
        return self._membership.join(components, "representative", "left").select(
            F.col("id").alias(self._id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "representative").alias("component_id"),
            F.col("representative").alias("representative_id"),
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives, with left_id < right_id.

        A cluster of n near-duplicates has up to n² pairs. `components` never enumerates them.
        """
        links = self._links(self._members, F.lit(True), Tile.all_links)
        return links.distinct().toDF("left_id", "right_id")

    def deduplicated(self) -> DataFrame:
        """Remove near-duplicates, keeping the document with the minimum id in each component."""
        id_ = F.col(self._id_column)
        duplicates = (
            self.components()
            .filter(id_ != F.col("component_id"))
            .select(id_.alias("id"))
        )
        return unpack_row(
            DocumentLookup(duplicates, ["id"]).joined_to(self._rows, "left_anti")
        )

    @cached_property
    def _membership(self) -> DataFrame:
        """(id, size, representative) for every document."""
        width = self._width
        texts = self._rows.select("id", "text")
        sets = materialise(
            texts.mapInArrow(
                lambda batches: _compute_fingerprints(batches, width),
                "id long, size long, fingerprint binary",
            )
        )
        groups = sets.filter(F.col("size") > 0).groupBy("fingerprint")
        duplicates = materialise_lookup(
            groups.agg(F.min("id").alias("least")).filter(F.count("id") > 1)
        )
        min_id = F.when(F.col("id").isNotNull(), F.coalesce("least", "id")).alias(
            "representative"
        )
        return materialise(
            sets.join(duplicates, "fingerprint", "left").select("id", "size", min_id)
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """(id, size, shingles, signed) for representatives that pass candidate screening."""
        scheme, width = self._scheme, self._width
        is_representative = F.col("id") == F.col("representative")
        duplicates = DocumentLookup(
            self._membership.filter(~is_representative).select("id"), ["id"]
        )
        sizes = self._membership.filter(is_representative).select("id", "size")
        texts = self._rows.select("id", "text").filter(F.col("id").isNotNull())
        candidates = find_candidate_documents(
            duplicates.joined_to(texts, "left_anti"), sizes, scheme, width
        )
        candidate_texts = DocumentLookup(candidates, ["id"]).joined_to(texts, "inner")
        return materialise(
            candidate_texts.mapInArrow(
                lambda batches: _compute_set_signatures(batches, scheme, width),
                f"id long, size long, shingles binary, signed {_SIGNATURES_TYPE}",
            )
        )

    @cached_property
    def _members(self) -> DataFrame:
        """Neighbourhood assignments for the signatures that remain after prefix filtering.

        Sets drop `spare` signatures in one global order, most frequent first, so similar sets still
        share one. A document's `home` is the minimum id that has any of its retained signatures.
        """
        postings = self._sets.select("id", "size", F.inline("signed")).select(
            "id", "size", "band", "spare", F.explode("signatures").alias("signature")
        )
        stats = postings.groupBy("signature").agg(
            F.count("*").alias("holders"), F.min("id").alias("first_holder")
        )
        shared = postings.join(
            materialise(stats.filter("holders > 1")), "signature"
        ).repartition("id")
        by_frequency = Window.partitionBy("id", "band").orderBy(
            F.desc("holders"), "signature"
        )
        ranked = shared.withColumn("rank", F.row_number().over(by_frequency))
        min_neighbour_id = F.min("first_holder").over(Window.partitionBy("id"))
        retained = ranked.filter(F.col("rank") > F.col("spare")).withColumn(
            "home", min_neighbour_id
        )
        retained = materialise(retained.select("signature", "id", "size", "home"))
        return materialise(
            _assign_neighbourhoods(retained.withColumn("label", F.col("id")))
        )

    @cached_property
    def _merged(self) -> DataFrame:
        """(id, component) for representatives connected to a smaller id.

        The first pass compares each block only with the first block in its neighbourhood, which
        connects large near-duplicate clusters in linear time. The second pass compares documents
        outside a neighbourhood's largest component against the whole neighbourhood.
        """
        members = self._members
        components = connected_components(
            self._links(members, F.lit(False), Tile.spanning_links)
        )
        counts = block_counts(
            members.withColumn("probe", F.lit(False)), self._block_shingles
        )
        unresolved = materialise_lookup(
            counts.filter(F.col("blocks") > 2).select("neighbourhood")
        )
        if unresolved.isEmpty():
            return components

        labelled = members.join(unresolved, "neighbourhood").join(
            components, "id", "left"
        )
        postings = labelled.select(
            F.explode("signatures").alias("signature"),
            "id",
            "size",
            F.col("neighbourhood").alias("home"),
            F.coalesce("component", "id").alias("label"),
        )
        reassigned = materialise(_assign_neighbourhoods(postings))
        sizes = (
            reassigned.groupBy("neighbourhood", "label")
            .count()
            .groupBy("neighbourhood")
        )
        largest = sizes.agg(
            F.max_by("label", F.struct("count", "label")).alias("largest")
        )
        is_outside_largest = F.col("label") != F.col("largest")
        candidates = reassigned.join(materialise_lookup(largest), "neighbourhood")
        links = self._links(candidates, is_outside_largest, Tile.spanning_links)
        return connected_components(links.union(components))

    def _links(
        self, members: DataFrame, is_probe: Column, search: TileSearch
    ) -> DataFrame:
        flagged = members.withColumn("probe", is_probe)
        sets = self._sets.select("id", "shingles")
        return find_links_in_tiles(
            flagged, sets, self._scheme, self._block_shingles, search
        )


def _assign_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Assign each signature that spans multiple labels to the minimum `home` of its documents."""
    by_signature = postings.groupBy("signature").agg(
        F.min("home").alias("neighbourhood"),
        (F.min("label") < F.max("label")).alias("joins"),
    )
    assigned = postings.join(materialise(by_signature.filter("joins")), "signature")
    by_member = assigned.groupBy("neighbourhood", "id", "label", "size")
    return by_member.agg(F.collect_list("signature").alias("signatures"))


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = list(shingle_sets(batch["text"], width))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": [len(shingles) for shingles in sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
            }
        )


def _compute_set_signatures(
    batches: Iterable[pa.RecordBatch], scheme: PartEnum, width: int
) -> Iterator[pa.RecordBatch]:
    def hash_band(shingles: np.ndarray, band: int) -> tuple:
        n_droppable = scheme.least_shared(len(shingles), band) - 1
        return band, n_droppable, scheme.signatures(shingles, band).view(np.int64)

    for batch in slice_text_batches(batches):
        sets = list(shingle_sets(batch["text"], width))
        set_bands = zip(sets, batch["bands"].to_pylist())
        signatures = [
            [hash_band(shingles, band) for band in bands]
            for shingles, bands in set_bands
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": [len(shingles) for shingles in sets],
                "shingles": [shingles.tobytes() for shingles in sets],
                "signed": pa.array(signatures, _SIGNATURES_ARROW_TYPE),
            }
        )
