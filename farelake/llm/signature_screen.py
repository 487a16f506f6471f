"""Prefilter for the similarity join: find documents with enough shared signatures to have a match.

Nearly all signatures are unique, so this is the largest shuffle of the join. To keep it small, only
a 32-bit tag and an id are shuffled per signature, packed into arrays. Tag collisions can cause
false positives, but never false negatives.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import splitmix64, slice_text_batches
from farelake.llm.partenum import PartEnum, shingle_sets

_SIGNATURES_PER_SLOT = 250_000
_SIGNATURES_PER_FLUSH = 500_000
_KNOWN_SHARED = 0


def find_candidate_documents(
    texts: DataFrame, sizes: DataFrame, scheme: PartEnum, shingle_width: int
) -> DataFrame:
    """Return (id, bands) for each document that may have a match, with the bands to search.

    `texts` has columns (id, text). `sizes` has (id, size), where size is the shingle count.
    """
    expected_signatures = (
        sizes.agg(F.sum("size")).first()[0] or 0
    ) * scheme.signatures_per_feature()
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slot_pairs = math.ceil(
        max(expected_signatures / _SIGNATURES_PER_SLOT, num_partitions) / 2
    )

    def partition_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for signature_batch in _iter_signature_batches(batches, scheme, shingle_width):
            yield _partition_by_slot(signature_batch, num_slot_pairs)

    def filter_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _filter_by_shared_count(batch, scheme)

    # Sort so that a task retried after executor loss assigns signatures to the same slots.
    sorted_texts = texts.sortWithinPartitions("id")
    partitioned = sorted_texts.mapInArrow(
        partition_signatures, "slot long, ids array<long>, tags array<int>"
    )
    slot_counts = partitioned.groupBy("slot").applyInArrow(
        _count_shared_by_id, "id long, parity long, shared long"
    )
    totals = slot_counts.groupBy("id", "parity").agg(F.sum("shared").alias("shared"))
    candidates = totals.join(sizes, "id").mapInArrow(
        filter_candidates, "id long, band int"
    )
    return candidates.groupBy("id").agg(F.collect_list("band").alias("bands"))


def _iter_signature_batches(
    batches: Iterable[pa.RecordBatch], scheme: PartEnum, shingle_width: int
) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Yield lists of (id, band, signatures), each with about _SIGNATURES_PER_FLUSH signatures."""
    buffer, signature_count = [], 0
    for batch in slice_text_batches(batches):
        for id_, features in zip(
            batch["id"].to_pylist(), shingle_sets(batch["text"], shingle_width)
        ):
            for band in scheme.bands(len(features)):
                signatures = scheme.signatures(features, band)
                buffer.append((id_, band, signatures))
                signature_count += len(signatures)
            if signature_count >= _SIGNATURES_PER_FLUSH:
                yield buffer
                buffer, signature_count = [], 0
    if buffer:
        yield buffer


def _partition_by_slot(
    signature_batch: list[tuple[int, int, np.ndarray]], num_slot_pairs: int
) -> pa.RecordBatch:
    """Hash-partition signatures into one row per slot.

    Slot parity matches band parity, which distinguishes a set's two bands. Two occurrences prove
    that a signature is shared, so any further ones are marked as shared here and partitioned by
    document id. This prevents a very common signature from skewing one slot.
    """
    ids, bands, arrays = zip(*signature_batch)
    counts = [len(array) for array in arrays]
    ids = np.repeat(np.array(ids, np.int64), counts)
    signatures = np.concatenate(arrays)
    signature_order = np.argsort(signatures)
    sorted_signatures = signatures[signature_order]
    excess_indices = signature_order[2:][
        sorted_signatures[2:] == sorted_signatures[:-2]
    ]
    signatures[excess_indices] = (
        splitmix64(ids[excess_indices].view(np.uint64)) << 32 | _KNOWN_SHARED
    )

    slots = (signatures >> 32).astype(np.int64) % num_slot_pairs * 2 + np.repeat(
        bands, counts
    ) % 2
    packed_keys = np.sort(slots << 32 | np.arange(len(slots)))
    slots = packed_keys >> 32
    slot_order = packed_keys & 0xFFFFFFFF
    slot_starts = np.flatnonzero(np.diff(slots, prepend=-1))
    offsets = np.append(slot_starts, len(slots)).astype(np.int32)
    return pa.record_batch(
        {
            "slot": slots[slot_starts],
            "ids": pa.ListArray.from_arrays(offsets, ids[slot_order]),
            "tags": pa.ListArray.from_arrays(
                offsets, signatures[slot_order].astype(np.int32)
            ),
        }
    )


def _count_shared_by_id(slot: pa.Table) -> pa.Table:
    ids, tags = (
        slot[name].combine_chunks().flatten().to_numpy() for name in ("ids", "tags")
    )
    packed_keys = np.sort(tags.astype(np.int64) << 32 | np.arange(len(tags)))
    sorted_tags = packed_keys >> 32
    adjacent_equal = sorted_tags[1:] == sorted_tags[:-1]
    is_shared = sorted_tags == _KNOWN_SHARED
    is_shared[1:] |= adjacent_equal
    is_shared[:-1] |= adjacent_equal
    doc_ids, counts = np.unique(
        ids[packed_keys[is_shared] & 0xFFFFFFFF], return_counts=True
    )
    parity = np.full(len(doc_ids), slot["slot"][0].as_py() % 2)
    return pa.table({"id": doc_ids, "parity": parity, "shared": counts})


def _filter_by_shared_count(totals: pa.RecordBatch, scheme: PartEnum) -> pa.RecordBatch:
    columns = (totals[name].to_pylist() for name in ("id", "size", "parity", "shared"))
    candidates = [
        {"id": id_, "band": band}
        for id_, size, parity, shared_count in zip(*columns)
        for band in scheme.bands(size)
        if band % 2 == parity and shared_count >= scheme.least_shared(size, band)
    ]
    return pa.RecordBatch.from_pylist(
        candidates, pa.schema({"id": pa.int64(), "band": pa.int32()})
    )
