"""A Bloom filter of delivered trips, stored as a table so that it need not fit on one machine.

It is a split-block filter (Putze et al., 2007). A trip hashes to a block of eight 64-bit words and
sets a bit in each. A block is a row, so building the filter is a `bit_or` aggregate and probing it
is a join. At 32 trips per block it takes two bytes per trip, with a false positive rate of about
0.1%.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.keys import fingerprint
from farelake.schemas import LONG, TRIP_SCHEMA

_WORDS = [f"word_{index}" for index in range(8)]
_TRIPS_PER_BLOCK = 32


def _with_bloom_hashes(trips: DataFrame, block_count: int) -> DataFrame:
    block = F.pmod(fingerprint(TRIP_SCHEMA.names, 0), F.lit(block_count))
    return trips.withColumns(
        {"block": block, "bit_choices": fingerprint(TRIP_SCHEMA.names, 1)}
    )


def _word_bitmask(word_index: int) -> Column:
    return F.expr(f"shiftleft(1L, int(shiftright(bit_choices, {6 * word_index}) & 63))")


def build_bloom_filter(history: DataFrame) -> DataFrame:
    """Build a Bloom filter of the trips in `history`, sized by row count and ignoring source file."""
    block_count = max(1, math.ceil(history.count() / _TRIPS_PER_BLOCK))
    words = [
        F.bit_or(_word_bitmask(index)).alias(word) for index, word in enumerate(_WORDS)
    ]
    blocks = _with_bloom_hashes(history, block_count).groupBy("block").agg(*words)
    return blocks.select(F.lit(block_count).cast(LONG).alias("block_count"), "*")


def probe_bloom_filter(trips: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_resent`, which is true for every trip in the filter and for false positives."""
    first_block = bloom_filter.select("block_count").first()
    probes = _with_bloom_hashes(trips, first_block.block_count if first_block else 1)
    bit_checks = [
        F.col(word).bitwiseAND(_word_bitmask(index)) != 0
        for index, word in enumerate(_WORDS)
    ]
    might_contain = F.coalesce(reduce(operator.and_, bit_checks), F.lit(False))
    with_blocks = probes.join(bloom_filter, "block", "left")
    return with_blocks.select(*trips.columns, might_contain.alias("maybe_resent"))
