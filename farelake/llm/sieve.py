"""A blocked Bloom filter of bounded size, built and probed with Spark expressions.

Each key sets a few bits in a single 64-bit word. Words are stored in pages, one row per page, so
the filter can be probed with a broadcast join and an array lookup.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.expressions import hash_bucket
from farelake.scratch import materialize

_PAGE_WORDS = 512
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


class BloomFilter:
    """Approximate membership filter over `count` keys, with no false negatives.

    The false positive rate is about 1 in 200. It rises once the filter reaches `max_bytes`, to
    1 in 30 at one byte per key. Key matching is null-safe.
    """

    def __init__(self, keys: DataFrame, count: int, max_bytes: int):
        num_pages = math.ceil(count / _KEYS_PER_WORD / _PAGE_WORDS)
        self._words = _PAGE_WORDS * max(
            min(num_pages, max_bytes // (8 * _PAGE_WORDS)), 1
        )
        self._keys = [F.col(key.name).try_cast(key.dataType) for key in keys.schema]

        key_masks = keys.select(self._word().alias("word"), self._bits().alias("bits"))
        zero_words = keys.sparkSession.range(self._words).withColumn("bits", F.lit(0))
        words = (
            key_masks.union(zero_words)
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
        by_page = words.groupBy(
            F.floor(F.col("word") / _PAGE_WORDS).alias("sieve_page")
        )
        self._pages = materialize(by_page.agg(sorted_words.alias("sieve_words")))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into (possible matches, definite non-matches), resolving key columns by name."""
        word_index, mask = self._word(), self._bits()
        page_matches = F.col("sieve_page") == F.floor(word_index / _PAGE_WORDS)
        all_bits_set = (
            F.col("sieve_words")[(word_index % _PAGE_WORDS).cast("int")].bitwiseAND(
                mask
            )
            == mask
        )
        # Avoid an inner join: Spark would push a later join below it and shuffle all rows anyway.
        join_types = ("left_semi", "left_anti")
        return tuple(
            rows.join(F.broadcast(self._pages), page_matches & all_bits_set, how)
            for how in join_types
        )

    def _word(self) -> Column:
        return hash_bucket(self._words, *self._keys)

    def _bits(self) -> Column:
        mask, one = F.lit(0), F.lit(1).cast("long")
        for seed in range(_BITS_PER_KEY):
            bit_index = hash_bucket(64, *self._keys, F.lit(seed)).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
        return mask
