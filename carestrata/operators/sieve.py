"""A bounded-size Bloom filter for pre-filtering rows before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    shiftright,
    when,
    xxhash64,
)

from carestrata.functions.quoting import make_unique_name

BLOCK_BITS = 15
"""A Bloom filter has at most ``2 ** BLOCK_BITS`` blocks (4 MB), regardless of the number of keys."""

_WORDS_PER_BLOCK = 16

Keys = Sequence[Column | str]


class BloomFilter:
    """A blocked Bloom filter: an approximate key set that is small enough to broadcast.

    There are no false negatives, but ``hits`` may include false positives and must be followed by an exact check.
    A saturated filter only sends more rows to that check. Null is treated as a regular key value.
    """

    def __init__(self, hashes: DataFrame, block_bits: int):
        self._block_bits = block_bits
        block_idx, word_idx, mask = self._place(col("hash"))
        words = [
            bit_or(when(word_idx == i, mask).otherwise(0))
            for i in range(_WORDS_PER_BLOCK)
        ]
        self._blocks = hashes.groupBy(block_idx).agg(array(*words))

    @classmethod
    def of_keys(
        cls, df: DataFrame, keys: Keys, block_bits: int = BLOCK_BITS
    ) -> BloomFilter:
        return cls(df.select(xxhash64(*keys).alias("hash")), block_bits)

    @classmethod
    def of_repeated_keys(
        cls, df: DataFrame, keys: Keys, block_bits: int = BLOCK_BITS
    ) -> BloomFilter:
        """Build a filter of the duplicate keys in ``df``, shuffling only the key hashes."""
        return cls(
            df.groupBy(xxhash64(*keys).alias("hash")).count().filter("count > 1"),
            block_bits,
        )

    def hits(self, df: DataFrame, keys: Keys) -> DataFrame:
        """Return the rows whose key may be in the filter. Key types must match those used to build it."""
        return self._sift(df, keys, True)

    def misses(self, df: DataFrame, keys: Keys) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of ``hits``."""
        return self._sift(df, keys, False)

    def _sift(self, df: DataFrame, keys: Keys, keep_hits: bool) -> DataFrame:
        block_col, words_col = (
            make_unique_name(name, df.columns) for name in ("_block", "_words")
        )
        block_idx, word_idx, mask = self._place(xxhash64(*keys))
        is_hit = get(words_col, word_idx).bitwiseAND(mask).eqNullSafe(mask)
        joined = df.join(
            broadcast(self._blocks.toDF(block_col, words_col)),
            block_idx == col(block_col),
            "left",
        )
        return joined.filter(is_hit if keep_hits else ~is_hit).drop(
            block_col, words_col
        )

    def _place(self, key_hash: Column) -> tuple[Column, Column, Column]:
        """Return the block index, word index within the block, and three-bit mask for a hash."""

        def bit_field(shift: int, num_values: int) -> Column:
            return shiftright(key_hash, shift).bitwiseAND(num_values - 1).cast("int")

        b1, b2, b3 = (
            call_function("shiftleft", lit(1).cast("long"), bit_field(pos, 64))
            for pos in (40, 46, 52)
        )
        return (
            bit_field(0, 1 << self._block_bits),
            bit_field(32, _WORDS_PER_BLOCK),
            b1.bitwiseOR(b2).bitwiseOR(b3),
        )
