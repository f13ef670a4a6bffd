"""A distributed Bloom filter that is built, stored and probed as a table, without collecting it on one node.

Each key maps to one 256-bit block and sets eight bits in it (a blocked Bloom filter; Putze, Sanders and Singler,
"Cache-, hash- and space-efficient Bloom filters", 2007). A block is a row of five 64-bit integers and holds
14 keys on average: under three bytes per key, with a false positive rate of about 1 in 1,500.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

KEYS_PER_BLOCK = 14
WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
MAX_BROADCAST_BLOCKS = 1_000_000

_BIT_INDEX_WIDTH = 6


def required_block_count(key_count: int) -> int:
    """Return the number of blocks needed for ``key_count`` distinct keys."""
    return key_count // KEYS_PER_BLOCK + 1


class BloomFilter:
    """Maps ``keys`` to bits in ``block_count`` blocks. The blocks are stored in a separate DataFrame."""

    def __init__(self, keys: Sequence[Column | str], block_count: int) -> None:
        self._may_broadcast = block_count <= MAX_BROADCAST_BLOCKS
        keys_not_null = reduce(and_, map(isnotnull, keys))
        self._block = when(keys_not_null, pmod(xxhash64(*keys), lit(block_count)))

        # Consecutive six-bit slices of a second hash select two bits in each word.
        bit_hash = xxhash64(lit("bits"), *keys)

        def build_bit_mask(slice_index: int) -> Column:
            bit_index = (
                shiftright(bit_hash, slice_index * _BIT_INDEX_WIDTH)
                .bitwiseAND(63)
                .cast("int")
            )
            return call_function("shiftleft", lit(1).cast("long"), bit_index)

        self._masks = {
            word: build_bit_mask(2 * i).bitwiseOR(build_bit_mask(2 * i + 1))
            for i, word in enumerate(WORD_COLUMNS)
        }

    def blocks_of(self, df: DataFrame) -> DataFrame:
        """Build the filter from the keys in ``df``, one row per non-empty block. Keys containing nulls are skipped."""
        words = [bit_or(mask).alias(word) for word, mask in self._masks.items()]
        return df.groupBy(self._block.alias("block")).agg(*words).dropna(subset="block")

    def surely_not_in(self, df: DataFrame, blocks: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in ``blocks``, including all keys containing nulls.

        A few absent keys may be missed because of false positives.
        """
        bits_set = [
            col(word).bitwiseAND(mask) == mask for word, mask in self._masks.items()
        ]
        filter_df = broadcast(blocks) if self._may_broadcast else blocks
        return df.join(filter_df, [self._block == col("block"), *bits_set], "left_anti")
