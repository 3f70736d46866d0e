"""A blocked Bloom filter of built-in functions, which keeps hopeless rows out of a shuffle."""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from daybook.operators.joins import MAX_BROADCAST_ROWS

# A block is one cache line: eight 64-bit words, in each of which a key sets one bit.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A filter kept as a table with one row per block, so that a probe is one broadcast lookup.

    It never has more than `MAX_BROADCAST_ROWS` blocks (64 MiB). Up to 33 million keys it passes
    about one in a thousand absent keys; beyond that it passes more, but still misses none.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, keys: DataFrame, key_count: int) -> "BlockedBloomFilter":
        """The filter of the column `key`, sized for `key_count` keys."""
        block_count = min(
            max(math.ceil(key_count / _KEYS_PER_BLOCK), 1), MAX_BROADCAST_ROWS
        )
        words = (bit_or(bit).alias(word) for word, bit in _bit_masks().items())
        return cls(
            keys.groupBy(_block(block_count).alias("_block")).agg(*words), block_count
        )

    def probe(self, rows: DataFrame) -> DataFrame:
        """Add `maybe_listed`, which is false only where `key` is certainly not in the filter."""
        bits = _bit_masks()
        is_set = (col(word).bitwiseAND(bit) != 0 for word, bit in bits.items())
        return (
            rows.join(
                broadcast(self.blocks),
                _block(self.block_count) == col("_block"),
                "left",
            )
            .withColumn(
                "maybe_listed", coalesce(reduce(operator.and_, is_set), lit(False))
            )
            .drop("_block", *bits)
        )


def bloom_filter_join(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """An inner join with a result of `broadcast_if_small` that few of the rows match.

    If that is too large to broadcast, only the rows that pass its filter are shuffled.
    """
    if (count := wanted.count()) > MAX_BROADCAST_ROWS:
        bloom = BlockedBloomFilter.of(wanted.select(col(column).alias("key")), count)
        probed = bloom.probe(rows.withColumn("key", col(column)))
        rows = probed.filter("maybe_listed").select(*rows.columns)
    return rows.join(wanted, column)


def _block(block_count: int) -> Column:
    return pmod(xxhash64("key", lit("block")), block_count)


def _bit_masks() -> dict[str, Column]:
    """Per word of a block, the bit that `key` has in it. Six bits of one hash choose each."""
    return {
        f"_word{n}": expr(
            f"shiftleft(1L, int(shiftright(xxhash64(key), {6 * n}) & 63))"
        )
        for n in range(_WORDS_PER_BLOCK)
    }
