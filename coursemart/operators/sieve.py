"""Bloom filtering to avoid shuffling rows that cannot have a matching key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from coursemart.operators.joins import key_hash
from coursemart.session import materialize_as_parquet

_WORD_BITS = 21
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter of keys, stored as a broadcast table of up to about two million 64-bit words.

    There are no false negatives, even for null keys. The false positive rate grows with the number
    of keys, so use it only as a prefilter for an exact join or aggregation.
    """

    keys: Sequence[str]
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Build a filter from the keys in ``df``. Probe keys must have the same data types."""
        return cls._of_hashes(df.select(key_hash(keys).alias("hash")), keys)

    @classmethod
    def of_repeated(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Build a filter from the duplicate keys in ``df``."""
        counts_df = df.groupBy(key_hash(keys).alias("hash")).count()
        return cls._of_hashes(counts_df.where(col("count") > 1), keys)

    @classmethod
    def _of_hashes(cls, hashes_df: DataFrame, keys: Sequence[str]) -> Self:
        by_word = hashes_df.groupBy(_word(col("hash")).alias("_word"))
        return cls(
            keys,
            materialize_as_parquet(
                by_word.agg(bit_or(_bits(col("hash"))).alias("_bits"))
            ),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        hash_col = key_hash(self.keys)
        might_contain = (
            col("_bits").bitwiseAND(_bits(hash_col)).eqNullSafe(_bits(hash_col))
        )
        joined_df = df.join(
            broadcast(self.words), _word(hash_col) == col("_word"), "left"
        )
        return tuple(
            joined_df.where(condition).drop("_word", "_bits")
            for condition in (might_contain, ~might_contain)
        )


def _word(hash_col: Column) -> Column:
    return shiftrightunsigned(hash_col, 64 - _WORD_BITS)


def _bits(hash_col: Column) -> Column:
    positions = (
        shiftright(hash_col, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
