"""A Bloom filter stored as a DataFrame so that it can scale beyond a single machine.

The filter is blocked: each key sets all of its bits within one 64-bit word. Building takes one
aggregation and probing one join on the word index. Spark broadcasts the filter while it is small.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.conditions import filled
from quotemill.operators.joins import lookup

# One 16-byte row per 5 keys costs 3.2 bytes per key, with a false positive rate of about 0.8%.
KEYS_PER_WORD = 5
BITS_PER_KEY = 6
MIN_WORDS = 2048


@dataclass(frozen=True)
class BloomFilter:
    """A sparse filter of ``word_count`` words; ``words`` holds the nonzero ones as (word_no, bits)."""

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, df: DataFrame, key: str, capacity: int) -> "BloomFilter":
        """Build a filter over the ``key`` column, sized for ``capacity`` distinct values."""
        word_count = MIN_WORDS + capacity // KEYS_PER_WORD
        hashed_df = df.where(filled(key)).withColumns(
            _bloom_hash_columns(key, word_count)
        )
        return cls(
            hashed_df.groupBy("word_no").agg(F.bit_or("mask").alias("bits")), word_count
        )

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add the boolean ``output_col``, false if the row's key is definitely not in the filter."""
        hashed_df = df.withColumns(_bloom_hash_columns(key, self.word_count))
        mask = F.col("mask")
        has_all_bits = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
        joined_df = lookup(hashed_df, self.words, ["word_no"])
        return joined_df.select(*df.columns, has_all_bits.alias(output_col))


def _bloom_hash_columns(key: str, word_count: int) -> dict[str, Column]:
    """Derive the word index from one hash and the bit mask from 6-bit slices of a second hash."""
    second_hash = F.xxhash64(key, F.lit(1))
    one = F.lit(1).cast("bigint")
    mask = F.lit(0).cast("bigint")
    for index in range(BITS_PER_KEY):
        position = F.shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, position))
    return {"word_no": F.pmod(F.xxhash64(key), word_count), "mask": mask}
