"""A Bloom filter on join keys, used to drop non-matching rows before a shuffle join.

The filter is a single row holding an array of 64-bit words, passed to tasks as a scalar subquery. Its size is capped
regardless of the number of keys; beyond about ten million, only the false positive rate grows.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.operators.joins import row_count
from kopeck.scratch import Store

_KEYS_PER_WORD = 5
_MAX_WORDS = 2**21


class BloomFilter(NamedTuple):
    """A blocked Bloom filter in which each key sets three bits in one of ``size`` 64-bit ``words``."""

    words: DataFrame
    size: int

    def may_hold(self, key: Column) -> Column:
        """Test ``key`` for membership, with no false negatives and a false positive rate of about 2%."""
        return F.get(self.words.scalar(), _word_index(key, self.size)).bitwiseAND(
            _bit_mask(key)
        ) == _bit_mask(key)


def build_bloom_filter(df: DataFrame, key_col: str, materialize: Store) -> BloomFilter:
    """Build a Bloom filter on the integer column ``key_col`` of a materialized DataFrame."""
    num_words = min(row_count(df) // _KEYS_PER_WORD + 1, _MAX_WORDS)
    zero_words_df = df.sparkSession.range(num_words).select(
        F.col("id").cast("int").alias("word"), F.lit(0).alias("bits")
    )
    key_bits_df = df.select(
        _word_index(F.col(key_col), num_words).alias("word"),
        _bit_mask(F.col(key_col)).alias("bits"),
    )
    words_df = (
        key_bits_df.unionByName(zero_words_df)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    return BloomFilter(
        materialize(words_df.agg(sorted_words.alias("words"))), num_words
    )


def _word_index(key: Column, num_words: int) -> Column:
    return F.pmod(F.hash(key.cast("long")), num_words)


def _bit_mask(key: Column) -> Column:
    """Return the three-bit mask for ``key``.

    Shifting a long uses only the low six bits of the shift amount, so each shift uses a different part of the hash.
    """
    shifts = [
        F.shiftrightunsigned(F.xxhash64(key.cast("long")), offset).cast("int")
        for offset in (46, 52, 58)
    ]
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    return first.bitwiseOR(second).bitwiseOR(third)
