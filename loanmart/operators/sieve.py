"""Bloom filters for pruning rows by join key before a shuffle.

A join with too many keys to broadcast shuffles every row of the other side, however few of them match. A Bloom
filter of the keys has a bounded size, so it can always be broadcast, and only the rows that pass it are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.schemas import quoted

# The false positive rate is about 3% at two million keys and rises with more. There are no false negatives.
_WORDS = 1 << 18
_BIT_SHIFTS = (58, 52, 46)


def _bloom_word_and_mask(rows: DataFrame, key: str) -> tuple[Column, Column]:
    key_hash = F.xxhash64(rows[quoted(key)])
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    bit_masks = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    return F.pmod(key_hash, F.lit(_WORDS)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), bit_masks
    )


def build_bloom_filter(keys_df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on the ``key`` column, with one row per non-zero 64-bit word."""
    word_index, mask = _bloom_word_and_mask(keys_df, key)
    return keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def split_by_bloom_filter(
    rows: DataFrame, key: str, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches.

    ``bloom_filter`` must be built by :func:`build_bloom_filter` on keys of the same data type.
    """
    word_index, mask = _bloom_word_and_mask(rows, key)
    might_contain = (word_index == bloom_filter["_word"]) & (
        bloom_filter["_bits"].bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi"), rows.join(
        F.broadcast(bloom_filter), might_contain, "left_anti"
    )
