"""Bloom filter joins that drop non-matching rows before a shuffle.

Once the smaller side is too big to broadcast, a join shuffles the entire large table, even if few
rows match. A Bloom filter of the smaller side's keys has a bounded size, so it can always be
broadcast. It has no false negatives, but the more keys it holds, the more false positives reach
the downstream join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendamart.operators.joins import flag_present

# Filter size in 64-bit words. The false positive rate is about 1% at five million keys.
SIEVE_WORDS = 2**20


def bloom_semi_join(rows: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Return a superset of the rows whose key is in `other` (null-safe), without shuffling them."""
    return _join_bloom_filter(rows, other, on, "left_semi")


def bloom_anti_join(rows: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Return the rows that `bloom_semi_join` drops, whose keys are definitely not in `other`."""
    return _join_bloom_filter(rows, other, on, "left_anti")


def flag_few(rows: DataFrame, other: DataFrame, on: str, flag_column: str) -> DataFrame:
    """Apply `flag_present` when few rows match; the rest are read twice but not shuffled."""
    unmatched = bloom_anti_join(rows, other, on).withColumn(flag_column, F.lit(False))
    return flag_present(
        bloom_semi_join(rows, other, on), other, on, flag_column
    ).unionByName(unmatched)


def _join_bloom_filter(
    rows: DataFrame, other: DataFrame, on: str, how: str
) -> DataFrame:
    key = F.col(on)
    key_type = rows.schema[on].dataType
    # Equal numbers of different types would hash differently.
    is_same_type = other.schema[on].dataType.simpleString() == key_type.simpleString()
    word_index, mask = _bloom_word_and_mask(
        key if is_same_type else key.try_cast(key_type)
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_word_and_mask(key)
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Hash a key to a word index and a mask of three bit positions in that word."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    a, b, c = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (46, 52, 58)
    )
    return F.pmod(key_hash, F.lit(SIEVE_WORDS)), a.bitwiseOR(b).bitwiseOR(c)
