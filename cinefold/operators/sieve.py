"""Bloom filter prefiltering to reduce shuffle when the join keys are too large to broadcast.

A bounded-size Bloom filter is built from the keys and broadcast instead. It has no false negatives
and few false positives. The false positive rate grows with the number of keys, until the join
costs as much as it would unfiltered. Both DataFrames are scanned twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from cinefold.operators.combine import semi_join, anti_join
from cinefold.operators.sizing import fits_broadcast, is_small, is_broadcast_enabled
from cinefold.operators.skew import NO_HOT_KEYS, HotKeys

# Maximum filter size in 64-bit words, and the number of bits each key sets within a single word.
_BLOOM_FILTER_WORDS = 2**19
_BITS_PER_KEY = 3


def should_prefilter(df: DataFrame, keys_df: DataFrame) -> bool:
    """Return whether a Bloom filter could avoid a large shuffle when joining with ``keys_df``."""
    return is_broadcast_enabled(df) and not is_small(df) and not fits_broadcast(keys_df)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return a superset of rows matching ``keys_df``, or all if ``should_prefilter`` is false."""
    keys_df = keys_df.select(*key_cols)
    return (
        _split_by_bloom_filter(df, keys_df)[0] if should_prefilter(df, keys_df) else df
    )


def bloom_semi_join(
    df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Run ``semi_join`` with a Bloom prefilter so few unmatched rows are shuffled."""
    return semi_join(bloom_prefilter(df, keys_df, key_cols), keys_df, key_cols, hot)


def bloom_anti_join(
    df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Run ``anti_join`` with a Bloom prefilter so most unmatched rows bypass the shuffle."""
    keys_df = keys_df.select(*key_cols)
    if not should_prefilter(df, keys_df):
        return anti_join(df, keys_df, key_cols, hot)
    candidates_df, unmatched_df = _split_by_bloom_filter(df, keys_df)
    return unmatched_df.unionByName(anti_join(candidates_df, keys_df, key_cols, hot))


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on the columns of ``keys_df``."""
    key_hash = xxhash64(*keys_df.columns)
    word_idx = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        shiftrightunsigned(key_hash, 58 - 6 * i) % 64 for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), i.cast("int"))
        for i in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = keys_df.groupBy(word_idx.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    joined_df = df.join(broadcast(bloom_df), word_idx == col("sieve_word"), "left")

    def filter_rows(condition: Column) -> DataFrame:
        return joined_df.where(condition).drop(*bloom_df.columns)

    might_contain = zeroifnull("sieve_bits").bitwiseAND(mask) == mask
    return filter_rows(might_contain), filter_rows(~might_contain)
