"""Salted joins for skewed keys.

Adaptive query execution (AQE) splits a skewed partition only if the next operator does not use the
join's partitioning, and only if the partition is an outlier in compressed size. Rows that repeat
one key often compress too well for that, so the hottest keys are salted here and AQE handles the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cinefold.operators.keyed import top_per_key
from cinefold.operators.sizing import HOT_KEY_ROWS, is_small, threshold

# Together these limit the data collected to the driver and the rows replicated by salting. Any
# value outside a key's top 500 accounts for less than 1/500 of the rows.
_MAX_HOT_KEYS = 500
_SALTS = 1024

_MIN_SAMPLED_ROWS_PER_HOT_KEY = 100

# Hashes of key values. A wrong or missing hash affects only a join's balance, never its result.
HotKeys = frozenset[int]
NO_HOT_KEYS: HotKeys = frozenset()

Key = str | Sequence[str]


def find_hot_keys(df: DataFrame, key: Key) -> HotKeys:
    """Return the hashes of ``key`` values frequent enough to cause straggler tasks."""
    return find_hot_keys_per_key(df, [key])[0]


def find_hot_keys_per_key(df: DataFrame, keys: Sequence[Key]) -> list[HotKeys]:
    """Find the hot values of each of ``keys`` in one sampling pass. Small inputs are skipped."""
    if is_small(df):
        return [NO_HOT_KEYS] * len(keys)
    hot_key_threshold = threshold(df, HOT_KEY_ROWS)
    hashes = array(*[xxhash64(*_key_columns(key)) for key in keys])
    frequent_keys = (
        df.sample(min(1.0, _MIN_SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold), seed=0)
        .select(posexplode(hashes).alias("which", "key_hash"))
        .groupBy("which", "key_hash")
        .count()
        .where(col("count") >= min(hot_key_threshold, _MIN_SAMPLED_ROWS_PER_HOT_KEY))
    )
    top_keys = top_per_key(
        frequent_keys, ["which"], [desc("count")], _MAX_HOT_KEYS
    ).collect()
    return [
        frozenset(row.key_hash for row in top_keys if row.which == i)
        for i in range(len(keys))
    ]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Key,
    how: str = "inner",
    hot: HotKeys | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. ``how`` must be inner or a left variant.

    Pass ``hot`` to skip the sampling pass when the hot keys of ``df`` are already known.
    """
    if hot is None:
        hot = find_hot_keys(df, on)
    df, lookup_df, salt_columns = salt_join_inputs(
        df, lookup_df, on, hot, salt_by=salt_by
    )
    return df.join(lookup_df, [*_key_columns(on), *salt_columns], how).drop(
        *salt_columns
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Key, hot_left: HotKeys, hot_right: HotKeys
) -> DataFrame:
    """Inner join two DataFrames, salting the hot keys of both sides."""
    left, right, left_salt = salt_join_inputs(left, right, on, hot_left, "left_salt")
    right, left, right_salt = salt_join_inputs(right, left, on, hot_right, "right_salt")
    salt_columns = [*left_salt, *right_salt]
    return left.join(right, [*_key_columns(on), *salt_columns]).drop(*salt_columns)


def salt_join_inputs(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    on: Key,
    hot: HotKeys,
    salt_column: str = "salt",
    salt_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs with a salt column, plus its name. Without hot keys, none is added.

    Hot-key rows of ``skewed_df`` are salted by partition id. This separates even identical rows
    and, unlike a random salt, is deterministic when a task is retried. The ``salt_by`` columns
    further distribute a key whose rows are concentrated in a few partitions. Hot-key rows of
    ``replicated_df`` are replicated for every salt value.
    """
    if not hot:
        return skewed_df, replicated_df, []
    num_salts = when(is_hot_key(on, hot), _SALTS).otherwise(1)
    salt_offset = F.hash(*salt_by).cast("bigint") if salt_by else 0
    row_salt = pmod(spark_partition_id() + salt_offset, num_salts).cast("int")
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        skewed_df.withColumn(salt_column, row_salt),
        replicated_df.withColumn(salt_column, all_salts),
        [salt_column],
    )


def is_hot_key(key: Key, hot: HotKeys) -> Column:
    """Return whether the hash of a row's ``key`` is in ``hot``, which must not be empty."""
    hashes = ", ".join(f"{key_hash}L" for key_hash in sorted(hot))
    return expr(f"xxhash64({', '.join(_key_columns(key))}) IN ({hashes})")


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
