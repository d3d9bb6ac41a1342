"""Unions and null-safe semi and anti joins."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cinefold.operators.skew import NO_HOT_KEYS, HotKeys, salt_join_inputs


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def semi_join(
    df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Return rows with a null-safe match in ``keys_df`` on ``key_cols``."""
    return _null_safe_join(df, keys_df, key_cols, "left_semi", hot)


def anti_join(
    df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Return rows with no null-safe match in ``keys_df`` on ``key_cols``."""
    return _null_safe_join(df, keys_df, key_cols, "left_anti", hot)


def _null_safe_join(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], how: str, hot: HotKeys
) -> DataFrame:
    df, right_df, salt_cols = salt_join_inputs(
        df, keys_df.select(*key_cols).distinct(), key_cols, hot
    )
    conditions = [
        col(name).eqNullSafe(col(f"wanted_{name}")) for name in right_df.columns
    ]
    right_df = right_df.toDF(*[f"wanted_{name}" for name in right_df.columns])
    return df.join(right_df, reduce(operator.and_, conditions), how).drop(*salt_cols)
