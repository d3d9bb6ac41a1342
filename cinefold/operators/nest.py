"""Aggregate child rows into sorted arrays per parent key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cinefold.operators.combine import union_by_name
from cinefold.operators.keyed import top_per_key
from cinefold.operators.sizing import is_small
from cinefold.operators.skew import HotKeys, is_hot_key

# Rows are limited to 2 GB, so splitting an array across this many buckets keeps each task small.
_SALT_BUCKETS = 64


def collect_sorted_arrays(
    df: DataFrame,
    key: str,
    hot: HotKeys,
    salt_by: str,
    few_keys: bool = False,
    **value_cols: Column,
) -> DataFrame:
    """Group by ``key``, collecting the non-null values of each keyword into an ascending array.

    Hot keys are salted by the ``salt_by`` column to spread deduplication and sorting across tasks.
    The final task only merges the sorted partial arrays, so it holds no more than its output row.
    A value appears once if all its rows have the same ``salt_by``, and otherwise at most once per
    partial array. Rows of other keys are shuffled once, without map-side aggregation: in a large
    table each task sees few rows per key, so the partial arrays would be larger than the rows.

    Set ``few_keys`` for low-cardinality keys, which all become hot as the table grows, so salting
    would shuffle every row twice. When only one array is requested, its partial arrays are then
    built per ``salt_by`` partition, which needs no shuffle if ``df`` was joined on that column.
    """
    if hot and few_keys and len(value_cols) == 1:
        return _collect_by_partition(df, key, salt_by, *value_cols.popitem())
    sorted_sets = [
        sort_array(collect_set(value)).alias(name) for name, value in value_cols.items()
    ]
    if not hot:
        return (
            (df if is_small(df) else df.repartition(key)).groupBy(key).agg(*sorted_sets)
        )
    salt = pmod(xxhash64(salt_by), lit(_SALT_BUCKETS))
    partial_df = df.where(is_hot_key(key, hot)).groupBy(key, salt).agg(*sorted_sets)
    dfs = [
        partial_df.select(key, struct(*value_cols).alias("piece")),
        df.where(~is_hot_key(key, hot)),
    ]

    def merge_arrays(name: str) -> Column:
        unsalted_values = collect_set(when(isnull("piece"), value_cols[name]))
        all_values = concat(flatten(collect_list(f"piece.{name}")), unsalted_values)
        return sort_array(all_values).alias(name)

    return (
        union_by_name(dfs)
        .repartition(key)
        .groupBy(key)
        .agg(*map(merge_arrays, value_cols))
    )


def _collect_by_partition(
    df: DataFrame, key: str, partition_col: str, name: str, value: Column
) -> DataFrame:
    """Deduplicate within each task, then shuffle one partial array per key from each task."""
    entries_df = df.select(partition_col, key, value.alias(name))
    # Unlike ``distinct``, this needs no hash table and keeps the partial arrays sorted.
    deduped_df = top_per_key(entries_df, entries_df.columns, [col(partition_col)], 1)
    return deduped_df.groupBy(key).agg(sort_array(collect_list(name)).alias(name))
