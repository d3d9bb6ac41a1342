"""Represent two states of a table in one DataFrame, so that shared rows are shuffled only once.

The ``states`` bitmask column marks a row as present ``BEFORE`` a set of changes, ``AFTER`` them or
in ``BOTH_STATES``. A DataFrame without that column represents a single state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    isnotnull,
    lit,
    transform,
    when,
)

from cinefold.functions.arrays import let
from cinefold.operators.combine import union_by_name
from cinefold.operators.skew import HotKeys, lookup_join

STATES = "states"
BEFORE, AFTER = 1, 2
BOTH_STATES = BEFORE | AFTER

# A copy of the partition key used by ``explode_states``, preserved when the key is reformatted.
PARTITION_KEY_COLUMN = "placed_by"


def get_state_columns(df: DataFrame) -> list[str]:
    """Return the columns to add to a select to preserve ``states``; empty if ``df`` has none."""
    return [STATES] if STATES in df.columns else []


def lookup_join_by_state(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str,
    hot: HotKeys,
    salt_by: Sequence[str],
) -> DataFrame:
    """Run ``lookup_join``, as an inner or left join within each state if ``lookup_df`` has states."""
    if not get_state_columns(lookup_df):
        return lookup_join(df, lookup_df, on, how, hot, salt_by)
    if how == "left":
        # A key present in only one state gets a row of nulls for the other.
        missing_states = (BOTH_STATES - bit_or(STATES)).alias(STATES)
        null_rows = (
            lookup_df.where(col(STATES) != BOTH_STATES).groupBy(on).agg(missing_states)
        )
        lookup_df = union_by_name([lookup_df, null_rows.where(col(STATES) != 0)])
    joined = lookup_join(
        df, lookup_df.withColumnRenamed(STATES, "key_states"), on, how, hot, salt_by
    )
    shared_states = col(STATES).bitwiseAND(coalesce("key_states", lit(BOTH_STATES)))
    return (
        joined.withColumn(STATES, shared_states)
        .where(col(STATES) != 0)
        .drop("key_states")
    )


def explode_states(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, then explode each row into one row per state."""
    row_states = when(col(STATES) == BOTH_STATES, lit([BEFORE, AFTER])).otherwise(
        array(STATES)
    )
    return df.repartition(key).withColumn(STATES, explode(row_states))


def filter_entries_by_state(entries_column: str) -> Column:
    """Filter a sorted array of structs ending in ``states`` to the row's state and deduplicate."""
    matching_entries = F.filter(
        entries_column, lambda entry: entry[STATES].bitwiseAND(col(STATES)) != 0
    )

    def deduplicate_sorted(values: Column) -> Column:
        return F.filter(values, lambda value, i: ~value.eqNullSafe(get(values, i - 1)))

    return let(
        transform(matching_entries, lambda entry: entry.dropFields(STATES)),
        deduplicate_sorted,
    )


def join_before_after(
    df: DataFrame, key: Sequence[str], before: Column, after: Column
) -> DataFrame:
    """Full outer join the two states' non-null values into ``key``, ``before`` and ``after``.

    Expects one state per row. Needs no shuffle if ``df`` is partitioned by ``PARTITION_KEY_COLUMN``.
    """
    key_window = Window.partitionBy(PARTITION_KEY_COLUMN)
    has_after = col("later") > 0
    state_values = df.select(
        PARTITION_KEY_COLUMN,
        *key,
        when(col(STATES) == BEFORE, before).alias("before"),
        when(col(STATES) == AFTER, after).alias("after"),
    )
    windowed = state_values.withColumns(
        {
            "earlier": collect_list("before").over(key_window),
            "later": count("after").over(key_window),
        }
    )
    before_values = explode_outer(
        when(has_after, col("earlier")).otherwise(array("before"))
    )
    base_rows = windowed.where(
        when(has_after, isnotnull("after")).otherwise(isnotnull("before"))
    )
    return base_rows.select(*key, before_values.alias("before"), "after")
