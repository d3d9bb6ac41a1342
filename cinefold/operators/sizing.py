"""Bounded size checks that operators use to choose between equivalent query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

# Session config keys and their defaults.
SMALL_TABLE_BYTES = "spark.cinefold.smallTableBytes"
HOT_KEY_ROWS = "spark.cinefold.hotKeyRows"
MAX_LISTED_IDS = "spark.cinefold.maxListedIds"
_DEFAULTS = {
    SMALL_TABLE_BYTES: 4 * 1024 * 1024,
    HOT_KEY_ROWS: 50_000,
    MAX_LISTED_IDS: 1_000,
}


def threshold(df: DataFrame, config_key: str) -> int:
    """Read a threshold from the session config of ``df``, falling back to its default."""
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULTS[config_key])))


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the size of the largest table ``df`` reads, or return Long.MaxValue if unknown."""
    tables = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(tables.apply(i).stats().sizeInBytes())) for i in range(tables.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether every table ``df`` reads is known to be below the small-table threshold."""
    return estimate_table_bytes(df) < threshold(df, SMALL_TABLE_BYTES)


def is_file_backed(df: DataFrame) -> bool:
    """Return whether ``df`` reads listed files, which unlike a database give repeatable reads."""
    return estimate_table_bytes(df) < 2**63 - 1 and len(df._jdf.inputFiles()) > 0


def is_same_file_query(df: DataFrame, other_df: DataFrame) -> bool:
    """Return whether both DataFrames are the same query over the same input files."""
    return (
        is_file_backed(df)
        and df.sameSemantics(other_df)
        and estimate_table_bytes(df) == estimate_table_bytes(other_df)
        and set(df.inputFiles()) == set(other_df.inputFiles())
    )


def is_broadcast_enabled(df: DataFrame) -> bool:
    """Return whether automatic broadcast joins are enabled in the session of ``df``."""
    return _get_broadcast_threshold(df) >= 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast join threshold."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= _get_broadcast_threshold(df)


def collect_ids_if_few_by_group(
    df: DataFrame, group_column: str, id_column: str
) -> dict[str, list[str] | None]:
    """Like ``collect_ids_if_few``, per group. Expects distinct, materialized rows in few groups."""
    max_ids = threshold(df, MAX_LISTED_IDS)
    counts = df.groupBy(group_column).count().collect()
    ids_by_group = {group: [] if count <= max_ids else None for group, count in counts}
    small_groups = df.where(
        col(group_column).isin([group for group, count in counts if count <= max_ids])
    )
    for group, value in sorted(small_groups.select(group_column, id_column).collect()):
        ids_by_group[group].append(value)
    return ids_by_group


def collect_ids_if_few(df: DataFrame, id_column: str) -> list[str] | None:
    """Return the sorted distinct ids, or None if there are too many for an IN filter."""
    max_ids = threshold(df, MAX_LISTED_IDS)
    # Avoid ``take``: every partition in a scan round may send its first rows to the driver.
    limited = df.select(id_column).dropna().limit(max_ids + 1)
    row_count, ids = limited.agg(F.count("*"), collect_set(id_column)).first()
    return sorted(ids) if row_count <= max_ids else None


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
