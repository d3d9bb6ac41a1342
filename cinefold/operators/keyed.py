"""Per-key row selection: latest record and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by ``order_cols``. A task shuffles at most one row per key."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("last")
    return (
        df.groupBy(*key_cols).agg(latest).select(*key_cols, "last.*").select(df.columns)
    )


def top_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with a 1-based ``position`` column.

    Spark also applies the ``row_number`` limit before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot key shuffles ``k`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn("position", position).where(col("position") <= k)
