"""Approximate aggregations using fixed-size sketches that each task builds before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# Tracking this many values keeps the frequency error within 0.15% of the row count.
_TRACKED_VALUES = 2_000

# Frequency sketches are merged in this many tasks, whose top-k counts are then summed.
_MERGE_TASKS = 256


def approx_distinct_counts(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Return a distinct count ``estimate`` for each key that has a non-null value."""
    sketch = hll_sketch_agg(xxhash64(value_column), _REGISTER_BITS)
    non_null_rows = df.where(col(value_column).isNotNull())
    return non_null_rows.groupBy(key).agg(hll_sketch_estimate(sketch).alias("estimate"))


def approx_percentiles(
    df: DataFrame, key: str, value_column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per key and ``percentile`` with an input value of approximately that rank.

    Null values are ignored. ``row_count`` and ``greatest`` are exact.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    summary = df.groupBy(key).agg(
        count(value_column).alias("row_count"),
        F.max(value_column).alias("greatest"),
        percentile_approx(value_column, quantiles, _RANK_ACCURACY).alias(value_column),
    )
    percentile_rows = inline(
        arrays_zip(lit(list(percentiles)).alias("percentile"), value_column)
    )
    return summary.select(key, "row_count", "greatest", percentile_rows)


def approx_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return each ``value`` whose count ``estimate`` reaches ``share`` of ``total`` non-null rows."""
    top_k = expr(f"approx_top_k({column}, {_TRACKED_VALUES}, {_TRACKED_VALUES})")
    partial_counts = (
        df.where(col(column).isNotNull())
        .withColumn("part", spark_partition_id() % _MERGE_TASKS)
        .groupBy("part")
        .agg(count("*").alias("total"), top_k.alias("top"))
    )
    merged = partial_counts.agg(
        F.sum("total").alias("total"), flatten(collect_list("top")).alias("top")
    )
    return (
        merged.select("total", inline("top"))
        .groupBy("total", col("item").alias("value"))
        .agg(F.sum("count").alias("estimate"))
        .where(col("estimate") >= col("total") * share)
    )
