"""Global prefix sums over an ordered DataFrame, computed from per-partition totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from cinefold.folders import Materializer


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    materializer: Materializer,
    **values: Column,
) -> DataFrame:
    """Add one column per keyword argument with the sum of its value over all preceding rows.

    Rows are range-partitioned, and a window computes the running sum within each partition. This is
    offset by the totals of the preceding partitions, so only those totals are shuffled to a single
    task. Range boundaries are sampled and may change on recomputation, so ``materializer`` persists
    the partitioned rows before they are read twice.
    """

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    partitioned = materializer(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )
    totals = partitioned.groupBy("block").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    global_window = Window.orderBy("block")
    partition_window = Window.partitionBy("block").orderBy(*order_by)
    offsets = totals.withColumns(
        {name: sum_preceding(col(name), global_window) for name in values}
    )
    prefix_sums = {
        name: col(name) + sum_preceding(value, partition_window)
        for name, value in values.items()
    }
    return (
        partitioned.join(broadcast(offsets), "block")
        .withColumns(prefix_sums)
        .drop("block")
    )
