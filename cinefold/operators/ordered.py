"""Running aggregates over ordered groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from cinefold.folders import Materializer, materialize

_BLOCK_COLUMN = "ordered_block"

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value`` in ``direction`` order, excluding the current row.

    ``combine`` merges two partial results, either of which may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[Column | str], Column]

    def over_passed(
        self, value: Column, group_cols: Sequence[str], order_cols: Order
    ) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(
            *map(self.direction, order_cols)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows of the group, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right), asc
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows of the group."""
    return RunningAggregate(value, F.max, greatest, asc)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over the following rows of the group."""
    return RunningAggregate(value, F.min, least, desc)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within groups and range-partitioned into blocks of roughly equal size.

    A window over a whole group would sort it in one task. Instead, each window spans one block
    and is combined with the aggregates of the group's other blocks, which take one row per block.
    """

    blocks: DataFrame
    group: Sequence[str]
    order: Order

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Order,
        materializer: Materializer = materialize,
    ) -> OrderedGroups:
        """Range-partition ``df`` in ascending order, nulls first.

        ``group_cols`` must be non-null and ``order_cols`` must have no ties. Block boundaries are
        sampled, so ``materializer`` persists them once for all later passes, including retries.
        """
        blocks_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        )
        return cls(materializer(blocks_df), group_cols, order_cols)

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, blocks=self.blocks.where(condition))

    def with_running(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add one running aggregate column per keyword argument in a single pass."""
        block_cols = [*self.group, _BLOCK_COLUMN]
        block_aggs = []
        cross_block_exprs = {}
        combined_exprs = {}
        for name, agg in aggregates.items():
            block_aggs.append(agg.aggregate(agg.value).alias(name))
            cross_block_exprs[name] = agg.over_passed(
                col(name), self.group, [_BLOCK_COLUMN]
            )
            in_block_expr = agg.over_passed(agg.value, block_cols, self.order)
            combined_exprs[name] = agg.combine(col(name), in_block_expr)
        cross_block_df = (
            self.blocks.groupBy(block_cols)
            .agg(*block_aggs)
            .withColumns(cross_block_exprs)
        )
        result_df = self.blocks.join(cross_block_df, block_cols).withColumns(
            combined_exprs
        )
        return replace(self, blocks=result_df)


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Order
) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number per group, or global if ungrouped."""
    if not group_cols:
        return with_position(
            df.withColumn("whole", lit(0)), ["whole"], order_cols
        ).drop("whole")
    counted_groups = OrderedGroups.of(df, group_cols, order_cols).with_running(
        earlier=sum_before(lit(1))
    )
    return counted_groups.rows.select(
        *df.columns, (col("earlier") + 1).alias("position")
    )
