"""Contiguous, size-balanced sharding using global prefix sums. No Python runs on executors."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    count,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from cinefold.folders import Materializer
from cinefold.llm.documents import identity_columns, unique_column_name
from cinefold.llm.prefix_sums import with_prefix_sums
from cinefold.llm.tasks import get_shuffle_partitions, workspace

# Bytes per record in addition to its text: an 8-byte id and an 8-byte length.
RECORD_OVERHEAD = 16


def assign_shards(
    docs: DataFrame, shards: int, overhead: int = RECORD_OVERHEAD
) -> DataFrame:
    """Add ``size`` in bytes, a zero-based ``shard`` and a ``slot``, consecutive from 0 per shard.

    Documents are ordered by ``doc_id`` and their combined byte range is split into ``shards`` equal
    parts. Each document is assigned to the part containing its midpoint, so a shard deviates from
    the mean size by at most the size of the largest document. Boundaries are computed from ids and
    sizes; texts are shuffled once, into equal segments of each shard, with one segment per task.

    A null or empty text has size ``overhead``. Null ids sort first. Rows with the same id are
    ordered by text hash; identical rows get adjacent slots in the same shard. Some shards may be
    empty if there are fewer documents than shards or a document is larger than a shard. Empty input
    gives empty output. Existing ``size``, ``shard`` and ``slot`` columns are replaced, and other
    columns pass through.
    """
    if shards < 1 or overhead < 1:
        raise ValueError("shards and overhead must be at least 1")
    key = struct(*identity_columns())
    size = zeroifnull(octet_length("text")).cast("bigint") + overhead
    segments_per_shard = math.ceil(get_shuffle_partitions(docs) / shards)
    with workspace(docs.sparkSession) as scratch:
        sizes = docs.groupBy(key.alias("key")).agg(
            F.sum(size).alias("bytes"), count("*").alias("rows")
        )
        segments = _compute_segments(
            scratch.keep(sizes), shards, segments_per_shard, scratch.keep
        )
        assigned_segment = _find_segment(key, segments)

    segment_column = unique_column_name(docs, "segment")
    partition_column = unique_column_name(docs, "task")
    segment = col(segment_column)
    row_index = (
        row_number().over(
            Window.partitionBy(partition_column).orderBy(*identity_columns())
        )
        - 1
    )
    return (
        docs.withColumn(segment_column, assigned_segment)
        .withColumn(partition_column, segment["number"])
        .repartitionById(shards * segments_per_shard, partition_column)
        .withColumns(
            {
                "size": size,
                "shard": segment["shard"],
                "slot": segment["slot"] + row_index,
            }
        )
        .drop(segment_column, partition_column)
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write ``docs`` as Parquet to the new directory ``path``, partitioned by ``shard``."""
    sharded = assign_shards(docs, shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def _compute_segments(
    sizes: DataFrame, shards: int, segments_per_shard: int, materializer: Materializer
) -> DataFrame:
    """Return the start of each equal-sized segment as ``(first_key, number, shard, slot)``."""
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 1
    prefix_sums = with_prefix_sums(
        sizes, ["key"], materializer, bytes_before=col("bytes"), rows_before=col("rows")
    )
    doubled_midpoint = (2 * col("bytes_before") + col("bytes")).cast("decimal(38, 0)")
    segment_id = call_function(
        "div", doubled_midpoint * (shards * segments_per_shard), lit(2 * total_bytes)
    )
    first_slot = col("first_row") - F.min("first_row").over(Window.partitionBy("shard"))
    return (
        prefix_sums.groupBy(segment_id.cast("int").alias("number"))
        .agg(F.min("key").alias("first_key"), F.min("rows_before").alias("first_row"))
        .withColumn("shard", floor(col("number") / segments_per_shard).cast("int"))
        .select("first_key", "number", "shard", first_slot.alias("slot"))
    )


def _find_segment(key: Column, segments: DataFrame) -> Column:
    """Find the segment containing ``key`` using binary search.

    There are fewer segments than partitions plus shards, so they are inlined as a literal.
    """
    json_expr = to_json(sort_array(collect_list(struct(*segments.columns))))
    num_segments, segments_json = segments.agg(count("*"), json_expr).first()
    segment_array = from_json(lit(segments_json), ArrayType(segments.schema))
    steps = lit([1 << bit for bit in range(num_segments.bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(segment_array, index + step)["first_key"] <= key, index + step
        ).otherwise(index)

    def get_segment(index: Column) -> Column:
        return get(segment_array, index).dropFields("first_key")

    return aggregate(steps, lit(0), advance, get_segment)
