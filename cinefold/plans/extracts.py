"""Derive a change feed by diffing two full extracts, for databases without change data capture."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from cinefold.folders import new_temp_path
from cinefold.functions.times import timestamp_literal
from cinefold.model import DELETE, INSERT, TABLES, UPDATE, Entity, Link, Table
from cinefold.operators.combine import union_by_name
from cinefold.sources.catalogue import Catalogue, to_common_columns, read_catalogue
from cinefold.tables import publish

_CHANGE_FEED_COLUMNS = [
    "source_table",
    "op",
    "id",
    "linked_id",
    "label",
    "description",
    "rating",
    "updated_at",
]


def diff_extract_folders(
    spark: SparkSession, earlier: str, later: str, work_dir: str | None = None
) -> DataFrame:
    """Run ``publish_changes`` on the extracts in two source folders."""
    extracts = read_catalogue(spark, earlier), read_catalogue(spark, later)
    return publish_changes(*extracts, work_dir or new_temp_path(spark))


def publish_changes(
    earlier: Catalogue,
    later: Catalogue,
    work_dir: str,
    extracted_at: datetime | None = None,
) -> DataFrame:
    """Diff the extracts, write each ``<work_dir>/<table>_changes`` table and return their union.

    The tables use the CDC schema, with ``committed_at`` set to ``extracted_at``, the time of the
    later extract (default: now). Unlike polling, they include deletes and link changes. Values are
    compared with exact, null-safe equality, and duplicate links count once.
    """
    committed_at = timestamp_literal(
        extracted_at or datetime.now(UTC).replace(tzinfo=None)
    ).alias("committed_at")

    def publish_table_changes(table: Table) -> DataFrame:
        diff = _diff_links if isinstance(table, Link) else _diff_entity_rows
        changes = diff(earlier[table], later[table], table).select(
            monotonically_increasing_id().alias("change_id"), committed_at, "*"
        )
        rows = to_common_columns(
            publish(changes, f"{work_dir}/{table.changes_name}"), table
        )
        return rows.withColumnsRenamed({"film_work_id": "id", "role": "label"})

    return union_by_name(map(publish_table_changes, TABLES)).select(
        _CHANGE_FEED_COLUMNS
    )


def _diff_entity_rows(
    earlier: DataFrame, later: DataFrame, entity: Entity
) -> DataFrame:
    """Return ``op`` and the after image of each changed row, or the before image for a delete."""
    before, after = col("before"), col("after")
    joined = earlier.select(*entity.key, struct("*").alias("before")).join(
        later.select(*entity.key, struct("*").alias("after")), list(entity.key), "full"
    )
    op = when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    changed = joined.where(~before.eqNullSafe(after))
    return changed.select(op.alias("op"), inline(array(coalesce(after, before))))


def _diff_links(earlier: DataFrame, later: DataFrame, link: Link) -> DataFrame:
    """Return ``op`` and the key of links in only one extract, deduplicating before the shuffle."""
    combined = union_by_name(
        [earlier.withColumn("new", lit(False)), later.withColumn("new", lit(True))]
    )
    op = when(bool_and("new"), INSERT).when(~bool_or("new"), DELETE).alias("op")
    return (
        combined.groupBy(*link.key).agg(op).dropna(subset="op").select("op", *link.key)
    )
