"""Change detection: find the rows changed since a cursor and the documents they make stale."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count_distinct, lit, year

from cinefold.folders import Materializer
from cinefold.functions.rows import document_key, is_from_table, source_table_column
from cinefold.functions.times import timestamp_literal
from cinefold.model import (
    DOCUMENT_KEY,
    ENTITIES,
    FILM,
    GENRE,
    PERSON,
    Entity,
    relations,
)
from cinefold.operators.combine import union_by_name
from cinefold.operators.ordered import with_position
from cinefold.operators.sizing import is_small
from cinefold.operators.skew import lookup_join
from cinefold.sources.catalogue import Catalogue, read_catalogue
from cinefold.sources.handover import read_sync_state

# The distinct changed rows, or just their ids, for a subset of the polled tables.
ChangedRows = Mapping[Entity, DataFrame]


def changed_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the films, persons and genres changed since the handover cursors, oldest first."""
    _, changed = read_pending(spark, source)
    rows = union_by_name(
        changed[entity].select(source_table_column(entity), "id", "updated_at")
        for entity in ENTITIES
    )
    return with_position(rows, ["source_table"], _oldest_first())


def films_via_persons(spark: SparkSession, source: str) -> DataFrame:
    """Return the films that credit a changed person in any role, oldest film first."""
    return _find_films_affected_by(spark, source, PERSON)


def films_via_genres(spark: SparkSession, source: str) -> DataFrame:
    """Return the films tagged with a changed genre, oldest film first."""
    return _find_films_affected_by(spark, source, GENRE)


def affected_films(spark: SparkSession, source: str) -> DataFrame:
    """Dry-run a sync cycle: return the films it would rebuild, flagged by source of change."""
    catalogue, changed = read_pending(spark, source)
    entity_by_flag = {"direct": FILM, "via_person": PERSON, "via_genre": GENRE}
    flags = [
        bool_or(is_from_table(entity)).alias(flag)
        for flag, entity in entity_by_flag.items()
    ]
    flagged = trace_change_impact(catalogue, FILM, changed).groupBy("id").agg(*flags)
    return flagged.join(catalogue[FILM], "id", "left_semi")


@dataclass(frozen=True)
class TimestampRange:
    """A timestamp range from ``after`` (exclusive) to ``until`` (inclusive).

    With neither bound set it matches every row, including those with a null timestamp.
    """

    after: datetime | None = None
    until: datetime | None = None

    @property
    def is_everything(self) -> bool:
        return self.after is None and self.until is None

    def holds(self) -> Column:
        """Return the filter on ``updated_at``. Bounds are literals to allow predicate pushdown."""
        condition = lit(True)
        if self.after is not None:
            condition &= col("updated_at") > timestamp_literal(self.after)
        if self.until is not None:
            condition &= col("updated_at") <= timestamp_literal(self.until)
        return condition


# For each index with pending work, the timestamp range to read from each changed table.
PendingRanges = Mapping[Entity, Mapping[Entity, TimestampRange]]


def read_pending(spark: SparkSession, source: str) -> tuple[Catalogue, ChangedRows]:
    """Read the snapshot in ``source`` and its rows that are newer than the handover cursors."""
    catalogue = read_catalogue(spark, source)
    cursors = read_sync_state(spark, source)
    return catalogue, {
        entity: catalogue[entity].where(
            TimestampRange(cursors.get(entity.name)).holds()
        )
        for entity in ENTITIES
    }


def get_max_timestamps(catalogue: Catalogue) -> DataFrame:
    """Return ``(source_table, stamp)``: each polled table's max timestamp, or null if it has none."""
    max_timestamp = F.max("updated_at").alias("stamp")
    return union_by_name(
        catalogue[entity].agg(source_table_column(entity), max_timestamp)
        for entity in ENTITIES
    )


def trace_change_impact(
    catalogue: Catalogue, entity: Entity, changed: ChangedRows
) -> DataFrame:
    """Map changed rows to the ``entity`` documents they affect, directly or through a link.

    Rows are ``(id, source_table, source_id)``. They may contain duplicates, and a dangling link may
    produce an ``id`` with no matching row.
    """

    def select_impact(
        df: DataFrame, id_column: str, source: Entity, source_column: str
    ) -> DataFrame:
        source_id = col(source_column).alias("source_id")
        return df.select(
            col(id_column).alias("id"), source_table_column(source), source_id
        )

    impacts = (
        [select_impact(changed[entity], "id", entity, "id")]
        if entity in changed
        else []
    )
    for link, own_column, related, related_column in relations(entity):
        if related in changed:
            links = catalogue.rows_with(link, related_column, changed[related])
            impacts.append(select_impact(links, own_column, related, related_column))
    return union_by_name(impacts).where(col("id").isNotNull())


def affected_ids(
    catalogue: Catalogue, entity: Entity, changed: ChangedRows
) -> DataFrame:
    """Return the distinct ``id`` values from ``trace_change_impact``."""
    return trace_change_impact(catalogue, entity, changed).select("id").distinct()


def find_stale_keys(
    catalogue: Catalogue, pending: PendingRanges, materializer: Materializer
) -> DataFrame:
    """Return the distinct ``(_index, _id)`` keys affected by pending changes, across all indexes.

    The keys are materialized, so every table is filtered to the same ids even if the source changes.
    """

    @cache
    def get_changed_ids(source: Entity, time_range: TimestampRange) -> DataFrame:
        ids = catalogue[source].where(time_range.holds()).select("id")
        return ids if is_small(ids) else materializer(ids)

    def get_affected_keys(target: Entity) -> DataFrame:
        changed = {
            source: get_changed_ids(source, time_range)
            for source, time_range in pending[target].items()
        }
        return trace_change_impact(catalogue, target, changed).select(
            document_key(target)
        )

    return materializer(union_by_name(map(get_affected_keys, pending)).distinct())


def find_stale_keys_with_years(
    catalogue: Catalogue, timestamps: Catalogue, pending: PendingRanges
) -> DataFrame:
    """Return each ``(_index, _id)`` affected by pending ``timestamps`` rows, with their ``years``."""

    def get_change_years(target: Entity, source: Entity, id_column: str) -> DataFrame:
        rows = timestamps[source].where(pending[target][source].holds())
        return rows.select(col("id").alias(id_column), year("updated_at").alias("year"))

    impacts = []
    for target, sources in pending.items():
        if target in sources:
            impacts.append(
                get_change_years(target, target, "id").select(
                    *document_key(target), "year"
                )
            )
        for link, own_column, related, related_column in relations(target):
            if related in sources:
                changes = get_change_years(target, related, related_column)
                hot_keys = catalogue.skew_in(link, related_column, changes)
                links = lookup_join(
                    catalogue[link],
                    changes,
                    related_column,
                    hot=hot_keys,
                    salt_by=[own_column],
                )
                impacts.append(links.select(*document_key(target, own_column), "year"))
    return (
        union_by_name(impacts)
        .dropna()
        .groupBy(DOCUMENT_KEY)
        .agg(collect_set("year").alias("years"))
    )


def _find_films_affected_by(
    spark: SparkSession, source: str, entity: Entity
) -> DataFrame:
    catalogue, changed = read_pending(spark, source)
    counts = (
        trace_change_impact(catalogue, FILM, {entity: changed[entity]})
        .groupBy("id")
        .agg(count_distinct("source_id").alias(f"changed_{entity.index}"))
    )
    films = catalogue[FILM].select("id", "updated_at").join(counts, "id")
    return with_position(films, [], _oldest_first())


def _oldest_first() -> list[Column | str]:
    return [col("updated_at").isNull(), "updated_at", "id"]
