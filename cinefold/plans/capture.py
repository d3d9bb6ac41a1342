"""Jobs that process change data capture (CDC) inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cinefold.folders import ScratchSpace, new_temp_path
from cinefold.functions.rows import is_delete, source_table_column
from cinefold.functions.times import micros_between
from cinefold.model import CHANGE_ORDER, ENTITIES, FILM, LINKS
from cinefold.operators.combine import semi_join, anti_join, union_by_name
from cinefold.operators.keyed import latest_per_key
from cinefold.operators.ordered import OrderedGroups, max_before, min_after, sum_before
from cinefold.sources.catalogue import (
    to_common_columns,
    read_catalogue,
    read_changes,
    read_final_catalogue,
)
from cinefold.tables import publish

_INDEXED_FIELDS = ["title", "description", "rating"]


def merge_entity_changes(
    spark: SparkSession, source: str, work: str | None = None
) -> DataFrame:
    """Merge CDC events into copies of the film, person and genre tables in ``work``.

    Returns the union of the three merged tables.
    """
    work = work or new_temp_path(spark)
    final_catalogue = read_final_catalogue(spark, source)
    return union_by_name(
        to_common_columns(
            publish(final_catalogue[entity], f"{work}/{entity.name}"), entity
        )
        for entity in ENTITIES
    )


def merge_link_changes(
    spark: SparkSession, source: str, work: str | None = None
) -> DataFrame:
    """Merge CDC events into copies of the credit and tag tables in ``work``.

    Returns the union of the two merged tables, each deduplicated.
    """
    work = work or new_temp_path(spark)
    final_catalogue = read_final_catalogue(spark, source)
    return union_by_name(
        to_common_columns(
            publish(final_catalogue[link].distinct(), f"{work}/{link.name}"), link
        )
        for link in LINKS
    )


def film_history(
    spark: SparkSession, source: str, work: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each film's indexed fields in ``<work>/film_history``.

    A version is valid until a write changes one of those fields or deletes the film. Versions
    from the snapshot have a null ``valid_from``, and current versions have a null ``valid_to``.
    """
    work = work or new_temp_path(spark)
    snapshot = read_catalogue(spark, source)[FILM]
    changes = read_changes(spark, source)[FILM]
    fields = struct(*_INDEXED_FIELDS)
    states = union_by_name(
        [
            latest_per_key(changes, ["id", "committed_at"], ["change_id"]).select(
                "id",
                col("committed_at").alias("valid_from"),
                when(~is_delete(), fields).alias("state"),
            ),
            semi_join(snapshot, changes, ["id"]).select("id", fields.alias("state")),
        ]
    )
    is_present = col("state").isNotNull()
    unchanged_history = anti_join(snapshot, changes, ["id"]).select(
        "id", lit(1).alias("version"), *_INDEXED_FIELDS
    )
    with ScratchSpace(spark) as scratch:
        transitions = (
            OrderedGroups.of(states, ["id"], ["valid_from"], scratch.keep)
            .with_running(previous=max_before(struct("valid_from", "state")))
            .where(~col("state").eqNullSafe(col("previous.state")))
            .with_running(
                versions=sum_before(is_present.cast("int")),
                valid_to=min_after(col("valid_from")),
            )
        )
        version = (col("versions") + 1).cast("int").alias("version")
        changed_history = transitions.rows.where(is_present).select(
            "id", version, "state.*", "valid_from", "valid_to"
        )
        return publish(
            union_by_name([changed_history, unchanged_history]), f"{work}/film_history"
        )


def missed_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the changes that timestamp-based polling misses at any polling interval.

    These are deletes, writes with a null ``updated_at``, and late writes. A late write's timestamp
    is no later than that of an already visible row, so it trails the cursor by ``behind_micros``.
    """
    snapshot = read_catalogue(spark, source)
    changes = read_changes(spark, source)
    columns = [*CHANGE_ORDER, "op", "id", "updated_at"]
    writes = union_by_name(
        changes[entity].select(source_table_column(entity), *columns)
        for entity in ENTITIES
    )
    visible_rows = union_by_name(
        [
            writes.where(~is_delete()),
            *[
                snapshot[entity].select(source_table_column(entity), "updated_at")
                for entity in ENTITIES
            ],
        ]
    )
    watermarks = visible_rows.groupBy("source_table", "committed_at").agg(
        F.max("updated_at").alias("mark")
    )
    # The snapshot watermark has no commit time and sorts first; a commit's sorts after its writes.
    order_by = ["committed_at", col("change_id").isNull(), "change_id"]
    timeline = OrderedGroups.of(
        union_by_name([writes.distinct(), watermarks]), ["source_table"], order_by
    )
    updated_at = col("updated_at")
    cursor = col("cursor")
    reason = (
        when(is_delete(), "delete")
        .when(updated_at.isNull(), "no_stamp")
        .when(updated_at <= cursor, "late")
    )
    return (
        timeline.with_running(cursor=max_before(col("mark")))
        .rows.where(col("change_id").isNotNull() & reason.isNotNull())
        .select(
            "source_table",
            "change_id",
            "id",
            reason.alias("reason"),
            when(reason == "late", micros_between(updated_at, cursor)).alias(
                "behind_micros"
            ),
        )
    )
