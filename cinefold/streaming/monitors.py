"""Streaming metrics over the change feeds.

Each job needs its own ``work`` directory. Rerunning with the same directory processes only new
files. Results do not depend on arrival order, duplicates or batch boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from cinefold.folders import Materializer, ScratchSpace, new_temp_path
from cinefold.functions.rows import is_delete, is_from_table, is_insert
from cinefold.functions.times import hour_start, slot
from cinefold.model import CHANGE_ORDER, FILM, GENRE, TABLES, TAG
from cinefold.operators.combine import semi_join, union_by_name
from cinefold.operators.keyed import latest_per_key
from cinefold.operators.ordered import OrderedGroups, min_after, sum_before
from cinefold.operators.skew import find_hot_keys
from cinefold.sources.catalogue import read_catalogue
from cinefold.streaming.feeds import TriggerSettings, consume, read_change_feeds
from cinefold.tables import KeyedTable, get_schema_ddl

BURST_GAP = timedelta(minutes=5)
TAGGING_WINDOW = timedelta(hours=1)

_BURSTS_SCHEMA = (
    "id string, slot bigint, first_at timestamp_ntz, last_at timestamp_ntz, changes bigint, "
    "last_change_id bigint, last_op string"
)
_NEW_FILMS_SCHEMA = (
    "change_id bigint, id string, committed_at timestamp_ntz, genres bigint, "
    "first_tag_at timestamp_ntz"
)
_GENRE_COUNTS_SCHEMA = "genre_id string, films bigint, added bigint, removed bigint"
_CHANGED_TAGS_SCHEMA = f"{TAG.changes_schema}, was_present boolean"

# Tie-break order for a film's events that share a timestamp.
_SPAN_EDGE, _FILM_INSERT, _TAG_INSERT = range(3)


def stream_change_rates(
    spark: SparkSession,
    source: str,
    work: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Count the inserts, updates and deletes committed to each table in each clock hour."""
    work = work or new_temp_path(spark)
    rates = (
        read_change_feeds(spark, source, TABLES, pace)
        .select("source_table", *CHANGE_ORDER, "op")
        .dropDuplicates(["source_table", "change_id"])
        .groupBy("source_table", hour_start(col("committed_at")).alias("hour_start"))
        .agg(
            count("*").alias("changes"),
            count_if(is_insert()).alias("inserts"),
            count_if(~is_insert() & ~is_delete()).alias("updates"),
            count_if(is_delete()).alias("deletes"),
        )
    )
    table = KeyedTable(
        spark, f"{work}/rates", get_schema_ddl(rates), ["source_table", "hour_start"]
    )
    consume(rates, table.upsert, f"{work}/checkpoint", pace, output_mode="update")
    return table.read()


def stream_edit_bursts(
    spark: SparkSession,
    source: str,
    work: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Sessionize each film's changes into bursts, using a five-minute inactivity gap.

    The stream pre-aggregates each film's changes into five-minute slots; all changes in a slot
    belong to the same burst. Each micro-batch then merges the slots of the affected films into
    bursts, so a film costs one row per slot regardless of how often it changes.
    """
    work = work or new_temp_path(spark)
    last_change = F.max(struct(*CHANGE_ORDER, "op"))
    slot_totals = (
        read_change_feeds(spark, source, [FILM], pace)
        .select("id", *CHANGE_ORDER, "op")
        .dropDuplicates(["change_id"])
        .groupBy("id", slot(col("committed_at"), BURST_GAP).alias("slot"))
        .agg(
            F.min("committed_at").alias("first_at"),
            last_change["committed_at"].alias("last_at"),
            count("*").alias("changes"),
            last_change["change_id"].alias("last_change_id"),
            last_change["op"].alias("last_op"),
        )
    )
    slots_table = KeyedTable(
        spark, f"{work}/slots", _BURSTS_SCHEMA, ["id", "slot"], bucket_by="id"
    )
    bursts_table = KeyedTable(spark, f"{work}/bursts", _BURSTS_SCHEMA, ["id", "slot"])

    def apply_batch(batch: DataFrame) -> None:
        upserted = slots_table.upsert(batch)
        affected_slots = semi_join(
            slots_table.read_buckets_of(upserted), upserted, ["id"]
        )
        bursts_table.upsert(
            _sessionize_slots(affected_slots), deletes=~col("opens_burst")
        )

    consume(slot_totals, apply_batch, f"{work}/checkpoint", pace, output_mode="update")
    return bursts_table.read().drop("slot")


def stream_new_film_links(
    spark: SparkSession,
    source: str,
    work: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """For each film insert, count the genres tagged within an hour and find the first tag time.

    Until that first tag, polling rejects the film because it has no genre.
    """
    work = work or new_temp_path(spark)
    inserts = (
        read_change_feeds(spark, source, [FILM, TAG], pace)
        .withColumn("id", coalesce("id", "film_work_id"))
        .where(
            is_insert()
            & isnotnull("id")
            & (is_from_table(FILM) | isnotnull("genre_id"))
        )
        .select("source_table", *CHANGE_ORDER, "id", "genre_id")
    )
    upsert_key = ["source_table", "change_id", "id"]
    inserts_table = KeyedTable(
        spark, f"{work}/inserts", get_schema_ddl(inserts), upsert_key, bucket_by="id"
    )
    new_films_table = KeyedTable(
        spark, f"{work}/new_films", _NEW_FILMS_SCHEMA, ["change_id"]
    )

    def apply_batch(batch: DataFrame) -> None:
        upserted = inserts_table.upsert(batch.distinct())
        stored_inserts = inserts_table.read_buckets_of(upserted)
        affected = semi_join(
            stored_inserts, upserted, ["id"], find_hot_keys(stored_inserts, "id")
        )
        films = affected.where(is_from_table(FILM))
        tags = affected.where(is_from_table(TAG))
        with ScratchSpace(spark) as scratch:
            new_films_table.upsert(_add_tag_stats(films, tags, scratch.keep))

    consume(inserts, apply_batch, f"{work}/checkpoint", pace)
    return new_films_table.read()


def stream_genre_membership(
    spark: SparkSession,
    source: str,
    work: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain per-genre counts of current films and of films added or removed since the snapshot.

    The snapshot is counted once. Counts are then recomputed from the latest change to each tag
    rather than incremented or decremented, so replaying a batch is idempotent.
    """
    work = work or new_temp_path(spark)
    snapshot = read_catalogue(spark, source)
    counts_table = KeyedTable(
        spark, f"{work}/genre_counts", _GENRE_COUNTS_SCHEMA, ["genre_id"]
    )
    changes_table = KeyedTable(
        spark,
        f"{work}/moved_tags",
        _CHANGED_TAGS_SCHEMA,
        TAG.key,
        CHANGE_ORDER,
        bucket_by="genre_id",
    )
    if counts_table.is_new():
        members = snapshot.join(
            TAG, snapshot.ids(FILM, "film_work_id"), "film_work_id"
        ).distinct()
        film_counts = members.groupBy("genre_id").agg(count("*").alias("films"))
        genres = (
            snapshot.ids(GENRE, "genre_id")
            .join(film_counts, "genre_id", "left")
            .fillna(0)
        )
        counts_table.replace(genres.withColumns({"added": lit(0), "removed": lit(0)}))

    def apply_batch(batch: DataFrame) -> None:
        with ScratchSpace(spark) as scratch:
            film_ids = scratch.keep(
                batch.select(col("film_work_id").alias("id")).distinct()
            )
            snapshot_films = snapshot.rows_with(FILM, "id", film_ids).select(
                col("id").alias("film_work_id")
            )
            snapshot_tags = snapshot.rows_with(TAG, "film_work_id", film_ids).distinct()
            upserted = changes_table.upsert(
                latest_per_key(batch, TAG.key, CHANGE_ORDER)
                .join(snapshot_films, "film_work_id")
                .join(
                    snapshot_tags.withColumn("was_present", lit(True)),
                    list(TAG.key),
                    "left",
                )
                .fillna({"was_present": False})
            )
        counts_table.upsert(
            _update_genre_counts(
                counts_table.read(), changes_table.read_buckets_of(upserted)
            )
        )

    tags = read_change_feeds(spark, source, [TAG], pace).dropna(subset=TAG.key)
    consume(tags, apply_batch, f"{work}/checkpoint", pace)
    return counts_table.read()


def _update_genre_counts(counts: DataFrame, changed_tags: DataFrame) -> DataFrame:
    """Recompute the counts for the genres in ``changed_tags``."""
    was_present = col("was_present")
    net_change = col("added") - col("removed")
    deltas = changed_tags.groupBy("genre_id").agg(
        count_if(~was_present & ~is_delete()).alias("added"),
        count_if(was_present & is_delete()).alias("removed"),
    )
    snapshot_counts = counts.select(
        "genre_id", (col("films") - net_change).alias("films")
    )
    return snapshot_counts.join(deltas, "genre_id").withColumn(
        "films", col("films") + net_change
    )


def _sessionize_slots(slots: DataFrame) -> DataFrame:
    """Assign burst-level totals to each slot and flag each burst's first slot as ``opens_burst``.

    A film has at most 288 slots a day, so its window partition is bounded by elapsed time rather
    than by the number of changes.
    """
    film_window = Window.partitionBy("id").orderBy("slot")
    within_gap = col("first_at") <= lag("last_at").over(film_window) + lit(BURST_GAP)
    sessionized = slots.withColumn(
        "opens_burst", ~within_gap.eqNullSafe(True)
    ).withColumn("burst", F.sum(col("opens_burst").cast("int")).over(film_window))
    burst_window = Window.partitionBy("id", "burst")
    last_slot_columns = ("last_at", "last_change_id", "last_op")
    return sessionized.withColumns(
        {
            "changes": F.sum("changes").over(burst_window),
            **{
                name: max_by(name, "slot").over(burst_window)
                for name in last_slot_columns
            },
        }
    )


def _add_tag_stats(
    films: DataFrame, tags: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add ``genres`` and ``first_tag_at`` to ``films`` without a range join against ``tags``.

    A tag matches the film inserts in the hour leading up to it. Each genre's matching time ranges
    are split into non-overlapping intervals, so an insert's genre count is the number of intervals
    open at its timestamp, computed as a running sum over the film's timeline.
    """
    committed_at = col("committed_at")
    lookback = lit(TAGGING_WINDOW)
    microsecond = lit(timedelta(microseconds=1))
    intervals = tags.groupBy("id", "genre_id", slot(committed_at, TAGGING_WINDOW)).agg(
        (F.min(committed_at) - lookback).alias("opens"),
        (F.max(committed_at) + microsecond).alias("closes"),
    )
    previous_end = lag("closes").over(
        Window.partitionBy("id", "genre_id").orderBy("closes")
    )
    edges = array(
        struct(
            greatest("opens", previous_end).alias("committed_at"), lit(1).alias("step")
        ),
        struct(col("closes").alias("committed_at"), lit(-1).alias("step")),
    )
    edge_events = intervals.withColumn("edges", edges).select(
        "id", "genre_id", inline("edges")
    )
    events = {_SPAN_EDGE: edge_events, _FILM_INSERT: films, _TAG_INSERT: tags}
    timeline = union_by_name(
        df.withColumn("event", lit(event)) for event, df in events.items()
    )
    order_by = ["committed_at", "event", "change_id", "genre_id", "step"]
    tag_time = when(col("event") == _TAG_INSERT, committed_at)
    return (
        OrderedGroups.of(timeline, ["id"], order_by, materialize)
        .with_running(genres=sum_before(col("step")), next_tag_at=min_after(tag_time))
        .rows.where(col("event") == _FILM_INSERT)
        .withColumn("first_tag_at", when(col("genres") > 0, col("next_tag_at")))
    )
