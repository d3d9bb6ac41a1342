"""Capacity planning metrics for the sync: reindexing load and document sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    to_json,
    zeroifnull,
)

from cinefold.folders import materialize
from cinefold.functions.json_text import json_object
from cinefold.functions.rows import is_delete, source_table_column
from cinefold.functions.times import micros_between
from cinefold.model import DOCUMENT_KEY, ENTITIES, FILM, LINKS, Entity, relations
from cinefold.operators.combine import union_by_name
from cinefold.operators.keyed import top_per_key
from cinefold.operators.sketches import (
    approx_distinct_counts,
    approx_frequent_values,
    approx_percentiles,
)
from cinefold.operators.skew import lookup_join
from cinefold.plans.capture import missed_changes
from cinefold.plans.documents import (
    build_actions,
    build_actions_without_films,
    film_entry,
    film_list_entries,
)
from cinefold.plans.polling import affected_ids, read_pending
from cinefold.sources.catalogue import Catalogue, read_catalogue, read_changes
from cinefold.sources.handover import read_stored_keys

# Midway between a hot key (1% of links) and a non-hot key (0.5%), so that sketch error cannot
# misclassify either.
_HOT_SHARE = 0.0075

LOOKBACK_MINUTES = [1, 10, 60, 2 * 60, 6 * 60, 24 * 60, 7 * 24 * 60]
_MICROS_PER_MINUTE = 60_000_000


def change_fanout(spark: SparkSession, source: str) -> DataFrame:
    """Count the films rebuilt and link rows read when each person or genre changes."""
    catalogue = read_catalogue(spark, source)
    entity_key = ["source_table", "id"]
    links = union_by_name(
        catalogue[link].select(
            source_table_column(link.target),
            col(link.target_column).alias("id"),
            "film_work_id",
        )
        for link in LINKS
    )
    film_link_counts = (
        links.groupBy("film_work_id")
        .agg(count("*").alias("link_rows"))
        .join(catalogue.ids(FILM, "film_work_id"), "film_work_id", "left_semi")
    )
    totals = (
        lookup_join(
            links.distinct(),
            film_link_counts,
            "film_work_id",
            hot=catalogue.hot_films(*LINKS),
        )
        .groupBy(entity_key)
        .agg(count("*").alias("films"), F.sum("link_rows").alias("link_rows"))
    )
    entities = union_by_name(
        catalogue[link.target].select(source_table_column(link.target), "id")
        for link in LINKS
    )
    return entities.join(totals, entity_key, "left").fillna(0)


def sync_run_report(spark: SparkSession, source: str) -> DataFrame:
    """Report per index what the next cycle would select, write, replace and reject, and its size."""
    catalogue, changed_ids = read_pending(spark, source)
    selected_ids = {
        **changed_ids,
        FILM: materialize(affected_ids(catalogue, FILM, changed_ids)),
    }
    sizes = union_by_name(
        compute_document_sizes(
            catalogue.restricted_to(entity, selected_ids[entity]), entity
        )
        for entity in ENTITIES
    )
    stored_keys = read_stored_keys(spark, source).withColumn("is_stored", lit(True))
    is_valid = col("size_bytes").isNotNull()
    is_stored = col("is_stored").isNotNull()
    outcomes = (
        sizes.join(stored_keys, DOCUMENT_KEY, "left")
        .groupBy("_index")
        .agg(
            count("*").alias("selected"),
            count_if(is_valid).alias("written"),
            count_if(~is_valid).alias("rejected"),
            count_if(is_valid & ~is_stored).alias("inserted"),
            count_if(is_valid & is_stored).alias("replaced"),
            F.sum("size_bytes").alias("json_bytes"),
        )
    )
    source_counts = union_by_name(
        catalogue[entity]
        .agg(count("*").alias("source_rows"))
        .withColumn("_index", lit(entity.index))
        for entity in ENTITIES
    )
    return source_counts.join(outcomes, "_index", "left").fillna(0)


def approx_document_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum document size in bytes per index."""
    catalogue = read_catalogue(spark, source)
    sizes = union_by_name(
        compute_document_sizes(catalogue, entity) for entity in ENTITIES
    )
    return approx_percentiles(sizes, "_index", "size_bytes", [50, 90, 99]).select(
        "_index",
        "percentile",
        col("row_count").alias("documents"),
        col("greatest").alias("max_bytes"),
        "size_bytes",
    )


def largest_documents(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Return the ``k`` largest documents per index, to show when film lists need pagination."""
    catalogue = read_catalogue(spark, source)
    sizes = union_by_name(
        compute_document_sizes(catalogue, entity) for entity in ENTITIES
    )
    largest = top_per_key(sizes, ["_index"], [desc("size_bytes"), asc("_id")], k)
    return largest.dropna().select("_index", "position", "_id", "size_bytes")


def approx_commit_lag(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of the lag from ``updated_at`` to commit, to size the lookback window."""
    changes = read_changes(spark, source)
    lag = micros_between(col("updated_at"), col("committed_at")).alias("lag_micros")
    lags = union_by_name(
        changes[entity]
        .where(~is_delete())
        .select(source_table_column(entity), "change_id", lag)
        for entity in ENTITIES
    )
    summary = approx_percentiles(
        lags.distinct(), "source_table", "lag_micros", [50, 90, 95, 99]
    )
    change_count = col("row_count").alias("changes")
    return summary.select("source_table", "percentile", change_count, "lag_micros")


def lookback_coverage(spark: SparkSession, source: str) -> DataFrame:
    """For each table with late writes, count how many each lookback window would capture."""
    late_writes = missed_changes(spark, source).where(col("reason") == "late")
    lookback_micros = col("lookback_minutes").cast("bigint") * _MICROS_PER_MINUTE
    return (
        late_writes.withColumn("lookback_minutes", explode(lit(LOOKBACK_MINUTES)))
        .groupBy("source_table", "lookback_minutes")
        .agg(
            count("*").alias("late_writes"),
            count_if(col("behind_micros") < lookback_micros).alias("caught"),
        )
    )


def approx_daily_reindex_load(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many distinct films need reindexing because of each day's writes."""
    snapshot = read_catalogue(spark, source)
    changes = read_changes(spark, source)
    commit_date = col("committed_at").cast("date").alias("commit_date")
    affected_films = [
        changes[FILM].select(commit_date, col("id").alias("film_work_id"))
    ]
    for link in LINKS:
        changed_ids = (
            changes[link.target]
            .select(commit_date, col("id").alias(link.target_column))
            .distinct()
        )
        affected_films.append(snapshot.join(link, changed_ids, link.target_column))
        affected_films.append(changes[link].select(commit_date, "film_work_id"))
    counts = approx_distinct_counts(
        union_by_name(affected_films), "commit_date", "film_work_id"
    )
    return counts.withColumnRenamed("estimate", "films")


def approx_hot_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find the persons and genres that account for about 1% or more of their link table's rows."""
    catalogue = read_catalogue(spark, source)
    return union_by_name(
        approx_frequent_values(catalogue[link], link.target_column, _HOT_SHARE).select(
            source_table_column(link),
            col("value").alias("linked_id"),
            col("total").alias("table_rows"),
            col("estimate").alias("link_rows"),
        )
        for link in LINKS
    )


def estimate_mean_bytes(catalogue: Catalogue) -> dict[str, float]:
    """Estimate the mean document size for each index that has source rows, without any joins.

    A document is approximated as its source row plus one average-sized entry per link.
    """

    def avg_json_bytes(*fields: str) -> Column:
        return zeroifnull(avg(octet_length(json_object(*fields))))

    row_count = count("*").alias("rows")
    summaries = [
        catalogue[link].agg(source_table_column(link), row_count) for link in LINKS
    ]
    for entity in ENTITIES:
        sizes = avg_json_bytes("*").alias("own"), avg_json_bytes(
            "id", entity.label
        ).alias("entry")
        summaries.append(
            catalogue[entity].agg(source_table_column(entity), row_count, *sizes)
        )
    stats = {row.source_table: row for row in union_by_name(summaries).collect()}

    def estimate_document_bytes(entity: Entity) -> float:
        list_bytes = sum(
            stats[relation.link.name].rows * stats[relation.other.name].entry
            for relation in relations(entity)
        )
        return stats[entity.name].own + list_bytes / stats[entity.name].rows

    return {
        entity.index: estimate_document_bytes(entity)
        for entity in ENTITIES
        if stats[entity.name].rows
    }


def compute_document_sizes(catalogue: Catalogue, entity: Entity) -> DataFrame:
    """Return ``(_index, _id, size_bytes)`` per row of ``entity``; invalid rows have a null size.

    Film lists are unbounded, so they are never built. Instead, the document is measured with an
    empty list, and the bytes of the entries and their separating commas are added.
    """
    base_bytes = octet_length("_source").cast("bigint")
    if entity is FILM:
        return build_actions(catalogue, FILM).select(
            *DOCUMENT_KEY, base_bytes.alias("size_bytes")
        )
    (relation,) = relations(entity)
    list_bytes = (F.sum(octet_length(to_json(film_entry())) + 1) - 1).alias(
        "list_bytes"
    )
    list_sizes = (
        film_list_entries(catalogue, relation.link).groupBy("_id").agg(list_bytes)
    )
    base_documents = build_actions_without_films(catalogue, entity)
    total_bytes = base_bytes + zeroifnull("list_bytes")
    return base_documents.join(list_sizes, "_id", "left").select(
        *DOCUMENT_KEY, total_bytes.alias("size_bytes")
    )
