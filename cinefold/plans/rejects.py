"""Find invalid documents and their root causes from the source rows, without building any lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from cinefold.folders import new_temp_path
from cinefold.functions.arrays import names_where
from cinefold.functions.rows import document_key
from cinefold.model import (
    ACTOR,
    CREDIT,
    ENTITIES,
    FILM,
    LINKS,
    PERSON,
    TAG,
    WRITER,
    Entity,
    Link,
)
from cinefold.operators.combine import union_by_name
from cinefold.operators.skew import NO_HOT_KEYS, lookup_join
from cinefold.plans.documents import credits_with_names, links_with_names
from cinefold.sources.catalogue import Catalogue, read_catalogue
from cinefold.tables import publish


def rejected_documents(
    spark: SparkSession, source: str, work: str | None = None
) -> DataFrame:
    """Quarantine every invalid document, with its failing fields, in ``<work>/rejects``."""
    rejects = find_all_rejects(read_catalogue(spark, source))
    return publish(rejects, f"{work or new_temp_path(spark)}/rejects")


def reject_causes(spark: SparkSession, source: str) -> DataFrame:
    """Trace rejected movies to their root-cause rows, to find the fix that unblocks the most films.

    ``films_released`` counts the blocked films that have no other cause.
    """
    catalogue = read_catalogue(spark, source)
    causes = (
        find_reject_causes(catalogue, FILM).select("id", "cause", "cause_id").distinct()
    )
    cause_counts = causes.groupBy("id").agg(count("*").alias("causes"))
    return (
        lookup_join(causes, cause_counts, "id", hot=catalogue.hot_films(*LINKS))
        .groupBy("cause", "cause_id")
        .agg(
            count("*").alias("films_blocked"),
            count_if(col("causes") == 1).alias("films_released"),
        )
    )


def find_all_rejects(catalogue: Catalogue) -> DataFrame:
    """Return ``(_index, _id, errors)`` for every invalid document, as validation would report it."""
    return union_by_name(_find_rejects(catalogue, entity) for entity in ENTITIES)


def valid_rows(catalogue: Catalogue, entity: Entity) -> DataFrame:
    """Return the rows of ``entity`` whose document is valid."""
    invalid_ids = _find_candidate_causes(catalogue, entity).select("id").distinct()
    return catalogue[entity].join(invalid_ids, "id", "left_anti")


def find_reject_causes(catalogue: Catalogue, entity: Entity) -> DataFrame:
    """Return the failing ``field``, the ``cause`` and the row to repair for each rejected ``id``."""
    candidates = _find_candidate_causes(catalogue, entity).distinct()
    hot_keys = catalogue.hot_films(*LINKS) if entity is FILM else NO_HOT_KEYS
    return lookup_join(candidates, catalogue[entity], "id", "left_semi", hot_keys)


def _find_rejects(catalogue: Catalogue, entity: Entity) -> DataFrame:
    failed_fields = (
        find_reject_causes(catalogue, entity)
        .groupBy("id")
        .agg(collect_set("field").alias("fields"))
    )
    errors = names_where(
        {name: array_contains("fields", name) for name in entity.document.names}
    )
    return failed_fields.select(*document_key(entity), errors.alias("errors"))


def _find_candidate_causes(catalogue: Catalogue, entity: Entity) -> DataFrame:
    """Find causes like ``find_reject_causes``, but keep duplicates and ids found only in links."""
    unlabelled = catalogue[entity].where(isnull(entity.label))
    causes = [_tag_root_cause_row(unlabelled, entity.label, f"no_{entity.label}")]
    if entity is PERSON:
        null_role_credits = (
            catalogue[CREDIT].where(isnull("role")).withColumnRenamed("person_id", "id")
        )
        causes += [
            _tag_root_cause_row(
                _find_unlinked_rows(catalogue, PERSON, CREDIT, "person_id"),
                "roles",
                "no_credit",
            ),
            _tag_root_cause_row(null_role_credits, "roles", "no_role"),
        ]
    if entity is FILM:
        names_field = when(col("role") == ACTOR, "actors_names").otherwise(
            "writers_names"
        )
        causes += [
            _tag_root_cause_row(
                _find_unlinked_rows(catalogue, FILM, TAG, "film_work_id"),
                "genre",
                "no_genre",
            ),
            _find_missing_names(links_with_names(catalogue, TAG), TAG, lit("genre")),
            _find_missing_names(
                credits_with_names(catalogue, ACTOR, WRITER), CREDIT, names_field
            ),
        ]
    return union_by_name(causes)


def _tag_root_cause_row(df: DataFrame, field: str, cause: str) -> DataFrame:
    cause_columns = {"field": lit(field), "cause": lit(cause), "cause_id": col("id")}
    return df.select("id").withColumns(cause_columns)


def _find_unlinked_rows(
    catalogue: Catalogue, entity: Entity, link: Link, foreign_key: str
) -> DataFrame:
    linked_ids = catalogue[link].select(col(foreign_key).alias("id")).distinct()
    return catalogue[entity].join(linked_ids, "id", "left_anti")


def _find_missing_names(named_links: DataFrame, link: Link, field: Column) -> DataFrame:
    target = link.target.name
    return named_links.where(isnull("name")).select(
        col("film_work_id").alias("id"),
        field.alias("field"),
        when(col("found"), f"nameless_{target}")
        .otherwise(f"missing_{target}")
        .alias("cause"),
        coalesce(link.target_column, lit("")).alias("cause_id"),
    )
