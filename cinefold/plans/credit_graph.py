"""Graph jobs that use films and persons as nodes and credits as edges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, monotonically_increasing_id

from cinefold.folders import ScratchSpace, materialize
from cinefold.functions.rows import is_from_table, source_table_column
from cinefold.functions.text import match_name
from cinefold.model import CREDIT, FILM, PERSON, Entity
from cinefold.operators.combine import union_by_name
from cinefold.operators.graph import connected_components, hop_counts, page_rank
from cinefold.operators.skew import lookup_join
from cinefold.plans.polling import read_pending
from cinefold.sources.catalogue import Catalogue, read_catalogue

RESTART_PROBABILITY = 0.15
ITERATIONS = 20


def reindex_components(spark: SparkSession, source: str) -> DataFrame:
    """Group films into connected components, which share no people and can be migrated separately.

    Each component is labelled with its minimum film id.
    """
    catalogue = read_catalogue(spark, source)
    nodes = _build_nodes(catalogue)
    with ScratchSpace(spark) as scratch:
        components = connected_components(scratch.keep(_build_edges(catalogue, nodes)))
    films = (
        nodes.where(is_from_table(FILM))
        .join(components, "node", "left")
        .select("id", coalesce("component", "node").alias("component"))
    )
    return _label_components_by_min_id(films).toDF("id", "component", "films")


def change_ripple(spark: SparkSession, source: str) -> DataFrame:
    """Return the hop count from the nearest changed node to each reachable film and person."""
    catalogue, changed = read_pending(spark, source)
    nodes = _build_nodes(catalogue)
    start_nodes = nodes.join(
        _union_films_and_persons(changed), ["source_table", "id"], "left_semi"
    )
    with ScratchSpace(spark) as scratch:
        hops = hop_counts(scratch.keep(_build_edges(catalogue, nodes)), start_nodes)
    return nodes.join(hops, "node").drop("node")


def search_boost_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute the PageRank of each film and person in the credit graph, for search boosting."""
    catalogue = read_catalogue(spark, source)
    nodes = _build_nodes(catalogue)
    with ScratchSpace(spark) as scratch:
        scores = page_rank(
            scratch.keep(_build_edges(catalogue, nodes)),
            ITERATIONS,
            RESTART_PROBABILITY,
        )
    isolated_node_defaults = {"degree": 0, "score": RESTART_PROBABILITY}
    return (
        nodes.join(scores, "node", "left").drop("node").fillna(isolated_node_defaults)
    )


def duplicate_person_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster likely duplicate persons by transitively matching on name and film.

    Persons with the same name on a film are linked to the one with the minimum id rather than
    pairwise, so the edge count never exceeds the credit count.
    """
    catalogue = read_catalogue(spark, source)
    names = catalogue[PERSON].select(
        col("id").alias("person_id"), match_name("full_name").alias("name")
    )
    duplicate_names = names.groupBy("name").count().where(col("count") > 1)
    candidates = lookup_join(names.dropna(), duplicate_names, "name", "left_semi")
    match_keys = ["film_work_id", "name"]
    films = catalogue.ids(FILM, "film_work_id")
    with ScratchSpace(spark) as scratch:
        candidate_credits = scratch.keep(_credits_between(catalogue, films, candidates))
        duplicate_groups = (
            candidate_credits.groupBy(match_keys)
            .agg(F.min("person_id").alias("first_id"), count("*").alias("persons"))
            .where(col("persons") > 1)
        )
        edges = (
            lookup_join(candidate_credits, duplicate_groups, match_keys)
            .where(col("person_id") != col("first_id"))
            .select(col("first_id").alias("a"), col("person_id").alias("b"))
            .distinct()
        )
        members = connected_components(scratch.keep(edges)).withColumnRenamed(
            "node", "id"
        )
    return _label_components_by_min_id(members).toDF("id", "cluster_id", "members")


def _union_films_and_persons(
    tables: Catalogue | Mapping[Entity, DataFrame],
) -> DataFrame:
    return union_by_name(
        tables[entity].select(source_table_column(entity), "id")
        for entity in (FILM, PERSON)
    )


def _build_nodes(catalogue: Catalogue) -> DataFrame:
    """Assign films and persons a numeric ``node`` id, so iterations shuffle 8 bytes, not a UUID."""
    rows = _union_films_and_persons(catalogue)
    return materialize(rows.withColumn("node", monotonically_increasing_id()))


def _build_edges(catalogue: Catalogue, nodes: DataFrame) -> DataFrame:
    """Build one edge per credited film-person pair where both records exist."""

    def get_node_ids(entity: Entity, id_column: str, node_column: str) -> DataFrame:
        entity_nodes = nodes.where(is_from_table(entity))
        return entity_nodes.select(
            col("id").alias(id_column), col("node").alias(node_column)
        )

    films = get_node_ids(FILM, "film_work_id", "a")
    persons = get_node_ids(PERSON, "person_id", "b")
    return _credits_between(catalogue, films, persons).select("a", "b")


def _credits_between(
    catalogue: Catalogue, films: DataFrame, persons: DataFrame
) -> DataFrame:
    """Inner-join the distinct credited film-person pairs to ``films`` and ``persons``."""
    pairs = catalogue[CREDIT].select("film_work_id", "person_id").distinct()
    person_credits = lookup_join(
        pairs, persons, "person_id", hot=catalogue.hot_keys(CREDIT, "person_id")
    )
    return lookup_join(
        person_credits, films, "film_work_id", hot=catalogue.hot_films(CREDIT)
    )


def _label_components_by_min_id(members: DataFrame) -> DataFrame:
    """Return each ``id`` with the minimum id and the size of its ``component``."""
    component_stats = members.groupBy("component").agg(
        F.min("id").alias("least"), count("*").alias("size")
    )
    return lookup_join(members, component_stats, "component").select(
        "id", "least", "size"
    )
