"""Denormalize catalogue rows into movie, person and genre documents.

Each link table is aggregated into arrays separately and then joined to the parent rows, which
avoids join fan-out between a film's credits and its tags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from cinefold.functions.arrays import sorted_distinct, last_element, array_or_empty
from cinefold.functions.ids import unpack_entries, unpack_id
from cinefold.functions.json_text import json_object, parse_document
from cinefold.functions.rows import document_key, is_in_index
from cinefold.model import (
    ACTOR,
    CREDIT,
    DIRECTOR,
    DOCUMENT_KEY,
    ENTITIES,
    FILM,
    GENRE,
    MOVIE_ROLES,
    PERSON,
    TAG,
    WRITER,
    Entity,
    Link,
    relations,
)
from cinefold.operators.combine import union_by_name
from cinefold.operators.nest import collect_sorted_arrays
from cinefold.operators.sizing import is_small
from cinefold.operators.skew import lookup_join
from cinefold.operators.states import (
    PARTITION_KEY_COLUMN,
    filter_entries_by_state,
    explode_states,
    get_state_columns,
)
from cinefold.operators.validate import is_valid, validate
from cinefold.sources.catalogue import Catalogue, read_catalogue


def movie_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the search document of every valid film.

    A film needs a title, at least one genre, and a name for each genre, actor and writer.
    """
    return valid_documents(read_catalogue(spark, source), FILM)


def person_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the search document of every valid person, with roles and filmography.

    A person needs a name, at least one credit, and a role on each credit.
    """
    return valid_documents(read_catalogue(spark, source), PERSON)


def genre_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the search document of every genre with a non-null name, including all its films."""
    return valid_documents(read_catalogue(spark, source), GENRE)


def build_documents(catalogue: Catalogue, entity: Entity) -> DataFrame:
    """Return each row of ``entity`` with its document fields and validation ``errors``.

    A two-state catalogue produces one document per state, ready for ``join_before_after``.
    """
    if all(is_small(catalogue[relation.link]) for relation in relations(entity)):
        return validate(_denormalize(catalogue, entity), entity.document)
    label_fields = (
        {"actors": "name", "writers": "name"} if entity is FILM else {"films": "title"}
    )
    unpacked_columns = {
        name: unpack_entries(name, label) for name, label in label_fields.items()
    }
    unpacked_columns["id"] = unpack_id(col("id"))
    denormalized = _denormalize(catalogue.with_packed_ids(), entity)
    return validate(denormalized.withColumns(unpacked_columns), entity.document)


def valid_documents(catalogue: Catalogue, entity: Entity) -> DataFrame:
    """Return the documents of ``entity`` that pass validation, with one column per field."""
    return (
        build_documents(catalogue, entity)
        .where(is_valid())
        .select(entity.document.names)
    )


def build_actions(
    catalogue: Catalogue, entity: Entity, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``(_index, _id, _source, errors)`` and ``extra_columns`` for each row of ``entity``.

    ``_source`` is the document as JSON, or null if the document is invalid.
    """
    source_json = when(is_valid(), json_object(*entity.document.names)).alias("_source")
    return build_documents(catalogue, entity).select(
        *document_key(entity), source_json, "errors", *extra_columns
    )


def build_all_actions(catalogue: Catalogue) -> DataFrame:
    """Union the results of ``build_actions`` for all three indexes."""
    return union_by_name(build_actions(catalogue, entity) for entity in ENTITIES)


def build_actions_without_films(catalogue: Catalogue, entity: Entity) -> DataFrame:
    """Run ``build_actions`` for persons or genres, leaving their film lists empty."""
    return build_actions(drop_film_lists(catalogue), entity)


def drop_film_lists(catalogue: Catalogue) -> Catalogue:
    """Return a catalogue whose person and genre film lists are empty; validation is unaffected."""
    return catalogue.replacing({FILM: catalogue[FILM].where(lit(False))})


def find_orphan_keys(catalogue: Catalogue, keys: DataFrame) -> DataFrame:
    """Return the ``(_index, _id)`` keys that have no matching catalogue row."""
    keys = keys.select(DOCUMENT_KEY)
    catalogue_keys = union_by_name(
        catalogue[entity].select(document_key(entity)) for entity in ENTITIES
    )
    # A direct anti-join would shuffle every id; semi-join first, which can broadcast small keys.
    return keys.join(
        catalogue_keys.join(keys, DOCUMENT_KEY, "left_semi"), DOCUMENT_KEY, "left_anti"
    )


def parse_typed_documents(index_rows: DataFrame, entity: Entity) -> DataFrame:
    """Parse the documents of ``entity`` in an index table into one column per field."""
    entity_rows = index_rows.where(is_in_index(entity))
    return entity_rows.select(inline(array(parse_document("_source", entity.document))))


def links_with_names(catalogue: Catalogue, link: Link) -> DataFrame:
    """Left-join link rows to their person or genre ``name``, flagging matches as ``found``."""
    names = catalogue[link.target].select(
        col("id").alias(link.target_column),
        col(link.target.label).alias("name"),
        lit(True).alias("found"),
        *get_state_columns(catalogue[link.target]),
    )
    joined = catalogue.join(link, names, link.target_column, "left")
    return joined.withColumn("found", col("found").isNotNull())


def credits_with_names(catalogue: Catalogue, *roles: str) -> DataFrame:
    """Run ``links_with_names`` on the credits whose role exactly matches one of ``roles``."""
    credits = catalogue[CREDIT].where(col("role").isin(*roles))
    return links_with_names(catalogue.replacing({CREDIT: credits}), CREDIT)


def film_directors(catalogue: Catalogue) -> DataFrame:
    """Return ``(film_work_id, director)`` for each film with a director credit.

    Selects the same name as the film's document, without building its arrays.
    """
    max_name = F.max(struct(isnull("name"), "name"))["name"].alias("director")
    return credits_with_names(catalogue, DIRECTOR).groupBy("film_work_id").agg(max_name)


def embedded_titles(catalogue: Catalogue) -> DataFrame:
    """Return ``(film_work_id, title)`` for film lists, replacing null titles with empty strings."""
    films = catalogue[FILM]
    title = coalesce("title", lit("")).alias("title")
    return films.select(
        col("id").alias("film_work_id"), title, *get_state_columns(films)
    )


def film_entry(*extra_fields: Column | str) -> Column:
    """Build a film list entry struct from a row joined to ``embedded_titles``."""
    return struct(col("film_work_id").alias("id"), "title", *extra_fields)


def film_list_entries(catalogue: Catalogue, link: Link) -> DataFrame:
    """Return the film lists for ``link`` as flat ``(film_work_id, _index, _id, title)`` rows."""
    pairs = catalogue[link].select(
        *document_key(link.target, link.target_column), "film_work_id"
    )
    pairs = pairs.dropna()
    hot_keys = catalogue.hot_films(link)
    if not hot_keys and not is_small(pairs):
        # Repartition by the join key so deduplication and the title lookup share one shuffle.
        pairs = pairs.repartition("film_work_id")
    return lookup_join(
        pairs.distinct(), embedded_titles(catalogue), "film_work_id", hot=hot_keys
    )


def films_with_people(catalogue: Catalogue) -> DataFrame:
    """Return every film with its people by role. Missing or unnamed persons have a null name."""

    def get_people_by_role(role: str) -> Column:
        return array_or_empty(
            F.filter("credits", lambda credit: credit["role"] == role)["person"]
        )

    person = struct(col("person_id").alias("id"), "name").alias("person")
    # Collect all roles into one array: each extra set aggregation costs about as much as the first.
    people = collect_sorted_arrays(
        credits_with_names(catalogue, *MOVIE_ROLES),
        key="film_work_id",
        hot=catalogue.hot_films(CREDIT),
        salt_by="person_id",
        credits=struct("role", person, *get_state_columns(catalogue[CREDIT])),
    )
    films = _join_nested_lists(catalogue[FILM], people).withColumns(
        {
            "directors": sorted_distinct(get_people_by_role(DIRECTOR)["name"]),
            "actors": get_people_by_role(ACTOR),
            "writers": get_people_by_role(WRITER),
        }
    )
    return films.withColumns(
        {
            "director": last_element("directors"),
            "actors_names": sorted_distinct("actors.name"),
            "writers_names": sorted_distinct("writers.name"),
        }
    )


def _denormalize(catalogue: Catalogue, entity: Entity) -> DataFrame:
    denormalize = {
        FILM: _denormalize_movies,
        PERSON: _denormalize_persons,
        GENRE: _denormalize_genres,
    }[entity]
    if not get_state_columns(catalogue[entity]):
        return denormalize(catalogue)
    parents = explode_states(catalogue[entity], "id")
    return denormalize(catalogue.replacing({entity: parents})).withColumn(
        PARTITION_KEY_COLUMN, col("id")
    )


def _denormalize_movies(catalogue: Catalogue) -> DataFrame:
    # Aggregates skip nulls, so wrap the name in a struct to preserve them for validation.
    genres = collect_sorted_arrays(
        links_with_names(catalogue, TAG),
        key="film_work_id",
        hot=catalogue.hot_films(TAG),
        salt_by="name",
        genres=struct("name", *get_state_columns(catalogue[TAG])),
    )
    return _join_nested_lists(films_with_people(catalogue), genres).withColumns(
        {"imdb_rating": col("rating"), "genre": sorted_distinct("genres.name")}
    )


def _denormalize_persons(catalogue: Catalogue) -> DataFrame:
    state_columns = get_state_columns(catalogue[CREDIT])
    filmographies = collect_sorted_arrays(
        catalogue.join(CREDIT, embedded_titles(catalogue), "film_work_id", "left"),
        key="person_id",
        hot=catalogue.hot_keys(CREDIT, "person_id"),
        salt_by="film_work_id",
        credits=struct("role", *state_columns),
        films=when(col("title").isNotNull(), film_entry(*state_columns)),
    )
    return _join_nested_lists(catalogue[PERSON], filmographies).withColumns(
        {"roles": sorted_distinct("credits.role"), "films": array_or_empty("films")}
    )


def _denormalize_genres(catalogue: Catalogue) -> DataFrame:
    films = collect_sorted_arrays(
        catalogue.join(TAG, embedded_titles(catalogue), "film_work_id"),
        key="genre_id",
        hot=catalogue.hot_keys(TAG, "genre_id"),
        salt_by="film_work_id",
        few_keys=True,
        films=film_entry(*get_state_columns(catalogue[TAG])),
    )
    return _join_nested_lists(catalogue[GENRE], films).withColumn(
        "films", array_or_empty("films")
    )


def _join_nested_lists(parents: DataFrame, arrays: DataFrame) -> DataFrame:
    """Left-join the result of ``collect_sorted_arrays``, whose first column is the parent id."""
    join_key, *array_columns = arrays.columns
    joined = parents.join(arrays.withColumnRenamed(join_key, "id"), "id", "left")
    if not get_state_columns(parents):
        return joined
    return joined.withColumns(
        {name: filter_entries_by_state(name) for name in array_columns}
    )
