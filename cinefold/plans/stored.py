"""Jobs over the index actions sent by a legacy loader, whose JSON may be malformed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    explode_outer,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    struct,
    when,
)

from cinefold.folders import new_temp_path, materialize
from cinefold.functions.arrays import names_where, empty_string_array
from cinefold.functions.json_text import (
    as_number,
    as_objects,
    as_string,
    is_void,
    get_member,
    parse_object,
)
from cinefold.functions.pairs import truncate_at_comma
from cinefold.functions.rows import document_key, is_in_index
from cinefold.functions.times import timestamp_literal
from cinefold.model import (
    ACTION_ORDER,
    DOCUMENT_KEY,
    ENTITIES,
    FILM,
    GENRE,
    INDEXES,
    PERSON,
)
from cinefold.operators.combine import union_by_name
from cinefold.operators.skew import lookup_join
from cinefold.operators.validate import is_valid, json_errors
from cinefold.sources.catalogue import read_catalogue
from cinefold.sources.handover import (
    INDEX_LOG_SCHEMA,
    read_index_log,
    read_stored_documents,
    read_stored_keys,
)
from cinefold.tables import KeyedTable, publish

# Default target timestamp for a rollback.
RESTORE_POINT = datetime(2024, 3, 1)

# Source column of each document field copied from the root row, sorted by field name.
_FIELD_TO_SOURCE_COLUMN = {
    FILM: {"description": "description", "imdb_rating": "rating", "title": "title"},
    PERSON: {"full_name": "full_name"},
    GENRE: {"description": "description", "name": "name"},
}


def upsert_by_id(
    spark: SparkSession, source: str, work: str | None = None
) -> DataFrame:
    """Upsert the logged actions into a table of each key's latest action and version count."""
    table = CompactedLog(spark, work or new_temp_path(spark))
    table.merge(read_index_log(spark, source))
    return table.read()


def index_rollback(
    spark: SparkSession, source: str, to: datetime = RESTORE_POINT
) -> DataFrame:
    """Return the delete and restore actions that roll the indexes back to timestamp ``to``."""
    sort_key = struct(*ACTION_ORDER)
    as_of_sort_key = when(col("sent_at") <= timestamp_literal(to), sort_key)
    versions = (
        read_index_log(spark, source)
        .groupBy(DOCUMENT_KEY)
        .agg(
            max_by("_source", sort_key).alias("current"),
            max_by(struct("_source"), as_of_sort_key).alias("wanted"),
        )
    )
    has_changed = ~col("wanted._source").eqNullSafe(col("current"))
    action = when(isnull("wanted"), "delete").when(has_changed, "restore")
    to_roll_back = versions.where(action.isNotNull())
    return to_roll_back.select(*DOCUMENT_KEY, action.alias("action"), "wanted._source")


def validate_stored_documents(
    spark: SparkSession, source: str, work: str | None = None
) -> DataFrame:
    """Validate each stored document against its schema; ``errors`` is empty if it is valid.

    Invalid documents are written to ``<work>/quarantine`` with their raw text.
    """
    document = col("document")
    errors = when(document.isNull(), array(lit("_source")))
    for entity in ENTITIES:
        errors = errors.when(
            is_in_index(entity), json_errors(document, entity.document)
        )
    validated = parse_stored_documents(read_stored_documents(spark, source)).withColumn(
        "errors", errors
    )
    raw_text = when(~is_valid(), col("_source")).alias("_source")
    results = materialize(validated.select(*DOCUMENT_KEY, "errors", raw_text))
    publish(results.where(~is_valid()), f"{work or new_temp_path(spark)}/quarantine")
    return results.drop("_source")


def flatten_stored_documents(spark: SparkSession, source: str) -> DataFrame:
    """Flatten the people and films nested in the stored documents into one row per entry."""
    return explode_nested_entries(read_stored_documents(spark, source))


def index_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile stored documents with source rows: same, different, unreadable, missing or orphan.

    Only the fields copied directly from the source row are compared.
    """
    catalogue = read_catalogue(spark, source)
    source_rows = union_by_name(
        catalogue[entity].select(*document_key(entity), *fields.values())
        for entity, fields in _FIELD_TO_SOURCE_COLUMN.items()
    ).withColumn("has_row", lit(True))
    field_names = sorted(
        {name for fields in _FIELD_TO_SOURCE_COLUMN.values() for name in fields}
    )
    stored = parse_stored_documents(read_stored_documents(spark, source)).select(
        *DOCUMENT_KEY,
        col("document").isNotNull().alias("readable"),
        *[
            get_member(col("document"), name).alias(f"stored_{name}")
            for name in field_names
        ],
    )
    differing = when(
        ~(col("readable") & col("has_row")).eqNullSafe(True), empty_string_array()
    )
    for entity, fields in _FIELD_TO_SOURCE_COLUMN.items():
        mismatches = {
            name: _field_differs(name, column) for name, column in fields.items()
        }
        differing = differing.when(is_in_index(entity), names_where(mismatches))
    status = (
        when(col("has_row").isNull(), "orphan")
        .when(col("readable").isNull(), "missing")
        .when(~col("readable"), "unreadable")
        .when(array_size("differing") > 0, "different")
        .otherwise("same")
    )
    joined = stored.join(source_rows, DOCUMENT_KEY, "full").withColumn(
        "differing", differing
    )
    return joined.select(*DOCUMENT_KEY, status.alias("status"), "differing")


def stale_embedded_labels(spark: SparkSession, source: str) -> DataFrame:
    """Find nested names and titles that are outdated, truncated at a comma, or orphaned."""
    catalogue = read_catalogue(spark, source)
    labels = union_by_name(
        catalogue[entity].select(
            lit(entity is FILM).alias("is_film"),
            col("id").alias("entry_id"),
            coalesce(entity.label, lit("")).alias("current_label"),
        )
        for entity in (FILM, PERSON)
    )
    entries = materialize(flatten_stored_documents(spark, source))
    references = entries.withColumn("is_film", col("field") == "films")
    label = col("label")
    current = col("current_label")
    problem = when(current.isNull(), "gone").when(
        label == truncate_at_comma(current), "cut"
    )
    return (
        lookup_join(references, labels, ["is_film", "entry_id"], "left")
        .where(current.isNull() | ~label.eqNullSafe(current))
        .select(
            *entries.columns, current, problem.otherwise("outdated").alias("problem")
        )
    )


def cross_index_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Find dangling or one-way references between stored movies and persons."""
    is_movie = is_in_index(FILM)
    references = (
        flatten_stored_documents(spark, source)
        .where(col("_index").isin(FILM.index, PERSON.index))
        .groupBy(
            when(is_movie, col("_id")).otherwise(col("entry_id")).alias("film_id"),
            when(is_movie, col("entry_id")).otherwise(col("_id")).alias("person_id"),
        )
        .agg(
            bool_or(is_movie).alias("from_movie"),
            bool_or(~is_movie).alias("from_person"),
        )
    )
    from_movie = col("from_movie")
    is_stored = col("is_stored").isNotNull()
    one_way = references.where(from_movie != col("from_person")).withColumns(
        {
            "_index": when(from_movie, PERSON.index).otherwise(FILM.index),
            "_id": when(from_movie, col("person_id")).otherwise(col("film_id")),
        }
    )
    stored = read_stored_keys(spark, source).withColumn("is_stored", lit(True))
    problem = (
        when(from_movie & is_stored, "film_not_listed")
        .when(from_movie, "person_not_stored")
        .when(~is_stored, "movie_not_stored")
    )
    violations = lookup_join(materialize(one_way), stored, DOCUMENT_KEY, "left").where(
        problem.isNotNull()
    )
    return violations.select("film_id", "person_id", problem.alias("problem"))


class CompactedLog:
    """Stores the latest action per key, along with the ids of all actions merged so far.

    Version counts are derived from those ids rather than incremented, so merges are idempotent:
    batches may overlap, be replayed or arrive out of order.
    """

    def __init__(self, spark: SparkSession, work: str):
        self._last = KeyedTable(
            spark, f"{work}/last_actions", INDEX_LOG_SCHEMA, DOCUMENT_KEY, ACTION_ORDER
        )
        ids_schema = "action_id bigint, _index string, _id string"
        self._seen = KeyedTable(
            spark, f"{work}/seen_actions", ids_schema, ["action_id"]
        )

    def merge(self, actions: DataFrame) -> None:
        self._seen.upsert(actions.select("action_id", *DOCUMENT_KEY).distinct())
        self._last.upsert(actions)

    def read(self) -> DataFrame:
        versions = (
            self._seen.read().groupBy(DOCUMENT_KEY).agg(count("*").alias("versions"))
        )
        merged = self._last.read().join(versions, DOCUMENT_KEY)
        return merged.select(
            *DOCUMENT_KEY, "_source", "action_id", "sent_at", "versions"
        )


def parse_stored_documents(stored: DataFrame) -> DataFrame:
    """Filter to the known indexes and add ``document``: the JSON object, or null if malformed."""
    known_index_rows = stored.where(col("_index").isin(INDEXES))
    return known_index_rows.withColumn("document", parse_object(col("_source")))


def explode_nested_entries(stored: DataFrame) -> DataFrame:
    """Explode the nested people and film arrays into one row per object with a string id."""
    is_movie = is_in_index(FILM)
    document = col("document")
    element = col("element")

    def extract_arrays(*names: str) -> Column:
        elements = [as_objects(get_member(document, name)) for name in names]
        return map_from_arrays(lit(list(names)), array(*elements))

    arrays = when(is_movie, extract_arrays("actors", "writers")).otherwise(
        extract_arrays("films")
    )
    label = when(is_movie, get_member(element, "name")).otherwise(
        get_member(element, "title")
    )
    return (
        parse_stored_documents(stored)
        .select(*DOCUMENT_KEY, explode_outer(arrays).alias("field", "list"))
        .select(*DOCUMENT_KEY, "field", posexplode("list").alias("at", "element"))
        .select(
            *DOCUMENT_KEY,
            "field",
            (col("at") + 1).alias("position"),
            as_string(get_member(element, "id")).alias("entry_id"),
            as_string(label).alias("label"),
        )
        .where(col("entry_id").isNotNull())
    )


def _field_differs(name: str, column: str) -> Column:
    stored = col(f"stored_{name}")
    expected = col(column)
    actual = as_number(stored) if name == "imdb_rating" else as_string(stored)
    return when(expected.isNull(), ~is_void(stored)).otherwise(
        ~expected.eqNullSafe(actual)
    )
