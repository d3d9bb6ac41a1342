"""Check that a loaded movies index matches its mapping and its search results match the source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType

from cinefold.folders import new_temp_path
from cinefold.functions.json_text import (
    as_string,
    get_member,
    member_names,
    parse_document,
)
from cinefold.functions.rows import is_in_index
from cinefold.functions.text import words
from cinefold.model import (
    ACTOR,
    CREDIT,
    ENTITIES,
    FILM,
    MOVIE_DOCUMENT,
    TAG,
    WRITER,
    Entity,
)
from cinefold.operators.combine import union_by_name
from cinefold.operators.skew import lookup_join
from cinefold.operators.validate import json_errors
from cinefold.plans.cycle import PollingSync
from cinefold.plans.documents import (
    film_directors,
    credits_with_names,
    links_with_names,
    parse_typed_documents,
)
from cinefold.plans.rejects import valid_rows
from cinefold.plans.stored import parse_stored_documents
from cinefold.settings import SyncSettings
from cinefold.sinks.mappings import MAPPINGS, NESTED, mapped_fields
from cinefold.sources.catalogue import Catalogue


def index_acceptance_checks(
    spark: SparkSession, source: str, work: str | None = None
) -> DataFrame:
    """Sync the movies index, then check its mapping and search results."""
    work = work or new_temp_path(spark)
    sync = PollingSync(spark, SyncSettings.under(work, source, indexes=[FILM.index]))
    sync.run_cycle()
    return acceptance_report(sync.index.documents(), sync.open_catalogue())


def acceptance_report(
    documents: DataFrame, catalogue: Catalogue, mapping: Mapping = MAPPINGS[FILM.index]
) -> DataFrame:
    """Return one row per check with ``checked`` and ``failed`` counts and a failing ``example``.

    Mapping checks have one case per document. Search checks have one case per term in the index
    or the source, which fails unless both return exactly the same films. A search within a single
    person's record returns no hits unless ``mapping`` declares those records as nested.
    """
    movies = documents.where(is_in_index(FILM))
    cases = union_by_name(
        [
            _build_mapping_cases(movies, mapping).withColumn("kind", lit("mapping")),
            _build_search_cases(movies, catalogue, mapping).withColumn(
                "kind", lit("search")
            ),
        ]
    )
    return cases.groupBy("kind", "check_name").agg(
        count("*").alias("checked"),
        count_if(~col("holds")).alias("failed"),
        bool_and("holds").alias("passed"),
        F.min(when(~col("holds"), col("case"))).alias("example"),
    )


def mapped_field_report(
    documents: DataFrame, mappings: Mapping[str, Mapping]
) -> DataFrame:
    """Count the values and populated documents for each mapped field of the three indexes.

    A field that is empty, or far less populated than expected, indicates a faulty load.
    """

    def build_entity_report(entity: Entity) -> DataFrame:
        def build_field_stats(field: str, mapped_type: str) -> Column:
            is_array = isinstance(
                entity.document[field.split(".")[0]].dataType, ArrayType
            )
            value_count = array_size(array_compact(field if is_array else array(field)))
            return struct(
                lit(entity.index).alias("_index"),
                lit(field).alias("field"),
                lit(mapped_type).alias("mapped_type"),
                lit(mapped_type == NESTED).alias("nested"),
                zeroifnull(F.sum(value_count)).alias("value_count"),
                count_if(value_count > 0).alias("documents"),
            )

        field_stats = array(
            *(
                build_field_stats(*field)
                for field in mapped_fields(mappings[entity.index]).items()
            )
        )
        return (
            parse_typed_documents(documents, entity)
            .agg(field_stats.alias("rows"))
            .select(inline("rows"))
        )

    return union_by_name(map(build_entity_report, ENTITIES))


def _build_mapping_cases(movies: DataFrame, mapping: Mapping) -> DataFrame:
    document = col("document")
    field_names = sort_array(member_names(document))
    checks = {
        "is_json_object": document.isNotNull(),
        "has_exactly_the_mapped_fields": field_names
        == lit(sorted(mapping["properties"])),
        "fields_have_the_mapped_types": array_size(
            json_errors(document, MOVIE_DOCUMENT)
        )
        == 0,
        "id_field_is_the_key": as_string(get_member(document, "id")) == col("_id"),
    }
    outcomes = _explode_checks(
        {name: condition.eqNullSafe(True) for name, condition in checks.items()},
        "holds",
    )
    return parse_stored_documents(movies).select(col("_id").alias("case"), outcomes)


def _build_search_cases(
    movies: DataFrame, catalogue: Catalogue, mapping: Mapping
) -> DataFrame:
    """Compare index and source hits for each term by count and a checksum of film ids.

    The sums are partially aggregated before the shuffle, so a term that matches most films costs
    no more than a rare one.
    """
    hits = union_by_name(
        [
            _find_index_hits(movies, mapping).withColumn("sign", lit(1)),
            _find_source_hits(catalogue).withColumn("sign", lit(-1)),
        ]
    )
    checksum_diff = F.sum(
        xxhash64("id").cast("decimal(20,0)") * col("sign").cast("tinyint")
    )
    hits_match = (F.sum("sign") == 0) & (checksum_diff == 0)
    return hits.groupBy("check_name", col("term").alias("case")).agg(
        hits_match.alias("holds")
    )


def _find_index_hits(movies: DataFrame, mapping: Mapping) -> DataFrame:
    fields = inline(array(parse_document("_source", MOVIE_DOCUMENT)))
    parsed_movies = movies.select("_id", fields).withColumn("id", col("_id"))
    searches = {
        **_top_level_field_searches("imdb_rating"),
        "genre_filter": col("genre"),
        "director_name": array("director"),
    }
    for role in (ACTOR, WRITER):
        searches[f"{role}_name"] = col(f"{role}s_names")
        if mapped_fields(mapping).get(f"{role}s") == NESTED:
            searches[f"nested_{role}"] = zip_with(
                f"{role}s.id", f"{role}s.name", _nested_search_term
            )
    return _find_hits(parsed_movies, searches)


def _find_source_hits(catalogue: Catalogue) -> DataFrame:
    films = valid_rows(catalogue, FILM)
    credits = credits_with_names(catalogue, ACTOR, WRITER).withColumnRenamed(
        "film_work_id", "id"
    )
    tags = links_with_names(catalogue, TAG).withColumnRenamed("film_work_id", "id")
    directors = film_directors(catalogue).toDF("id", "name")
    name = col("name")
    role_searches = {}
    for role in (ACTOR, WRITER):
        has_role = col("role") == role
        role_searches[f"{role}_name"] = when(has_role, array(name))
        role_searches[f"nested_{role}"] = when(
            has_role, array(_nested_search_term(col("person_id"), name))
        )
    link_hits = union_by_name(
        [
            _find_hits(tags, {"genre_filter": array(name)}),
            _find_hits(directors, {"director_name": array(name)}),
            _find_hits(credits, role_searches),
        ]
    )
    hot_keys = catalogue.hot_films(CREDIT, TAG)
    valid_link_hits = lookup_join(
        link_hits.distinct(), films.select("id"), "id", "left_semi", hot_keys
    )
    return union_by_name(
        [_find_hits(films, _top_level_field_searches("rating")), valid_link_hits]
    )


def _top_level_field_searches(rating_column: str) -> dict[str, Column]:
    return {
        "match_all": array(lit("*")),
        "title_word": words("title"),
        "description_word": words("description"),
        "rating_filter": array(col(rating_column).cast("string")),
    }


def _nested_search_term(person_id: Column, name: Column) -> Column:
    return concat_ws(" ", person_id, name)


def _find_hits(df: DataFrame, searches: dict[str, Column]) -> DataFrame:
    """Return ``(id, check_name, term)`` for each distinct search term that matches a row."""
    terms = df.select("id", _explode_checks(searches, "terms"))
    hits = terms.select(
        "id", "check_name", explode(array_distinct("terms")).alias("term")
    )
    return hits.where(col("term").isNotNull())


def _explode_checks(checks: dict[str, Column], name: str) -> Column:
    """Explode ``checks`` into one ``(check_name, <name>)`` row per entry."""
    check_map = map_from_arrays(lit(list(checks)), array(*checks.values()))
    return explode_outer(check_map).alias("check_name", name)
