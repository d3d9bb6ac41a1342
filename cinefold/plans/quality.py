"""Data quality checks to run on the source tables before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    sha2,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField

from cinefold.functions.rows import source_table_column
from cinefold.functions.text import plain_spelling
from cinefold.model import (
    ACTOR,
    CREDIT,
    DIRECTOR,
    FILM,
    LINKS,
    MOVIE_ROLES,
    TABLES,
    WRITER,
    Link,
    Table,
)
from cinefold.operators.combine import union_by_name
from cinefold.operators.skew import lookup_join
from cinefold.plans.documents import film_directors, links_with_names
from cinefold.sources.catalogue import Catalogue, to_common_columns, read_catalogue

# The length of a SHA-256 digest in hex. Shorter text is cheaper to shuffle than its digest.
_DIGEST_LENGTH = 64


def link_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Return the credits and tags that are duplicated or reference a missing row."""
    catalogue = read_catalogue(spark, source)
    return union_by_name(_find_invalid_links(catalogue, link) for link in LINKS)


def source_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each column's null, blank and exact distinct counts and max length in one scan per table."""
    catalogue = read_catalogue(spark, source)
    cells = union_by_name(_unpivot_cells(catalogue[table], table) for table in TABLES)
    value_counts = cells.groupBy(
        "source_table", "column_name", "value", "length", "blank"
    ).agg(F.sum("copies").alias("copies"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(col("copies") * condition.cast("int"))

    return value_counts.groupBy("source_table", "column_name").agg(
        F.sum("copies").alias("row_count"),
        count_rows_where(col("value").isNull()).alias("null_count"),
        count("value").alias("distinct_count"),
        count_rows_where(col("blank")).alias("blank_count"),
        F.max("length").alias("max_length"),
    )


def credits_left_out(spark: SparkSession, source: str) -> DataFrame:
    """Return credits omitted from movie documents: misspelt roles, other roles and extra directors."""
    catalogue = read_catalogue(spark, source)
    role, name = col("role"), col("name")
    candidates = (
        catalogue[CREDIT].where(role.isNull() | ~role.isin(ACTOR, WRITER)).distinct()
    )
    credits = links_with_names(catalogue.replacing({CREDIT: candidates}), CREDIT)
    films = catalogue.ids(FILM, "film_work_id")
    films_with_director = films.join(film_directors(catalogue), "film_work_id", "left")
    reason = (
        when(role == DIRECTOR, "extra_director")
        .when(plain_spelling(role).isin(*MOVIE_ROLES), "role_spelling")
        .otherwise("other_role")
    )
    is_selected_director = (role == DIRECTOR) & (name == col("director"))
    return (
        lookup_join(
            credits.where("found"),
            films_with_director,
            "film_work_id",
            hot=catalogue.hot_films(CREDIT),
        )
        .where(~is_selected_director.eqNullSafe(True))
        .select(
            "film_work_id",
            "person_id",
            role,
            name.alias("full_name"),
            reason.alias("reason"),
        )
    )


def _find_invalid_links(catalogue: Catalogue, link: Link) -> DataFrame:
    link_counts = catalogue[link].groupBy(*link.key).agg(count("*").alias("copies"))
    films = catalogue[FILM].select(
        col("id").alias("film_work_id"), lit(True).alias("has_film")
    )
    named_links = links_with_names(catalogue.replacing({link: link_counts}), link)
    checked_links = lookup_join(
        named_links, films, "film_work_id", "left", catalogue.hot_films(link)
    ).select(
        *link.key,
        "copies",
        col("has_film").isNull().alias("film_missing"),
        (~col("found")).alias("linked_missing"),
    )
    is_invalid = (col("copies") > 1) | col("film_missing") | col("linked_missing")
    return to_common_columns(checked_links.where(is_invalid), link)


def _unpivot_cells(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot to one row per cell. A zero-weight null row ensures empty tables are still profiled."""
    placeholder_row = df.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("copies")
    )
    weighted_rows = union_by_name([df.withColumn("copies", lit(1)), placeholder_row])
    cells = inline(array(*[_profile_cell(field) for field in df.schema]))
    return weighted_rows.select(source_table_column(table), "copies", cells)


def _profile_cell(field: StructField) -> Column:
    cell = col(field.name)
    length = lit(None).cast("int")
    is_blank = lit(None).cast("boolean")
    if isinstance(field.dataType, StringType):
        length = F.length(cell)
        is_blank = trim(cell).eqNullSafe("")
        cell = when(length < _DIGEST_LENGTH, cell).otherwise(sha2(cell, 256))
    elif isinstance(field.dataType, DoubleType):
        # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
        cell += 0.0
    return struct(
        lit(field.name).alias("column_name"),
        cell.cast("string").alias("value"),
        length.alias("length"),
        is_blank.alias("blank"),
    )
