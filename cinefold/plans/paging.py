"""Pagination of film lists.

A genre's list grows with the catalogue, and so does that of a placeholder person. A Spark row cannot
exceed 2 GB and search engine limits are far lower, so lists of more than a few million films must be
paginated. This module never collects a long list into a single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    inline_outer,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cinefold.folders import Materializer, materialize
from cinefold.functions.arrays import empty_string_array, array_or_empty
from cinefold.functions.json_text import json_object
from cinefold.functions.rows import document_key, page_key
from cinefold.model import DOCUMENT_KEY, LINKS, Entity, Link, relations
from cinefold.operators.combine import union_by_name
from cinefold.operators.ordered import OrderedGroups, sum_before
from cinefold.operators.sizing import (
    HOT_KEY_ROWS,
    is_small,
    is_broadcast_enabled,
    threshold,
)
from cinefold.operators.skew import find_hot_keys, lookup_join
from cinefold.operators.validate import is_valid
from cinefold.plans.documents import (
    build_documents,
    film_entry,
    film_list_entries,
    valid_documents,
    drop_film_lists,
)
from cinefold.plans.rejects import valid_rows
from cinefold.sources.catalogue import Catalogue, read_catalogue

PAGE_SIZE = 100

# Links are first counted per hash bucket of owner ids. Only a hot bucket can contain a long list.
_BUCKETS = 2**15


def paged_film_lists(
    spark: SparkSession, source: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the film lists of valid persons and genres to stay within document size limits."""
    catalogue = read_catalogue(spark, source)
    return union_by_name(film_list_pages(catalogue, link, page_size) for link in LINKS)


def film_list_pages(
    catalogue: Catalogue,
    link: Link,
    page_size: int,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return ``(_index, _id, page, films, total_films)`` for valid ``link.target`` documents.

    An empty list has one empty page. An exact count of the links determines which lists are long.
    """
    long_list_ids = _find_long_list_owners(catalogue, link, materializer)
    if long_list_ids.isEmpty():
        return _paginate_short_lists(catalogue, link, page_size)
    return union_by_name(
        [
            _paginate_short_lists(
                catalogue.excluding(link.target, long_list_ids), link, page_size
            ),
            _paginate_long_lists(
                catalogue.restricted_to(link.target, long_list_ids),
                link,
                page_size,
                materializer,
            ),
        ]
    )


def build_paged_actions(
    catalogue: Catalogue,
    entity: Entity,
    page_size: int,
    materializer: Materializer,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build person or genre actions like ``build_actions``, with film lists moved to a page index.

    A document has ``total_films`` instead of its list. Its pages, ``(id, page, films)``, go to
    the entity's ``page_index`` as ``<id>/<page>``, with null ``extra_columns``. An ``IndexStore``
    with a ``page_size`` deletes stale pages when a list shrinks.
    """
    (relation,) = relations(entity)
    long_list_ids = _find_long_list_owners(catalogue, relation.link, materializer)
    if long_list_ids.isEmpty():
        return _short_list_actions(catalogue, entity, page_size, extra_columns)
    short_lists = catalogue.excluding(entity, long_list_ids)
    long_lists = catalogue.restricted_to(entity, long_list_ids)
    pages = _paginate_long_lists(long_lists, relation.link, page_size, materializer)
    pages = materializer(pages.withColumnRenamed("_id", "id"))
    totals = pages.where(col("page") == 1).select("id", "total_films")
    owners = build_documents(drop_film_lists(long_lists), entity).join(
        totals, "id", "left"
    )
    return union_by_name(
        [
            _short_list_actions(short_lists, entity, page_size, extra_columns),
            owners.select(*_owner_action(entity), *extra_columns),
            pages.select(_page_action(entity)),
        ]
    )


def _find_long_list_owners(
    catalogue: Catalogue, link: Link, materializer: Materializer
) -> DataFrame:
    """Return the ``id`` of each person or genre whose link count reaches the hot key threshold."""
    owners = catalogue[link].select(col(link.target_column).alias("id"))
    is_hot = col("count") >= threshold(owners, HOT_KEY_ROWS)
    if is_broadcast_enabled(owners) and not is_small(owners):
        owners = owners.withColumn("bucket", pmod(xxhash64("id"), lit(_BUCKETS)))
        hot_buckets = owners.groupBy("bucket").count().where(is_hot)
        owners = owners.join(broadcast(hot_buckets), "bucket", "left_semi")
    return materializer(owners.groupBy("id").count().where(is_hot).select("id"))


def _owner_action(entity: Entity) -> list[Column]:
    fields = [
        name if name != "films" else "total_films" for name in entity.document.names
    ]
    source_json = when(is_valid(), json_object(*fields)).alias("_source")
    return [*document_key(entity), source_json, col("errors")]


def _page_action(entity: Entity) -> list[Column]:
    source_json = json_object("id", "page", "films").alias("_source")
    return [*page_key(entity), source_json, empty_string_array().alias("errors")]


def _short_list_actions(
    catalogue: Catalogue, entity: Entity, page_size: int, extra_columns: Sequence[str]
) -> DataFrame:
    """Build the owner and page actions for short lists from the full documents in one pass."""
    documents = build_documents(catalogue, entity).withColumn(
        "total_films", array_size("films")
    )
    # Prepend a null page as a placeholder for the owner document's row.
    pages = concat(
        array(lit(None)), array_or_empty(when(is_valid(), _pages(page_size)))
    )
    paginated = documents.select(
        "id", *_owner_action(entity), *extra_columns, pages.alias("pages")
    )
    exploded = paginated.select(*paginated.columns[:-1], inline_outer("pages"))
    column_names = [*DOCUMENT_KEY, "_source", "errors", *extra_columns]
    return exploded.select(
        *(
            when(isnull("page"), col(name)).otherwise(page_value).alias(name)
            for name, page_value in zip_longest(column_names, _page_action(entity))
        )
    )


def _pages(page_size: int) -> Column:
    """Split ``films`` into an array of ``(page, films)``, with one empty page if there are none."""
    last_page = greatest(ceil(array_size("films") / page_size).cast("int"), lit(1))

    def slice_page(page: Column) -> Column:
        films = F.slice("films", (page - 1) * page_size + 1, page_size)
        return struct(page.alias("page"), films.alias("films"))

    return transform(sequence(lit(1), last_page), slice_page)


def _paginate_short_lists(
    catalogue: Catalogue, link: Link, page_size: int
) -> DataFrame:
    """Paginate short lists, which are collected in full with a single shuffle."""
    # Slice before exploding, or each page's row would contain a copy of the whole list.
    lists = valid_documents(catalogue, link.target).select(
        *document_key(link.target),
        _pages(page_size).alias("pages"),
        array_size("films").cast("bigint").alias("total_films"),
    )
    return lists.select(*DOCUMENT_KEY, inline_outer("pages"), "total_films")


def _paginate_long_lists(
    catalogue: Catalogue, link: Link, page_size: int, materializer: Materializer
) -> DataFrame:
    """Paginate long lists by numbering their entries across partitions and grouping by page."""
    list_entries = film_list_entries(catalogue, link)
    ordered_entries = OrderedGroups.of(
        list_entries, DOCUMENT_KEY, ["film_work_id"], materializer
    )
    page = (floor(col("earlier") / page_size) + 1).cast("int").alias("page")
    pages = (
        ordered_entries.with_running(earlier=sum_before(lit(1)))
        .rows.groupBy(*DOCUMENT_KEY, page)
        .agg(sort_array(collect_list(film_entry())).alias("films"))
    )

    valid_keys = valid_rows(catalogue, link.target).select(document_key(link.target))
    totals = ordered_entries.rows.groupBy(DOCUMENT_KEY).agg(
        count("*").alias("total_films")
    )
    owners = materializer(
        valid_keys.join(totals, DOCUMENT_KEY, "left").fillna({"total_films": 0})
    )

    non_empty_pages = lookup_join(
        pages,
        owners,
        DOCUMENT_KEY,
        hot=find_hot_keys(ordered_entries.rows, DOCUMENT_KEY),
    )
    empty_pages = owners.where(col("total_films") == 0).withColumn("page", lit(1))
    return union_by_name([non_empty_pages, empty_pages]).withColumn(
        "films", array_or_empty("films")
    )
