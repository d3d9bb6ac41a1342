"""Row-level expressions for the catalogue and its change tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    regexp_replace,
    struct,
)

from cinefold.model import DELETE, FILM, INSERT, RATING_SCALE, Entity, Link, Table


def source_table_column(table: Table) -> Column:
    """Return the ``source_table`` column, which identifies a row's origin in a union of tables."""
    return lit(table.name).alias("source_table")


def is_from_table(table: Table) -> Column:
    """Return whether a row in a union came from ``table``."""
    return col("source_table") == table.name


def document_key(entity: Entity, id_column: str = "id") -> list[Column]:
    """Return the ``_index`` and ``_id`` columns for rows containing ``entity`` ids."""
    return [lit(entity.index).alias("_index"), col(id_column).alias("_id")]


def explode_link_keys(link: Link) -> Column:
    """Explode a link row into the ``(_index, _id)`` keys of the two documents it references."""
    keys = document_key(FILM, "film_work_id"), document_key(
        link.target, link.target_column
    )
    return inline(array(*map(struct, keys)))


def is_in_index(entity: Entity) -> Column:
    """Return whether a row's ``_index`` matches the index of ``entity``."""
    return col("_index") == entity.index


def select_entity_ids(keys: DataFrame, entity: Entity) -> DataFrame:
    """Filter ``(_index, _id)`` keys to the index of ``entity`` and select ``_id`` as ``id``."""
    return keys.where(is_in_index(entity)).select(col("_id").alias("id"))


def page_key(entity: Entity) -> list[Column]:
    """Build a list page's ``_index`` and ``_id`` from the owner ``id`` and ``page`` number."""
    page_id = concat_ws("/", "id", col("page").cast("string"))
    return [lit(entity.page_index).alias("_index"), page_id.alias("_id")]


def page_owner_id() -> Column:
    """Extract the owner id from a page's ``_id``."""
    return regexp_replace("_id", r"/\d+\z", "")


def is_insert() -> Column:
    return col("op") == INSERT


def is_delete() -> Column:
    """Return whether a CDC record is a delete. Any other ``op`` is an upsert."""
    return col("op") == DELETE


def has_valid_rating() -> Column:
    """Return whether a film's ``rating`` is within ``RATING_SCALE``. The result is never null."""
    return col("rating").between(*RATING_SCALE).eqNullSafe(True)
