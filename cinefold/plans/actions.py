"""Build index actions for some or all documents, optionally paginating film lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cinefold.folders import Materializer
from cinefold.functions.rows import select_entity_ids, is_in_index, page_owner_id
from cinefold.model import ENTITIES, PAGED, Entity
from cinefold.operators.combine import union_by_name
from cinefold.operators.skew import lookup_join
from cinefold.plans.documents import build_actions
from cinefold.plans.paging import build_paged_actions
from cinefold.sources.catalogue import Catalogue


def build_entity_actions(
    catalogue: Catalogue,
    entity: Entity,
    materializer: Materializer,
    page_size: int | None,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Build index actions for ``entity``, paginating any film lists if ``page_size`` is set."""
    if page_size is None or entity not in PAGED:
        return build_actions(catalogue, entity, passthrough_columns)
    return build_paged_actions(
        catalogue, entity, page_size, materializer, passthrough_columns
    )


def build_catalogue_actions(
    catalogue: Catalogue, materializer: Materializer, page_size: int | None
) -> DataFrame:
    """Build index actions for every row of the three entities."""
    return union_by_name(
        build_entity_actions(catalogue, entity, materializer, page_size)
        for entity in ENTITIES
    )


def rebuild_actions(
    catalogue: Catalogue,
    keys: DataFrame,
    materializer: Materializer,
    page_size: int | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Build index actions for ``keys``, a materialized table of distinct ``(_index, _id)`` rows."""
    return build_actions_for_keys(
        catalogue.narrowed_to(keys, entities, materializer),
        keys,
        materializer,
        page_size,
        entities,
    )


def build_actions_for_keys(
    catalogue: Catalogue,
    keys: DataFrame,
    materializer: Materializer,
    page_size: int | None,
    entities: Sequence[Entity],
) -> DataFrame:
    """Like ``rebuild_actions``, for a catalogue already filtered to ``keys`` or a superset."""
    return union_by_name(
        build_entity_actions(
            catalogue.restricted_to(entity, select_entity_ids(keys, entity)),
            entity,
            materializer,
            page_size,
        )
        for entity in entities
    )


def build_actions_with_years(
    catalogue: Catalogue,
    backlog: DataFrame,
    entity: Entity,
    materializer: Materializer,
    page_size: int | None,
) -> DataFrame:
    """Like ``build_actions_for_keys`` for one entity, adding each key's ``years`` from ``backlog``.

    Pages inherit the ``years`` of their parent document.
    """
    years = backlog.where(is_in_index(entity)).select(col("_id").alias("id"), "years")
    entity_catalogue = catalogue.restricted_to(entity, years).replacing(
        {entity: catalogue[entity].join(years, "id")}
    )
    actions = build_entity_actions(
        entity_catalogue, entity, materializer, page_size, ["years"]
    )
    if page_size is None or entity not in PAGED:
        return actions
    pages = (
        actions.where(~is_in_index(entity))
        .drop("years")
        .withColumn("id", page_owner_id())
    )
    return union_by_name(
        [actions.where(is_in_index(entity)), lookup_join(pages, years, "id").drop("id")]
    )
