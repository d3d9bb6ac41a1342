"""The catalogue as five DataFrames, and its readers for Parquet folders."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from cinefold.folders import Materializer, materialize
from cinefold.functions.ids import pack_id
from cinefold.functions.rows import (
    explode_link_keys,
    select_entity_ids,
    is_delete,
    source_table_column,
)
from cinefold.model import (
    CHANGE_ORDER,
    DOCUMENT_KEY,
    ENTITIES,
    Entity,
    Link,
    Table,
    relations,
)
from cinefold.operators.combine import union_by_name
from cinefold.operators.keyed import latest_per_key
from cinefold.operators.sieve import (
    bloom_prefilter,
    bloom_semi_join,
    bloom_anti_join,
    should_prefilter,
)
from cinefold.operators.sizing import (
    collect_ids_if_few,
    collect_ids_if_few_by_group,
    fits_broadcast,
    is_file_backed,
    is_small,
    is_same_file_query,
)
from cinefold.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    Key,
    find_hot_keys_per_key,
    lookup_join,
)
from cinefold.operators.states import (
    AFTER,
    BEFORE,
    BOTH_STATES,
    STATES,
    lookup_join_by_state,
)
from cinefold.tables import KeyedTable

# Distinct ids: a list if there are few, otherwise a DataFrame with an ``id`` column.
Ids = list[str] | DataFrame


class SourceUnavailable(Exception):
    """Raised when opening a catalogue fails with a transient error and can be retried."""


class Catalogue:
    """One lazily opened DataFrame per catalogue table: ``catalogue[FILM]``.

    CDC tables use the same structure, with the change columns before each table's own columns.
    ``open_where`` reads a table's rows that match a predicate on its key. It is for tables merged
    from several parts, where Spark would not push the predicate down to every part.
    """

    def __init__(
        self,
        open_table: Callable[[Table], DataFrame],
        hot_keys: Callable[[Link, Key], HotKeys] | None = None,
        open_where: Callable[[Table, Column], DataFrame] | None = None,
    ):
        self._open_table = cache(open_table)
        self._open_where = open_where
        sample_hot_keys = cache(self._sample_hot_keys)
        self._hot_keys = hot_keys or (lambda link, key: sample_hot_keys(link)[key])

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    def ids(self, entity: Entity, alias: str) -> DataFrame:
        """Select the ids of ``entity`` as column ``alias``, for use as a join key."""
        return self[entity].select(col("id").alias(alias))

    def hot_keys(self, link: Link, key: Key) -> HotKeys:
        """Return the hot keys for one id column of ``link``, or for its full key.

        Each table is sampled once, on first use, and derived catalogues share the result.
        """
        return self._hot_keys(link, key)

    def skew_in(self, table: Table, column: str, other: DataFrame) -> HotKeys:
        """Return the hot keys of ``column`` for a join with ``other``; none if it is broadcast."""
        may_skew = isinstance(table, Link) and not fits_broadcast(other)
        return self.hot_keys(table, column) if may_skew else NO_HOT_KEYS

    def hot_films(self, *links: Link) -> HotKeys:
        """Return the film ids that are hot keys in any of ``links``."""
        return NO_HOT_KEYS.union(
            *(self.hot_keys(link, "film_work_id") for link in links)
        )

    def join(
        self, link: Link, lookup_df: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``link`` to ``lookup_df`` on one of its id columns, salting hot keys."""
        salt_columns = ["film_work_id", link.target_column]
        return lookup_join_by_state(
            self[link], lookup_df, on, how, self.hot_keys(link, on), salt_columns
        )

    def is_unchanged_since(
        self, previous: Catalogue, entities: Sequence[Entity]
    ) -> bool:
        """Check whether the sources of ``entities`` are provably unchanged; false for databases."""
        return all(
            is_same_file_query(self[table], previous[table])
            for table in _get_source_tables(entities)
        )

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Catalogue:
        """Return a catalogue with the given tables replaced."""
        return Catalogue(
            lambda table: overrides[table] if table in overrides else self[table],
            self._hot_keys,
        )

    def where(self, condition: Column) -> Catalogue:
        """Return a catalogue with every table filtered by ``condition``."""
        return Catalogue(lambda table: self[table].where(condition), self._hot_keys)

    def with_packed_ids(self) -> Catalogue:
        """Apply ``pack_id`` to every id column to reduce shuffle size."""

        def pack_id_columns(table: Table) -> DataFrame:
            return self[table].withColumns(
                {name: pack_id(col(name)) for name in table.id_columns}
            )

        return Catalogue(
            pack_id_columns,
            lambda link, column: self.hot_keys(link, f"packed_{column}"),
        )

    def rows_with(self, table: Table, column: str, ids: DataFrame) -> DataFrame:
        """Filter ``table`` to rows whose ``column`` matches an ``id`` in the distinct ``ids``."""
        id_list = None if is_small(self[table]) else collect_ids_if_few(ids, "id")
        return self._rows_naming(table, {column: ids if id_list is None else id_list})

    def narrowed_to(
        self, keys: DataFrame, entities: Sequence[Entity], materializer: Materializer
    ) -> Catalogue:
        """Materialize the rows needed for selected documents of ``entities``, one read per table.

        ``keys`` is a materialized table of their distinct ``(_index, _id)``. Links are copied
        first, and that copy determines which entity rows are read, so a link committed
        concurrently is seen either with both referenced rows or not at all. Copying is skipped
        for small files, and for files where so many rows are needed that the copies would still
        be shuffled. That may only be known after copying the links: few keys can have many links.
        """
        entity_relations = [
            (entity, relation) for entity in entities for relation in relations(entity)
        ]
        if all(is_small(self[relation.link]) for _, relation in entity_relations):
            return self
        tables = _get_source_tables(entities)
        has_many_keys = any(
            should_prefilter(self[rel.link], select_entity_ids(keys, entity))
            for entity, rel in entity_relations
        )
        if has_many_keys and all(is_file_backed(self[table]) for table in tables):
            return self
        root_ids, copies = _ids_by_entity(keys), {}
        for link in dict.fromkeys(relation.link for _, relation in entity_relations):
            ids_by_column = {
                rel.own_column: root_ids[entity]
                for entity, rel in entity_relations
                if rel.link is link
            }
            copies[link] = materializer(self._rows_naming(link, ids_by_column))
        has_many_links = any(
            should_prefilter(self[link], df) for link, df in copies.items()
        )
        if has_many_links and all(is_file_backed(self[table]) for table in tables):
            return self.replacing(copies)._resampled()
        linked_keys = (
            df.select(explode_link_keys(link)) for link, df in copies.items()
        )
        required_keys = (
            union_by_name([keys.select(DOCUMENT_KEY), *linked_keys]).dropna().distinct()
        )
        required_ids = _ids_by_entity(materializer(required_keys))
        for entity in dict.fromkeys(
            [*entities, *(relation.other for _, relation in entity_relations)]
        ):
            copies[entity] = materializer(
                self._rows_naming(entity, {"id": required_ids[entity]})
            )
        return self.replacing(copies)._resampled()

    def restricted_to(self, entity: Entity, ids: DataFrame) -> Catalogue:
        """Restrict to the source rows for the ``entity`` documents whose ``id`` is in ``ids``.

        ``ids`` is read for each table, so it should be a scan or a materialized table. If it is
        too large to broadcast, some unrelated links remain, which avoids shuffling the links.
        """
        ids = ids.select("id")
        left_key, right_key = col("id"), col("wanted")
        if should_prefilter(self[entity], ids):
            # Joining on the packed id pre-partitions the rows for the join with aggregated lists.
            left_key, target_ids = pack_id(left_key), ids.select(
                pack_id(left_key).alias("wanted")
            )
        else:
            target_ids = ids.toDF("wanted")
        entity_df = bloom_prefilter(self[entity], ids, ["id"]).join(
            target_ids, left_key == right_key, "left_semi"
        )
        filtered = {entity: entity_df}
        for link, column, _, _ in relations(entity):
            if should_prefilter(self[link], ids):
                filtered[link] = bloom_prefilter(self[link], ids.toDF(column), [column])
            else:
                filtered[link] = self.join(link, ids.toDF(column), column, "left_semi")
        return self.replacing(filtered)

    def excluding(self, entity: Entity, ids: DataFrame) -> Catalogue:
        """Exclude the ``entity`` rows whose ``id`` is in ``ids``, along with their links."""
        ids = ids.select("id")
        filtered = {entity: self[entity].join(ids, "id", "left_anti")}
        for link, column, _, _ in relations(entity):
            filtered[link] = self.join(link, ids.toDF(column), column, "left_anti")
        return self.replacing(filtered)._resampled()

    def after(self, changes: Catalogue) -> Catalogue:
        """Return the catalogue with the CDC ``changes`` applied in commit order."""
        return self.overlaid(changes.last_changes()._written())

    def before_and_after(self, changes: Catalogue) -> Catalogue:
        """Combine the rows from before and after ``changes``, tagging each with its ``states``."""
        latest = changes.last_changes()._written()

        def merge(table: Table) -> DataFrame:
            hot_keys = (
                self.hot_keys(table, table.key)
                if isinstance(table, Link)
                else NO_HOT_KEYS
            )
            dfs_by_state = {
                BOTH_STATES: bloom_anti_join(
                    self[table], latest[table], table.key, hot_keys
                ),
                BEFORE: bloom_semi_join(
                    self[table], latest[table], table.key, hot_keys
                ),
                AFTER: latest[table].where(~is_delete()).select(self[table].columns),
            }
            return union_by_name(
                df.withColumn(STATES, lit(states))
                for states, df in dfs_by_state.items()
            )

        return Catalogue(
            merge, lambda *args: self.hot_keys(*args) | latest.hot_keys(*args)
        )

    def last_changes(self) -> Catalogue:
        """Deduplicate CDC records, keeping the latest change per key."""
        return Catalogue(
            lambda table: latest_per_key(self[table], table.key, CHANGE_ORDER),
            self._hot_keys,
        )

    def overlaid(self, latest: Catalogue) -> Catalogue:
        """Return the catalogue with each key's ``latest`` change applied as an upsert or delete.

        A table is not shuffled if its changes are small; otherwise only the affected rows are.
        """

        def merge(table: Table) -> DataFrame:
            hot_keys = (
                self.hot_keys(table, table.key)
                if isinstance(table, Link)
                else NO_HOT_KEYS
            )
            upserts = latest[table].where(~is_delete()).select(self[table].columns)
            return bloom_anti_join(
                self[table], latest[table], table.key, hot_keys
            ).unionByName(upserts)

        return Catalogue(
            merge, lambda *args: self.hot_keys(*args) | latest.hot_keys(*args)
        )

    def _rows_naming(self, table: Table, ids_by_column: Mapping[str, Ids]) -> DataFrame:
        """Filter ``table`` to rows where any of the given columns matches one of its ids.

        Lists become ``IN`` predicates that can use a database index; DataFrames are joined.
        """
        df, predicate = self[table], lit(False)
        for column, ids in ids_by_column.items():
            if isinstance(ids, list):
                predicate |= col(column).isin(ids)
                continue
            ids = ids.select(col("id").alias(column))
            flagged_ids = ids.withColumn(f"has_{column}", lit(True))
            hot_keys = self.skew_in(table, column, ids)
            if fits_broadcast(ids):
                # Too few ids for a Bloom prefilter. Broadcast explicitly: if the flag column
                # pushed them over the broadcast threshold, every row would be shuffled.
                flagged_ids = broadcast(flagged_ids)
            elif len(ids_by_column) == 1:
                df = bloom_prefilter(df, flagged_ids, [column])
            df = lookup_join(
                df, flagged_ids, column, "left", hot_keys, salt_by=table.key
            )
            predicate |= isnotnull(f"has_{column}")
        if self._open_where and all(
            isinstance(ids, list) for ids in ids_by_column.values()
        ):
            return self._open_where(table, predicate)
        return df.where(predicate).select(self[table].columns)

    def _written(self) -> Catalogue:
        """Materialize large tables so they are not recomputed by every plan that reads them."""

        def materialize_if_large(table: Table) -> DataFrame:
            return self[table] if is_small(self[table]) else materialize(self[table])

        return Catalogue(materialize_if_large, self._hot_keys)

    def _resampled(self) -> Catalogue:
        """Return the same tables with hot keys resampled from the remaining links."""
        return Catalogue(self.__getitem__)

    def _sample_hot_keys(self, link: Link) -> dict[Key, HotKeys]:
        packed = {
            f"packed_{column}": pack_id(col(column)) for column in link.id_columns
        }
        keys = [*link.id_columns, *packed, link.key]
        return dict(
            zip(keys, find_hot_keys_per_key(self[link].withColumns(packed), keys))
        )


def _get_source_tables(entities: Sequence[Entity]) -> set[Table]:
    """Return the tables that the documents of ``entities`` are built from."""
    all_relations = (rel for entity in entities for rel in relations(entity))
    return {
        *entities,
        *(table for rel in all_relations for table in (rel.link, rel.other)),
    }


def _ids_by_entity(keys: DataFrame) -> dict[Entity, Ids]:
    ids_by_index = collect_ids_if_few_by_group(keys, *DOCUMENT_KEY)
    ids = {entity: ids_by_index.get(entity.index, []) for entity in ENTITIES}
    return {
        entity: select_entity_ids(keys, entity) if id_list is None else id_list
        for entity, id_list in ids.items()
    }


def to_common_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add ``source_table`` and standardize the ``label`` or ``linked_id`` column for a union."""
    df = df.select(source_table_column(table), "*")
    if isinstance(table, Link):
        return df.withColumnRenamed(table.target_column, "linked_id")
    return df.withColumnRenamed(table.label, "label")


def table_path(folder: str, name: str) -> str:
    """Return a table's path in a source folder: a Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read the published table ``<name>`` in ``folder``, falling back to ``<name>.parquet``."""
    published = KeyedTable(spark, f"{folder}/{name}", schema)
    if published.is_new():
        return spark.read.schema(schema).parquet(table_path(folder, name))
    return published.read()


def read_catalogue(spark: SparkSession, folder: str) -> Catalogue:
    """Read the snapshot tables in ``folder``."""
    return Catalogue(lambda table: read_table(spark, folder, table.name, table.schema))


def read_changes(spark: SparkSession, folder: str) -> Catalogue:
    """Read the changes captured since the snapshot. They may be out of order or duplicated."""
    return Catalogue(
        lambda table: read_table(
            spark, folder, table.changes_name, table.changes_schema
        )
    )


def read_final_catalogue(spark: SparkSession, folder: str) -> Catalogue:
    """Read the snapshot with all captured changes applied."""
    return read_catalogue(spark, folder).after(read_changes(spark, folder))
