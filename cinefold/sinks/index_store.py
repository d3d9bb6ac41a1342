"""The index table and the reject table, which are written together."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, when
from pyspark.sql.types import StructType

from cinefold.folders import COMPRESSION_OPTIONS, ScratchSpace
from cinefold.functions.rows import is_in_index, page_owner_id
from cinefold.model import DOCUMENT_KEY, PAGED
from cinefold.operators.combine import union_by_name
from cinefold.operators.validate import is_valid
from cinefold.sinks.delivery import ACTIONS_PER_TASK
from cinefold.tables import KeyedTable

# The sync cycle that wrote a row, and the latest source timestamp that cycle had seen.
CYCLE_METADATA_SCHEMA = "cycle int, as_of timestamp_ntz"

_SCHEMA = (
    "table string, _index string, _id string, _source string, errors array<string>"
)
_DOCUMENTS, _REJECTS = "documents", "rejects"


class IndexStore:
    """Current documents and unresolved rejects, both keyed by ``(_index, _id)``.

    The two tables are partitions of the same batches, so documents are built in a single pass
    without caching, and a batch's documents and rejects become visible atomically.

    ``metadata_schema`` declares lineage columns. If ``order`` names some of them, they determine
    the current version of a key; otherwise the last write wins. If ``page_size`` is set, film
    lists are stored as pages of that length; see ``plans.paging``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        metadata_schema: str = CYCLE_METADATA_SCHEMA,
        order: Sequence[str] = (),
        page_size: int | None = None,
    ):
        self.page_size = page_size
        self._stamp = StructType.fromDDL(metadata_schema).names
        schema = f"{_SCHEMA}, {metadata_schema}"
        key = ["table", *DOCUMENT_KEY]
        self.table = KeyedTable(
            spark, path, schema, key, order, ["table"], rows_per_file=ACTIONS_PER_TASK
        )

    def write(self, actions: DataFrame, remove_invalid: bool = False) -> DataFrame:
        """Apply rows of ``(_index, _id, _source, errors)`` and return the documents written.

        - Empty ``errors``: upsert the full document and clear its reject.
        - Non-empty ``errors``: record a reject; keep the old document unless ``remove_invalid``.
        - Null ``errors``: the source row was deleted, so delete its document and its reject.

        Replacing or deleting a document also deletes, in the same batch, any of its pages that
        are not in ``actions``. Missing ``_source`` and metadata columns default to null. If the
        optional ``is_held`` column says no document is stored, no delete is queued for delivery.
        """
        if self.page_size is None or self.table.is_new():
            return self._apply(actions, remove_invalid)
        with ScratchSpace(self.table.spark, **COMPRESSION_OPTIONS) as scratch:
            actions = scratch.keep(actions)
            stale_pages = self._stale_pages(actions, remove_invalid)
            return self._apply(union_by_name([actions, stale_pages]), remove_invalid)

    def record_refusals(self, rejected: DataFrame) -> None:
        """Record a reject for each ``(_index, _id, errors)``, leaving its document unchanged."""
        self._apply(rejected, remove_invalid=False)

    def documents(self, *metadata_columns: str) -> DataFrame:
        """Read the index table: ``_index``, ``_id``, ``_source`` and ``metadata_columns``."""
        return _select_documents(
            self.table.read(_is_in_table(_DOCUMENTS)), metadata_columns
        )

    def rejects(self, *metadata_columns: str) -> DataFrame:
        """Read the reject table: ``_index``, ``_id``, ``errors`` and ``metadata_columns``."""
        return self.table.read(_is_in_table(_REJECTS)).select(
            *DOCUMENT_KEY, "errors", *metadata_columns
        )

    def changes_after(self, version: int, located: bool = False) -> DataFrame:
        """Return the documents written after ``version``; deletes have a null ``_source``.

        ``located`` adds ``file_name`` where available, so ``deliver`` need not copy the rows.
        """
        changes = self.table.changes_after(version, located)
        return _select_documents(
            changes, [name for name in changes.columns if name == "file_name"]
        )

    def counts_after(self, version: int) -> tuple[Counter[str], Counter[str]]:
        """Count the documents and rejects written after ``version``, per index."""
        counts = {_DOCUMENTS: Counter(), _REJECTS: Counter()}
        upserts = self.table.changes_after(version).where(~col("deleted"))
        for table, index, count in upserts.groupBy("table", "_index").count().collect():
            counts[table][index] = count
        return counts[_DOCUMENTS], counts[_REJECTS]

    def versions(self, *metadata_columns: str) -> DataFrame:
        """Like ``documents``, but return every version still stored. May contain duplicates."""
        return _select_documents(self.table.history(), metadata_columns)

    def compact(self, delivered_version: int = 0) -> None:
        """Compact both tables, retaining tombstones written after ``delivered_version``."""
        is_undelivered = _is_in_table(_DOCUMENTS) & (
            col("written_in") > delivered_version
        )
        self.table.compact(None if self.table.order else is_undelivered)

    def _apply(self, actions: DataFrame, remove_invalid: bool) -> DataFrame:
        deleted = col("errors").isNull()
        valid = ~deleted & is_valid()
        is_document = _is_in_table(_DOCUMENTS)
        missing_columns = {"_source", "is_held", *self._stamp} - set(actions.columns)
        is_stored = coalesce("is_held", lit(True))
        changes = (
            actions.withColumns({name: lit(None) for name in missing_columns})
            .withColumn("table", explode(lit([_DOCUMENTS, _REJECTS])))
            .where(
                ~is_document
                | valid
                | (is_stored & _overwrites_document(remove_invalid))
            )
            .withColumns(
                {
                    "removes": when(is_document, ~valid).otherwise(valid | deleted),
                    "_source": when(is_document & valid, col("_source")),
                }
            )
        )
        return _select_documents(self.table.upsert(changes, deletes=col("removes")))

    def _stale_pages(self, actions: DataFrame, remove_invalid: bool) -> DataFrame:
        """Return the keys of stored pages that ``actions`` invalidates but does not replace."""
        overwrites = actions.where(_overwrites_document(remove_invalid))
        stale = []
        for entity in PAGED:
            owners = overwrites.where(is_in_index(entity)).select(
                col("_id").alias("owner")
            )
            pages = self.table.read(
                _is_in_table(_DOCUMENTS) & (col("_index") == entity.page_index)
            )
            stale.append(
                pages.join(owners, page_owner_id() == col("owner"), "left_semi")
            )
        return (
            union_by_name(stale)
            .select(DOCUMENT_KEY)
            .join(actions, DOCUMENT_KEY, "left_anti")
        )


def _overwrites_document(remove_invalid: bool) -> Column:
    return col("errors").isNull() | is_valid() | lit(remove_invalid)


def _is_in_table(table: str) -> Column:
    return col("table") == table


def _select_documents(df: DataFrame, metadata_columns: Sequence[str] = ()) -> DataFrame:
    return df.where(_is_in_table(_DOCUMENTS)).select(
        *DOCUMENT_KEY, "_source", *metadata_columns
    )
