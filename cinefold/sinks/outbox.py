"""Outbox for index table changes not yet delivered to the search engine."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cinefold.model import DOCUMENT_KEY
from cinefold.operators.combine import union_by_name
from cinefold.settings import SyncSettings
from cinefold.sinks.delivery import DeliveryCounts, create_missing_indexes, deliver
from cinefold.sinks.generations import IndexGenerations
from cinefold.sinks.mappings import get_validated_mappings
from cinefold.tables import KeyedTable, create_single_row_df


class DeliveryOffset(NamedTuple):
    """The generation and index table version up to which all changes have been delivered."""

    generation: int = 0
    version: int = 0


class Outbox:
    """Delivers changes from one committed offset shared by cycles, repair jobs and streams."""

    def __init__(self, spark: SparkSession, settings: SyncSettings):
        self._settings = settings
        self._generations = IndexGenerations(spark, settings.index, settings.page_size)
        self._indexes_exist = False
        offset_schema = "generation int, version long"
        self.table = KeyedTable(spark, f"{settings.state}/delivered", offset_schema)

    def deliver(self, resend_all: bool = False) -> DeliveryCounts:
        """Send each key upserted or deleted since the last offset once, then commit the new offset.

        Missing indexes are created first. A document that the engine rejects goes to the reject
        table and is not resent until it is rewritten.
        """
        settings = self._settings
        generation = self._generations.live()
        index = self._generations.store(generation)
        committed = self._position()
        latest = DeliveryOffset(generation, index.table.version())
        if committed == latest and not resend_all:
            return DeliveryCounts(Counter(), Counter())
        if not self._indexes_exist:
            mappings = get_validated_mappings(paged=settings.page_size is not None)
            create_missing_indexes(settings.sender, mappings, settings.retry)
            self._indexes_exist = True
        counts = deliver(
            self._pending(
                generation, committed._replace(version=0) if resend_all else committed
            ),
            settings.sender,
            settings.retry,
            set_aside=index.record_refusals,
            connections=settings.sender_connections,
        )
        fields = (lit(value).alias(name) for name, value in latest._asdict().items())
        self.table.replace(create_single_row_df(self.table.spark, *fields))
        return counts

    def compact_index(self) -> None:
        """Compact the live index table without affecting which changes are pending."""
        generation = self._generations.live()
        committed = self._position()
        delivered_version = (
            committed.version if committed.generation == generation else 0
        )
        self._generations.store(generation).compact(delivered_version)

    def _position(self) -> DeliveryOffset:
        return (
            DeliveryOffset()
            if self.table.is_new()
            else DeliveryOffset(*self.table.read().first())
        )

    def _pending(self, generation: int, offset: DeliveryOffset) -> DataFrame:
        """Return changes since ``offset``; after a switch, all documents plus stale-key deletes."""
        index = self._generations.store(generation)
        if offset.generation == generation:
            return index.changes_after(offset.version, located=True)
        old_keys = (
            self._generations.store(offset.generation)
            .changes_after(0)
            .select(DOCUMENT_KEY)
        )
        documents = index.documents()
        return union_by_name(
            [documents, old_keys.join(documents, DOCUMENT_KEY, "left_anti")]
        )
