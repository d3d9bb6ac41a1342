"""The polling sync cycle: detect changes, rebuild and write documents, then advance the cursors."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, bit_xor, count, explode, lit, xxhash64

from cinefold.folders import COMPRESSION_OPTIONS, Materializer, ScratchSpace, exists
from cinefold.functions.times import timestamp_literal
from cinefold.model import ENTITIES, FILM, Entity, relations
from cinefold.operators.combine import union_by_name
from cinefold.plans.actions import (
    build_entity_actions,
    build_actions_with_years,
    rebuild_actions,
)
from cinefold.plans.polling import (
    PendingRanges,
    TimestampRange,
    find_stale_keys_with_years,
    find_stale_keys,
)
from cinefold.retry import Result
from cinefold.settings import SyncSettings
from cinefold.sinks.cursor_table import Cursor, CursorTable, Subscription
from cinefold.sinks.delivery import SinkUnavailable
from cinefold.sinks.generations import IndexGenerations, generation_folder
from cinefold.sinks.index_store import IndexStore
from cinefold.sinks.outbox import Outbox
from cinefold.sources.catalogue import Catalogue, SourceUnavailable, read_catalogue
from cinefold.sources.database import Database, is_database_error, read_database

logger = logging.getLogger(__name__)

Cursors = dict[Subscription, Cursor]


class IndexCounts(NamedTuple):
    """Counts of valid and invalid documents and search engine responses for one index and cycle."""

    written: int = 0
    rejected: int = 0
    accepted: int = 0
    refused: int = 0


class _IndexedBatch(NamedTuple):
    """A written batch's generation, table version, and document and reject counts by index."""

    generation: int
    version: int
    counts: tuple[Counter[str], Counter[str]]


def is_outage(error: Exception) -> bool:
    """Return whether ``error`` means the source or the search engine is temporarily unavailable."""
    return isinstance(error, SinkUnavailable) or _is_source_outage(error)


class PollingSync:
    """Incrementally syncs indexes by polling ``updated_at``. All durable state is in its tables.

    Each index has its own cursor for each table it polls, so indexes can run at different times.
    A cursor is the high-water mark of the timestamps read, never wall-clock time. Polling cannot
    detect deletes or link-only changes, and a document that becomes invalid keeps its previous
    version.

    Every cycle writes to the currently live index generation. Each generation has its own
    cursors, so after a rebuild or rollback it catches up from its own position.

    If given, ``open_catalogue`` is called once per attempt instead of reading ``settings.source``.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: SyncSettings,
        open_catalogue: Callable[[], Catalogue] | None = None,
    ):
        if isinstance(settings.source, str) and not exists(spark, settings.source):
            raise FileNotFoundError(
                f"The source folder {settings.source} does not exist."
            )
        self.spark = spark
        self.settings = settings
        self.generations = IndexGenerations(spark, settings.index, settings.page_size)
        self.outbox = Outbox(spark, settings)
        read_source = (
            read_database if isinstance(settings.source, Database) else read_catalogue
        )
        self.open_catalogue = open_catalogue or partial(
            read_source, spark, settings.source
        )
        self._uncommitted: tuple[_IndexedBatch, Catalogue, Cursors] | None = None
        self._polled = {
            Subscription(target.index, source.name): (target, source)
            for target in ENTITIES
            if target.index in settings.indexes
            for source in self._sources_of(target)
        }

    @property
    def index(self) -> IndexStore:
        """The index and reject tables of the live generation."""
        return self.generations.live_store()

    @property
    def cursors(self) -> CursorTable:
        """The cursor table of the live generation."""
        return self._cursor_table(self.generations.live())

    def last_cycle(self) -> int:
        """Return the last committed cycle number, or 0 if there is none."""
        return self._last_cycle(self._saved(self.generations.live()))

    def run_cycle(self, cycle: int | None = None) -> dict[str, IndexCounts]:
        """Index the changes since the saved cursors and return counts by index (empty if idle).

        ``cycle`` is recorded on the written rows and defaults to the next number; a cycle that is
        already committed is skipped.

        Failures propagate without advancing the cursors, so the next call covers the same changes;
        outages are first retried with backoff. If the documents were written and nothing has
        changed since, that call delivers them as they are, with their original cycle number.
        """
        if cycle is not None and cycle <= self.last_cycle():
            return {}
        return self.poll(cycle or 1, skip_unchanged=False)

    def poll(self, min_cycle: int, skip_unchanged: bool) -> dict[str, IndexCounts]:
        """Run a cycle like ``run_cycle``, using the next number that is at least ``min_cycle``.

        With a lookback, every poll rereads the latest rows in the overlap window.
        ``skip_unchanged`` skips the cycle if it finds only those rows and they are unchanged since
        the last cycle.
        """
        return self._retrying(partial(self._attempt_cycle, min_cycle, skip_unchanged))

    def catch_up_by_year(self) -> None:
        """Run one cycle per year with pending changes, oldest first, ignoring null timestamps.

        Stale keys and their documents are computed once for all years. The cursors advance over a
        snapshot of the timestamps, so concurrent updates are left for a later cycle.
        """
        self._retrying(self._attempt_catch_up)

    def skip_pending(self) -> DataFrame:
        """Advance the cursors past pending changes without indexing them; return the cursors."""
        generation = self.generations.live()
        saved = self._saved(generation)
        cursors = self._advanced(
            self.open_catalogue(), saved, self._last_cycle(saved) + 1
        )
        return self._cursor_table(generation).save(saved | cursors)

    def deliver_index(self, resend_all: bool = False) -> int:
        """Send undelivered actions (or all, if ``resend_all``) and return the number sent."""
        return self.outbox.deliver(resend_all).sent

    def _attempt_cycle(
        self, min_cycle: int, skip_unchanged: bool
    ) -> dict[str, IndexCounts]:
        generation = self.generations.live()
        saved = self._saved(generation)
        catalogue = self.open_catalogue()
        # Compute cursors before building documents, so concurrently updated rows are read again.
        cursors = self._advanced(
            catalogue, saved, max(min_cycle, self._last_cycle(saved) + 1)
        )
        pending = self._pending(cursors)
        if not pending or (skip_unchanged and _is_up_to_date(saved, cursors)):
            return {}
        batch = self._already_indexed(generation, catalogue, cursors)
        if batch is None:
            with ScratchSpace(self.spark, **COMPRESSION_OPTIONS) as scratch:
                actions = self._actions(catalogue, pending, scratch.keep)
                batch = self._write(generation, actions, cursors)
        self._uncommitted = batch, catalogue, cursors
        counts_by_index = self._commit(batch, saved, cursors)
        self._uncommitted = None
        return counts_by_index

    def _already_indexed(
        self, generation: int, catalogue: Catalogue, cursors: Cursors
    ) -> _IndexedBatch | None:
        """Return a failed cycle's batch if it is the latest and a rebuild would be identical."""
        if self._uncommitted is None:
            return None
        batch, batch_catalogue, batch_cursors = self._uncommitted
        cycle = self._last_cycle(cursors)
        version = self.index.table.version()
        is_current = (
            (batch.generation, batch.version) == (generation, version)
            and cursors
            == {
                key: replace(cursor, cycle=cycle)
                for key, cursor in batch_cursors.items()
            }
            and catalogue.is_unchanged_since(batch_catalogue, [*self._pending(cursors)])
        )
        return batch if is_current else None

    def _attempt_catch_up(self) -> None:
        generation = self.generations.live()
        page_size = self.settings.page_size
        saved = self._saved(generation)
        catalogue = self.open_catalogue()
        with ScratchSpace(self.spark, **COMPRESSION_OPTIONS) as scratch:
            timestamps = Catalogue(
                lambda table: scratch.keep(
                    catalogue[table]["id", "updated_at"].dropna()
                )
            )
            if not (pending := self._pending(self._advanced(timestamps, saved, 0))):
                return
            backlog = scratch.keep(
                find_stale_keys_with_years(catalogue, timestamps, pending)
            )
            subset = catalogue.narrowed_to(backlog, [*pending], scratch.keep)
            all_actions = scratch.keep(
                union_by_name(
                    build_actions_with_years(
                        subset, backlog, target, scratch.keep, page_size
                    )
                    for target in pending
                )
            )
            for (year,) in sorted(
                backlog.select(explode("years")).distinct().collect()
            ):
                year_end = datetime.max.replace(year=year)
                cursors = self._advanced(
                    timestamps, saved, self._last_cycle(saved) + 1, year_end
                )
                actions = all_actions.where(array_contains("years", year)).drop("years")
                self._commit(self._write(generation, actions, cursors), saved, cursors)
                saved |= cursors

    def _actions(
        self, catalogue: Catalogue, pending: PendingRanges, materialize: Materializer
    ) -> DataFrame:
        """Build all documents for indexes without a cursor, and only stale ones for the rest."""
        page_size = self.settings.page_size
        action_dfs = []
        incremental_ranges = {}
        for target, ranges in pending.items():
            if target in ranges and ranges[target].is_everything:
                action_dfs.append(
                    build_entity_actions(catalogue, target, materialize, page_size)
                )
            else:
                incremental_ranges[target] = ranges
        if incremental_ranges:
            keys = find_stale_keys(catalogue, incremental_ranges, materialize)
            action_dfs.append(
                rebuild_actions(
                    catalogue, keys, materialize, page_size, [*incremental_ranges]
                )
            )
        return union_by_name(action_dfs)

    def _write(
        self, generation: int, actions: DataFrame, cursors: Cursors
    ) -> _IndexedBatch:
        index = self.generations.store(generation)
        cycle = self._last_cycle(cursors)
        as_of = timestamp_literal(
            _max_timestamp(cursor.high_water for cursor in cursors.values())
        )
        version = index.table.version()
        index.write(actions.withColumns({"cycle": lit(cycle), "as_of": as_of}))
        return _IndexedBatch(
            generation, index.table.version(), index.counts_after(version)
        )

    def _commit(
        self, batch: _IndexedBatch, saved: Cursors, cursors: Cursors
    ) -> dict[str, IndexCounts]:
        generation = batch.generation
        write_counts = batch.counts
        cycle = self._last_cycle(cursors)
        delivery_counts = (
            self.outbox.deliver() if self.settings.sender else (Counter(), Counter())
        )
        self._cursor_table(generation).save(saved | cursors)

        names = dict.fromkeys([*self.settings.indexes, *write_counts[0]])
        counts_by_index = {
            name: IndexCounts(
                *(counter[name] for counter in (*write_counts, *delivery_counts))
            )
            for name in names
        }
        for name, counts in counts_by_index.items():
            message = "Cycle %d, %s: %d written, %d rejected; %d accepted, %d refused."
            logger.info(message, cycle, name, *counts)
        return counts_by_index

    def _advanced(
        self,
        catalogue: Catalogue,
        saved: Cursors,
        cycle: int,
        until: datetime | None = None,
    ) -> Cursors:
        """Compute the cursors to commit once the pending changes are indexed."""
        stats = self._measure(catalogue, saved, until, count("*"), F.max("updated_at"))
        cursors = {}
        for key, (changed_count, max_updated_at) in stats.items():
            previous = saved[key].high_water
            cursors[key] = Cursor(
                _max_timestamp([previous, max_updated_at]),
                previous,
                changed_count,
                cycle,
            )
        if self.settings.lookback:
            digest = xxhash64(count("*"), bit_xor(xxhash64("*"))).alias("digest")
            for key, (overlap_digest,) in self._measure(
                catalogue, cursors, until, digest
            ).items():
                cursors[key] = replace(cursors[key], overlap=overlap_digest)
        return cursors

    def _measure(
        self,
        catalogue: Catalogue,
        cursors: Cursors,
        until: datetime | None,
        *aggregates: Column,
    ) -> dict[Subscription, tuple]:
        """Aggregate the rows that each subscription would read starting from ``cursors``."""
        ranges = {
            key: (source, self._after(cursors[key].high_water, until))
            for key, (_, source) in self._polled.items()
        }
        # Indexes with the same cursor position in a table share a single scan.
        scans = list(dict.fromkeys(ranges.values()))
        aggregated = union_by_name(
            catalogue[source]
            .where(time_range.holds())
            .agg(lit(scan_id).alias("scan"), *aggregates)
            for scan_id, (source, time_range) in enumerate(scans)
        )
        stats_by_scan = {scans[row.scan]: row[1:] for row in aggregated.collect()}
        return {key: stats_by_scan[scan] for key, scan in ranges.items()}

    def _pending(self, cursors: Cursors) -> PendingRanges:
        pending = {}
        for key, (target, source) in self._polled.items():
            if cursors[key].changed:
                pending.setdefault(target, {})[source] = self._after(
                    cursors[key].previous
                )
        return pending

    def _after(
        self, cursor: datetime | None, until: datetime | None = None
    ) -> TimestampRange:
        return TimestampRange(cursor and cursor - self.settings.lookback, until)

    def _saved(self, generation: int) -> Cursors:
        """Load the saved cursors, using the initial position for subscriptions without one."""
        saved = self._cursor_table(generation).load()
        if self._polled.keys() <= saved.keys():
            return saved
        start_times = (
            self.generations.built_up_to(generation)
            if generation
            else self.settings.start_at
        )
        return {
            key: Cursor(start_times.get(key.source)) for key in self._polled
        } | saved

    def _cursor_table(self, generation: int) -> CursorTable:
        return CursorTable(
            self.spark, generation_folder(self.settings.state, generation)
        )

    def _sources_of(self, target: Entity) -> list[Entity]:
        if target is FILM or self.settings.cascade_titles:
            return [target, *(relation.other for relation in relations(target))]
        return [target]

    def _last_cycle(self, cursors: Cursors) -> int:
        return max(cursors[key].cycle for key in self._polled)

    def _retrying(self, operation: Callable[[], Result]) -> Result:
        source = self.settings.source
        retry_policy = (
            source.retry if isinstance(source, Database) else self.settings.retry
        )
        return retry_policy.run(operation, transient=_is_source_outage)


def _is_source_outage(error: Exception) -> bool:
    return isinstance(error, SourceUnavailable) or is_database_error(error)


def _max_timestamp(timestamps: Iterable[datetime | None]) -> datetime | None:
    return max(filter(None, timestamps), default=None)


def _is_up_to_date(saved: Mapping[Subscription, Cursor], cursors: Cursors) -> bool:
    """Return whether every cursor's high-water mark and overlap digest match the saved values."""
    return all(
        cursor.overlap is not None
        and (cursor.high_water, cursor.overlap)
        == (saved[key].high_water, saved[key].overlap)
        for key, cursor in cursors.items()
    )
