"""Sync settings, validated before any data is read or written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Any

from cinefold.model import ENTITIES, INDEXES
from cinefold.retry import RetryPolicy
from cinefold.sinks.delivery import CONNECTIONS, HttpSender, Sender
from cinefold.sources.database import Database


@dataclass(frozen=True)
class SyncSettings:
    """Source, sink and polling configuration for a sync.

    source: a folder of catalogue tables, or a database.
    index: the folder of the index and reject tables.
    state: the folder of the cursor table.
    start_at: cursors by table name, used until some are saved. A table with none gets a full load.
    indexes: the indexes to maintain.
    lookback: how far before its cursor a poll starts, to catch late-committed rows.
    cascade_titles: also rebuild the persons and genres of a changed film, which embed its title.
    page_size: paginate film lists with this many entries per page; see ``plans.paging``.
    poll_interval: how often the service starts a cycle.
    sender: where to deliver each cycle's documents in addition to the index table.
    sender_connections: the maximum number of tasks sending concurrently.
    retry: the retry policy for outages within a cycle. A database source has its own policy.
    """

    source: str | Database
    index: str
    state: str
    start_at: Mapping[str, datetime] = field(default_factory=dict)
    indexes: Sequence[str] = tuple(INDEXES)
    lookback: timedelta = timedelta(0)
    cascade_titles: bool = False
    page_size: int | None = None
    poll_interval: timedelta = timedelta(seconds=1)
    sender: Sender | None = None
    sender_connections: int = CONNECTIONS
    retry: RetryPolicy = RetryPolicy()

    def __post_init__(self) -> None:
        if not (self.source and self.index and self.state):
            raise ValueError("source, index and state must all be given.")
        outer, inner = sorted(
            f"{folder.rstrip('/')}/" for folder in (self.index, self.state)
        )
        if inner.startswith(outer):
            raise ValueError("index and state must be separate folders.")
        if not self.start_at.keys() <= {entity.name for entity in ENTITIES}:
            raise ValueError("start_at may name only the polled tables.")
        if any(cursor.tzinfo for cursor in self.start_at.values()):
            raise ValueError("Cursors have no time zone.")
        if not self.indexes or not set(self.indexes) <= set(INDEXES):
            raise ValueError(f"indexes must name some of {', '.join(INDEXES)}.")
        if self.lookback < timedelta(0):
            raise ValueError("lookback must not be negative.")
        if self.page_size is not None and self.page_size < 1:
            raise ValueError("page_size must be at least 1.")
        if self.sender_connections < 1:
            raise ValueError("sender_connections must be at least 1.")
        if self.poll_interval <= timedelta(0):
            raise ValueError("poll_interval must be positive.")

    @classmethod
    def under(cls, work: str, source: str | Database, **options: Any) -> SyncSettings:
        """Create settings that store the index and the cursors in subfolders of ``work``."""
        return cls(
            source, index=index_folder(work), state=state_folder(work), **options
        )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> SyncSettings:
        """Create settings from parsed JSON. Durations are in seconds; unknown keys are rejected."""
        options = dict(config)
        try:
            if isinstance(options.get("source"), Mapping):
                db_options = dict(options["source"])
                retry = RetryPolicy(**db_options.pop("retry", {}))
                options["source"] = Database(**db_options, retry=retry)
            if options.get("sender") is not None:
                options["sender"] = HttpSender(**options["sender"])
            options["retry"] = RetryPolicy(**options.get("retry", {}))
            cursors = dict(options.get("start_at", {}))
            options["start_at"] = {
                name: datetime.fromisoformat(cursors[name]) for name in cursors
            }
            for duration_key in options.keys() & {"lookback", "poll_interval"}:
                options[duration_key] = timedelta(seconds=options[duration_key])
            return cls(**options)
        except TypeError as error:
            raise ValueError(f"Bad settings: {error}") from error


def index_folder(work: str) -> str:
    return f"{work}/index"


def state_folder(work: str) -> str:
    return f"{work}/cursors"
