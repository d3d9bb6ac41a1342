"""Send documents to a search engine in bulk requests, directly from the executors."""

from __future__ import annotations

import base64
import http.client
import json
import urllib.error
import urllib.parse
import urllib.request
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from typing import NamedTuple, Protocol, runtime_checkable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, lit, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from cinefold.folders import COMPRESSION_OPTIONS, ScratchSpace
from cinefold.model import DOCUMENT_KEY
from cinefold.retry import RetryPolicy
from cinefold.session import ship_package
from cinefold.sinks.bulk_files import BULK_SIZE, MAX_BULK_BYTES, bulk_lines

# Limit concurrency: a large cluster runs far more tasks than a search engine can serve at once.
CONNECTIONS = 32

# Maximum actions per task, which bounds how many are resent if its executor is lost.
ACTIONS_PER_TASK = 50_000

# Takes an index name and a request body for that index. It runs on the executors, and
# returns the HTTP status of each action in order, or None if all succeeded.
Sender = Callable[[str, bytes], Sequence[int] | None]

# Task output schema. Each row is an accepted count, a rejected action, or a task-ending outage.
_OUTCOME = pa.schema(
    {
        "_index": pa.string(),
        "accepted": pa.int64(),
        "_id": pa.string(),
        "errors": pa.list_(pa.string()),
        "outage": pa.string(),
    }
)


@runtime_checkable
class SupportsIndexCreation(Protocol):
    """A sender that can also create its target indexes."""

    def has_index(self, index: str) -> bool: ...

    def create_index(self, index: str, mapping: Mapping) -> None: ...


class SinkUnavailable(Exception):
    """Raised by a sender on a transient failure; the request can be retried."""


class SinkRefused(Exception):
    """Raised by a sender when an entire request is rejected with a non-retryable error."""


class DeliveryCounts(NamedTuple):
    """Per-index counts of the actions the search engine accepted and permanently rejected."""

    accepted: Counter[str]
    refused: Counter[str]

    @property
    def sent(self) -> int:
        return self.accepted.total() + self.refused.total()


def create_missing_indexes(
    sender: Sender, mappings: Mapping[str, Mapping], retry: RetryPolicy = RetryPolicy()
) -> None:
    """Create any missing indexes if ``sender`` supports it. Existing indexes are unchanged."""

    def create_if_missing(index: str) -> None:
        if not sender.has_index(index):
            sender.create_index(index, mappings[index])

    if isinstance(sender, SupportsIndexCreation):
        for index in mappings:
            retry.run(partial(create_if_missing, index), transient=_is_unavailable)


def deliver(
    documents: DataFrame,
    sender: Sender,
    retry: RetryPolicy = RetryPolicy(),
    set_aside: Callable[[DataFrame], object] | None = None,
    bulk_size: int = BULK_SIZE,
    max_bytes: int = MAX_BULK_BYTES,
    connections: int = CONNECTIONS,
    per_task: int = ACTIONS_PER_TASK,
) -> DeliveryCounts:
    """Send every ``(_index, _id, _source)`` row; a null ``_source`` deletes the document.

    Actions are first staged to files using the whole cluster, then sent in batches of
    ``connections`` tasks. A plain file scan may include a ``file_name`` column to skip staging,
    provided no file holds more than ``per_task`` rows.

    Each request targets one index and holds at most ``bulk_size`` documents and, unless a single
    document is larger, at most ``max_bytes``. Requests are retried unchanged while the sink is
    unavailable, and ``SinkUnavailable`` is raised once retries are exhausted. A Spark task retry
    resends its documents, which is safe because upserts by id are idempotent.

    Individually rejected documents are passed to ``set_aside`` as ``(_index, _id, errors)`` and
    delivery continues. Without ``set_aside`` they raise ``SinkRefused``.
    """
    spark = documents.sparkSession
    counts = DeliveryCounts(Counter(), Counter())
    ship_package(spark)

    def send_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        actions = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        outcomes = _send_requests(
            _chunk_into_requests(actions, bulk_size, max_bytes), sender, retry
        )
        yield pa.RecordBatch.from_pylist(list(outcomes), _OUTCOME)

    with ScratchSpace(spark) as scratch:
        for batch_df in _iter_batches(documents, scratch, connections, per_task):
            coalesced = batch_df.coalesce(connections)
            outcomes = scratch.keep(
                coalesced.mapInArrow(send_partition, from_arrow_schema(_OUTCOME))
            )
            _record_outcomes(outcomes, counts, set_aside)
    return counts


def _iter_batches(
    documents: DataFrame,
    scratch: ScratchSpace,
    files_per_batch: int,
    rows_per_file: int,
) -> Iterator[DataFrame]:
    """Yield the document keys and encoded ``lines`` in batches of ``files_per_batch`` files."""
    lines = concat(bulk_lines(), lit("\n")).cast("binary").alias("lines")
    if "file_name" in documents.columns:
        row_counts = dict(documents.groupBy("file_name").count().collect())
        if all(count <= rows_per_file for count in row_counts.values()):
            for batch in batched(sorted(row_counts), files_per_batch):
                yield documents.where(col("file_name").isin(*batch)).select(
                    *DOCUMENT_KEY, lines
                )
            return
    encoded = documents.select(*DOCUMENT_KEY, lines)
    folder = scratch.new_path()
    reader = documents.sparkSession.read.schema(encoded.schema)
    encoded.write.options(
        maxRecordsPerFile=rows_per_file, **COMPRESSION_OPTIONS
    ).parquet(folder)
    files = sorted(map(urllib.parse.unquote, reader.parquet(folder).inputFiles()))
    for batch in batched(files, files_per_batch):
        yield reader.parquet(*batch)


def _record_outcomes(
    outcomes: DataFrame,
    counts: DeliveryCounts,
    set_aside: Callable[[DataFrame], object] | None,
) -> None:
    """Add a batch's outcomes to ``counts`` and pass its rejected documents to ``set_aside``."""
    agg_exprs = [zeroifnull(F.sum("accepted")), F.count("errors"), F.max("outage")]
    rejected_before = counts.refused.total()
    for index, accepted, rejected, outage in (
        outcomes.groupBy("_index").agg(*agg_exprs).collect()
    ):
        if outage is not None:
            raise SinkUnavailable(outage)
        counts.accepted[index] += accepted
        counts.refused[index] += rejected
    if counts.refused.total() > rejected_before:
        rejects = outcomes.where(isnotnull("errors")).select(*DOCUMENT_KEY, "errors")
        if set_aside is None:
            raise SinkRefused(f"Documents were refused, such as {rejects.first()}.")
        set_aside(rejects)


def _send_requests(
    requests: Iterable[tuple[str, list[tuple[str, bytes]]]],
    sender: Sender,
    retry: RetryPolicy,
) -> Iterator[dict]:
    """Send requests and yield outcomes. Outages are yielded too, to avoid Spark task retries."""

    def send_once(index: str, body: bytes) -> Sequence[int]:
        statuses = sender(index, body) or ()
        if any(map(_is_retryable_status, statuses)):
            raise SinkUnavailable(
                f"Documents were put off with status {max(statuses)}."
            )
        return statuses

    for index, actions in requests:
        ids, lines = zip(*actions)
        try:
            statuses = retry.run(
                partial(send_once, index, b"".join(lines)), _is_unavailable
            )
        except SinkUnavailable as error:
            yield {"_index": index, "outage": str(error)}
            return
        rejected = [
            pair for pair in zip(ids, statuses) if pair[1] >= http.client.BAD_REQUEST
        ]
        yield {"_index": index, "accepted": len(ids) - len(rejected)}
        for doc_id, status in rejected:
            yield {"_index": index, "_id": doc_id, "errors": [f"status {status}"]}


def _is_unavailable(error: Exception) -> bool:
    return isinstance(error, SinkUnavailable)


def _chunk_into_requests(
    actions: Iterable[tuple[str, str, bytes]], bulk_size: int, max_bytes: int
) -> Iterator[tuple[str, list[tuple[str, bytes]]]]:
    """Chunk a task's actions into bulk requests, buffering one request per index."""
    buffers: dict[str, tuple[list[tuple[str, bytes]], int]] = {}
    for index, doc_id, lines in actions:
        request, size = buffers.get(index, ([], 0))
        if request and (len(request) == bulk_size or size + len(lines) > max_bytes):
            yield index, request
            request, size = [], 0
        request.append((doc_id, lines))
        buffers[index] = (request, size + len(lines))
    for index, (request, _) in buffers.items():
        yield index, request


@dataclass(frozen=True)
class HttpSender:
    """A sender for the ``_bulk`` endpoint of a search engine at ``url``."""

    url: str
    user: str | None = None
    password: str = field(default="", repr=False)
    timeout: float = 60.0

    def __post_init__(self) -> None:
        parsed_url = urllib.parse.urlsplit(self.url)
        if parsed_url.scheme not in ("http", "https") or not parsed_url.hostname:
            raise ValueError(
                "The search url must have the form http(s)://<host>[:<port>]."
            )

    def __call__(self, index: str, body: bytes) -> list[int]:
        response = json.loads(
            self._request("POST", f"{index}/_bulk", body, "application/x-ndjson")
        )
        results = [result for item in response["items"] for result in item.values()]
        # Deleting a missing document returns status 404 but is not an error.
        return [
            result["status"] if "error" in result else http.client.OK
            for result in results
        ]

    def has_index(self, index: str) -> bool:
        try:
            self._request("HEAD", index)
        except SinkRefused as error:
            if error.__cause__.code == http.client.NOT_FOUND:
                return False
            raise
        return True

    def create_index(self, index: str, mapping: Mapping) -> None:
        self._request("PUT", index, json.dumps({"mappings": mapping}).encode())

    def _request(
        self,
        method: str,
        path: str,
        body: bytes | None = None,
        content_type: str = "application/json",
    ) -> bytes:
        url = f"{self.url.rstrip('/')}/{path}"
        request = urllib.request.Request(
            url, body, {"Content-Type": content_type}, method=method
        )
        if self.user:
            token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
            request.add_unredirected_header("Authorization", f"Basic {token}")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.read()
        except urllib.error.HTTPError as error:
            error_class = (
                SinkUnavailable if _is_retryable_status(error.code) else SinkRefused
            )
            raise error_class(f"The search engine answered {error.code}.") from error
        except (OSError, http.client.HTTPException) as error:
            raise SinkUnavailable(
                f"The search engine cannot be reached: {error}"
            ) from error


def _is_retryable_status(status: int) -> bool:
    return (
        status in (http.client.REQUEST_TIMEOUT, http.client.TOO_MANY_REQUESTS)
        or status >= 500
    )
