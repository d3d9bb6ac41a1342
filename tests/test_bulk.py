import io
import json
import shutil
import urllib.error
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from cinefold.model import INDEXES
from cinefold.plans.cycle import PollingSync
from cinefold.plans.rejects_sql import REJECTED_DOCUMENTS_SQL
from cinefold.plans.sync_sql import BACKFILL_INDEXES_SQL
from cinefold.retry import RetryPolicy
from cinefold.settings import SyncSettings
from cinefold.sinks.bulk_files import read_export, write_export
from cinefold.sinks.delivery import (
    HttpSender,
    SinkRefused,
    SinkUnavailable,
    create_missing_indexes,
    deliver,
)
from cinefold.sinks.mappings import get_validated_mappings
from cinefold.sources.catalogue import read_table
from tests.catalogues import SMALL, day, create_df, write_source
from tests.comparing import assert_same_rows, run_query

BULK_ACTIONS = {"index", "delete"}
NO_BACKOFF = RetryPolicy(first_wait=0)
REJECTS_SCHEMA = "_index string, _id string, errors array<string>"


def parse_bulk(body: bytes) -> list[dict]:
    *lines, remainder = body.decode().split("\n")
    assert remainder == ""
    pairs = zip(lines[::2], lines[1::2], strict=True)
    return [
        {**json.loads(action)["index"], "_source": payload} for action, payload in pairs
    ]


def assert_complete_batches(bodies, source, limited_indexes=INDEXES):
    batches = [parse_bulk(body) for body in bodies]
    assert all(len({action["_index"] for action in batch}) == 1 for batch in batches)
    assert (
        max(len(batch) for batch in batches if batch[0]["_index"] in limited_indexes)
        <= 100
    )
    assert_same_rows(sum(batches, []), run_query(source, BACKFILL_INDEXES_SQL))


class FolderSink:
    """Fake sink that logs attempts to files and fails each request's first ``outages`` attempts."""

    def __init__(self, folder: Path, outages: int = 0):
        self.folder = folder
        self.outages = outages
        self.attempts = 0
        self.taken = set()

    def __call__(self, _index, body):
        self.attempts += 1
        outcome = "refused" if self.attempts % (self.outages + 1) else "accepted"
        (self.folder / f"{uuid.uuid4().hex}.{outcome}").write_bytes(body)
        if outcome == "refused":
            raise SinkUnavailable("busy")

    def take(self):
        """Return sorted ``(action, _id)`` pairs for the actions accepted since the last call."""
        new_paths = set(self.folder.glob("*.accepted")) - self.taken
        self.taken |= new_paths
        lines = [
            json.loads(line)
            for path in new_paths
            for line in path.read_bytes().splitlines()
        ]
        return sorted(
            (action, line[action]["_id"])
            for line in lines
            for action in BULK_ACTIONS & line.keys()
        )

    def bodies(self, outcome):
        return sorted(path.read_bytes() for path in self.folder.glob(f"*.{outcome}"))


def documents(spark, *payloads):
    rows = [("movies", f"f{i}", payload) for i, payload in enumerate(payloads)]
    return create_df(spark, rows, "_index string, _id string, _source string").coalesce(
        1
    )


def test_export_overwrites_previous_export(spark, work):
    write_export(documents(spark, "{}", "{}"), work)
    write_export(documents(spark, '{"v":2}'), work)
    assert [row._source for row in read_export(spark, work).collect()] == ['{"v":2}']


def test_only_movie_files_are_split_by_record_count(spark, work):
    rows = [
        (index, f"k{i}", "x" * 20)
        for index in ("movies", "persons")
        for i in range(500)
    ]
    input_df = create_df(
        spark, rows, "_index string, _id string, _source string"
    ).coalesce(1)
    paths = Path(write_export(input_df, work, file_bytes=25_000)).glob("index=*/part-*")
    assert Counter(path.parent.name for path in paths) == {
        "index=movies": 5,
        "index=persons": 2,
    }


def test_read_export_keeps_action_source_pairs_across_input_splits(spark, work):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "101")
    input_df = documents(
        session, *(json.dumps({"text": "x" * size}) for size in range(0, 300, 13))
    )
    write_export(input_df, work)
    assert_same_rows(read_export(session, work).drop("file_name"), input_df)


def test_delivery_fails_after_seven_attempts(spark, tmp_path):
    sink = FolderSink(tmp_path, outages=7)
    with pytest.raises(SinkUnavailable):
        deliver(documents(spark, "{}"), sink, NO_BACKOFF)
    assert len(sink.bodies("refused")) == 7 and not sink.bodies("accepted")


def test_delivery_limits_concurrent_tasks(spark, tmp_path):
    sink = FolderSink(tmp_path)
    stage_log = tmp_path / "waves"

    def send(index, body):
        with stage_log.open("a") as file:
            print(TaskContext.get().stageId(), file=file)
        sink(index, body)

    assert (
        deliver(documents(spark, *40 * ["{}"]), send, connections=2, per_task=7).sent
        == 40
    )
    assert sorted(len(parse_bulk(body)) for body in sink.bodies("accepted")) == [
        5,
        *5 * [7],
    ]
    assert list(Counter(stage_log.read_text().split()).values()) == [2, 2, 2]


@pytest.mark.parametrize(("per_task", "sizes"), [(7, [4, 6, 6]), (3, [1, *5 * [3]])])
def test_delivery_repartitions_only_when_files_exceed_task_limit(
    spark, tmp_path, per_task, sizes
):
    sink = FolderSink(tmp_path)
    table_path = str(tmp_path / "table")
    documents(spark, *16 * ["{}"]).write.option("maxRecordsPerFile", 6).parquet(
        table_path
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "3")
    input_df = session.read.parquet(table_path).select("*", "_metadata.file_name")
    assert deliver(input_df, sink, connections=2, per_task=per_task).sent == 16
    assert sorted(len(parse_bulk(body)) for body in sink.bodies("accepted")) == sizes


@pytest.mark.parametrize(
    ("statuses", "failure"),
    [
        ([201, 429], SinkUnavailable),
        ([429, 400], SinkUnavailable),
        ([201, 400], SinkRefused),
    ],
)
def test_delivery_raises_if_any_bulk_action_fails(spark, statuses, failure):
    with pytest.raises(failure):
        deliver(
            documents(spark, "{}", "{}"), lambda _index, _body: statuses, NO_BACKOFF
        )


def test_oversized_document_is_sent_intact_in_its_own_request(spark, tmp_path):
    sink = FolderSink(tmp_path)
    large_payload = json.dumps({"text": "x" * 500})
    deliver(documents(spark, "{}", "{}", large_payload, "{}"), sink, max_bytes=200)
    payloads = [
        [action["_source"] for action in parse_bulk(body)]
        for body in sink.bodies("accepted")
    ]
    assert payloads == [["{}", "{}"], [large_payload], ["{}"]]


def test_shrinking_paginated_list_deletes_stale_pages(spark, small, tmp_path, work):
    sink = FolderSink(tmp_path)
    options = {"indexes": ["genres"], "page_size": 1, "sender": sink}
    PollingSync(spark, SyncSettings.under(work, small, **options)).run_cycle()
    assert ("index", "g1/4") in sink.take()

    updates = {
        "genre": [("g1", "Drama", None, day(6)), ("g2", None, None, day(6))],
        "genre_film_work": [("f2", "g1")],
    }
    updated_source = write_source(tmp_path / "edited", {**SMALL, **updates})
    sync = PollingSync(spark, SyncSettings.under(work, updated_source, **options))
    sync.run_cycle()
    deletes = [("delete", f"g1/{page}") for page in (2, 3, 4)]
    assert sink.take() == [*deletes, ("index", "g1"), ("index", "g1/1")]
    pages = sync.index.documents().where("_index = 'genre_pages'").collect()
    assert sorted(row._id for row in pages) == ["g1/1", "g2/1", "g2/2", "g3/1"]


@pytest.fixture
def engine(monkeypatch):
    """Stub ``urlopen`` to record requests and pop canned responses from ``answers``."""

    class FakeEngine:
        requests, answers = [], []

    def fake_urlopen(request, timeout):
        FakeEngine.requests.append(request)
        response = FakeEngine.answers.pop()
        if isinstance(response, Exception):
            raise response
        error_fields = {"error": {"type": "some_exception"}}
        items = [
            {"index": {"status": code, **(error_fields if code > 299 else {})}}
            for code in response
        ]
        return io.BytesIO(json.dumps({"items": items}).encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    return FakeEngine


def test_http_sender_posts_to_bulk_endpoint(engine):
    engine.answers.append([200, 201])
    # The URL and credentials are dummy values.
    HttpSender("https://search.invalid:9200/", "user", "secret")("movies", b"body")
    (request,) = engine.requests
    assert (request.full_url, request.data) == (
        "https://search.invalid:9200/movies/_bulk",
        b"body",
    )
    assert request.get_header("Content-type") == "application/x-ndjson"
    assert request.get_header("Authorization") == "Basic dXNlcjpzZWNyZXQ="


@pytest.mark.parametrize(
    ("answer", "failure"),
    [
        (ConnectionRefusedError(), SinkUnavailable),
        (urllib.error.HTTPError("", 503, "", None, None), SinkUnavailable),
        (urllib.error.HTTPError("", 401, "", None, None), SinkRefused),
    ],
)
def test_http_sender_distinguishes_transient_from_permanent_failures(
    engine, answer, failure
):
    engine.answers.append(answer)
    with pytest.raises(failure):
        HttpSender("http://search.invalid")("movies", b"body")


def test_http_sender_returns_status_of_each_failed_action(engine):
    engine.answers.append([201, 400, 429])
    assert HttpSender("http://search.invalid")("movies", b"body") == [200, 400, 429]


def test_creates_only_missing_indexes_with_their_mappings(engine):
    not_found = urllib.error.HTTPError("", 404, "", None, None)
    engine.answers.extend(reversed([not_found, [], [], []]))
    create_missing_indexes(
        HttpSender("http://search.invalid"), get_validated_mappings()
    )
    calls = [(request.method, request.selector) for request in engine.requests]
    assert calls[:2] == [("HEAD", "/movies"), ("PUT", "/movies")]
    assert calls[2:] == [("HEAD", "/persons"), ("HEAD", "/genres")]
    fields = json.loads(engine.requests[1].data)["mappings"]["properties"]
    assert (fields["id"]["type"], fields["actors"]["type"]) == ("keyword", "nested")
