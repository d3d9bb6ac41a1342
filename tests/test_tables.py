import os
import shutil
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, raise_error

from cinefold.folders import (
    ScratchSpace,
    exists,
    materialize,
    numbered_folders,
    get_checkpoint_dir,
    materialize_once,
)
from cinefold.sinks.index_store import IndexStore
from cinefold.tables import KeyedTable, publish
from tests.catalogues import create_df
from tests.comparing import rows_scanned

SCHEMA = "id string, version int, text string"


def deletes():
    return col("text") == "delete"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_df(spark, list(rows), SCHEMA).coalesce(1)


def read_text_by_id(table):
    return {row.id: row.text for row in table.read().collect()}


def test_upsert_keeps_last_written_row_per_key(spark, work, frame):
    table = KeyedTable(spark, work, SCHEMA, ["id"])
    assert table.is_new() and read_text_by_id(table) == {}
    table.upsert(
        frame(("a", 9, "one"), ("b", 1, "one"), ("c", 1, "one"), (None, 1, "one"))
    )
    batch_df = frame(
        ("a", 1, None), ("b", 2, "delete"), ("d", 1, "two"), (None, 1, "two")
    )
    for _ in range(2):
        assert table.upsert(batch_df, deletes()).count() == 3
        assert read_text_by_id(table) == {
            "a": None,
            "c": "one",
            "d": "two",
            None: "two",
        }
        assert table.read().count() == 4


def test_late_arriving_older_rows_do_not_undo_updates_or_deletes(spark, work, frame):
    table = KeyedTable(spark, work, SCHEMA, ["id"], order=["version"])
    table.upsert(frame(("a", 2, "new"), ("a", 1, "old"), ("b", 2, "delete")), deletes())
    table.compact()
    table.upsert(frame(("a", 1, "old"), ("b", 1, "old"), ("c", 1, "old")))
    assert read_text_by_id(table) == {"a": "new", "c": "old"}


def test_failed_write_leaves_table_unchanged(spark, work, frame):
    table = KeyedTable(spark, work, SCHEMA, ["id"])
    table.upsert(frame(("a", 1, "one")))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            frame(("a", 2, "two")).withColumn("text", raise_error("disk full"))
        )
    assert read_text_by_id(table) == {"a": "one"}
    table.upsert(frame(("b", 1, "one")))
    assert read_text_by_id(table) == {"a": "one", "b": "one"}


def test_uncommitted_batch_files_are_ignored(spark, work, frame):
    table = KeyedTable(spark, work, SCHEMA, ["id"])
    table.upsert(frame(("a", 1, "one")))
    table.upsert(frame(("a", 2, "two")))
    os.remove(f"{work}/era=0/span=0/batch=2/since=2/_SUCCESS")
    assert read_text_by_id(table) == {"a": "one"}


def test_merging_batches_preserves_rows_first_batch_and_existing_readers(
    spark, work, frame
):
    table = KeyedTable(spark, work, SCHEMA, ["id"], max_batches=2)
    table.upsert(frame(("a", 0, "first"), ("b", 0, "first")))
    snapshot_df = table.read()
    table.upsert(frame(("b", 1, "delete")), deletes())
    for version in range(1, 4):
        table.upsert(frame(("a", version, "last"), (f"new{version}", version, "added")))

    assert snapshot_df.first().text == "first"
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())
    assert len(table.superseded_folders()) == 4
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    assert read_text_by_id(table) == {
        "a": "last",
        "new1": "added",
        "new2": "added",
        "new3": "added",
    }


def test_compaction_preserves_change_feed(spark, work, frame):
    table = KeyedTable(spark, work, SCHEMA, ["id"])
    table.upsert(frame(("a", 1, "one"), ("b", 1, "one"), ("c", 1, "one")))
    table.upsert(frame(("a", 2, "two"), ("b", 2, "delete")), deletes())
    for _ in range(2):
        assert {row.id: row.deleted for row in table.changes_after(1).collect()} == {
            "a": 0,
            "b": 1,
        }
        assert table.changes_after(2).isEmpty()
        table.compact()
    table.compact(deletes_needed=col("written_in") > 2)
    assert sorted(row.id for row in table.changes_after(0).collect()) == ["a", "c"]


def test_only_affected_buckets_are_read(spark, work, frame):
    table = KeyedTable(spark, work, SCHEMA, ["id"], bucket_by="id")
    table.upsert(frame(*((f"k{i}", 1, "one") for i in range(200))))
    upserted_df = table.upsert(frame(("k7", 2, "two")))
    (affected_bucket,) = {file.split("/")[-2] for file in upserted_df.inputFiles()}
    bucket_df = table.read_buckets_of(upserted_df)
    for file in table.read().inputFiles():
        if file.split("/")[-2] != affected_bucket:
            os.remove(urlsplit(file).path)
    assert ("k7", 2, "two") in bucket_df.collect() and 1 < bucket_df.count() < 20


@pytest.mark.parametrize(
    ("looked_up_by", "scanned"), [([], 4_000), (["id", "text"], 500)]
)
def test_lookup_columns_enable_file_skipping(strained, work, looked_up_by, scanned):
    df = strained.range(4_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS id", "sha1(string(id)) AS text"
    )
    published_df = publish(df, work, looked_up_by)
    target_row = df.first()
    for column in ("id", "text"):
        matched_df = published_df.where(col(column) == target_row[column])
        assert (
            matched_df.collect() == [target_row] and rows_scanned(matched_df) == scanned
        )


def test_finding_latest_batch_does_not_list_all_batches(
    spark, work, frame, monkeypatch
):
    for batch_id in range(1, 10_200):
        os.makedirs(
            f"{work}/era={batch_id // 10_000}/span={batch_id // 100}/batch={batch_id}"
        )
    table = KeyedTable(spark, work, SCHEMA)
    listed_folders = []

    def spy_numbered_folders(*args):
        listed_folders.extend(result := numbered_folders(*args))
        return result

    table.replace(frame(("a", 1, "one")))
    monkeypatch.setattr("cinefold.tables.numbered_folders", spy_numbered_folders)
    assert read_text_by_id(table) == {"a": "one"} and table.version() == 10_200
    assert len(listed_folders) < 20


def test_published_table_is_plain_parquet_without_extra_columns(spark, work, frame):
    df = frame(("a", 1, "one"))
    assert spark.read.parquet(*publish(df, work).inputFiles()).collect() == df.collect()


def test_index_store_tracks_documents_and_rejects_across_writes(spark, work):
    store = IndexStore(spark, work)

    def write_actions(text, remove_invalid=False, **errors_by_id):
        rows = [
            ("movies", doc_id, text, errors) for doc_id, errors in errors_by_id.items()
        ]
        schema = "_index string, _id string, _source string, errors array<string>"
        store.write(create_df(spark, rows, schema).coalesce(1), remove_invalid)

    def read_state():
        documents = dict(store.documents().select("_id", "_source").collect())
        return documents, dict(store.rejects().select("_id", "errors").collect())

    write_actions("v1", spoilt=[], mended=["title"], gone=[], gone_invalid=["genre"])
    write_actions("v2", spoilt=["title"], mended=[], gone=None, gone_invalid=None)
    assert read_state() == ({"spoilt": "v1", "mended": "v2"}, {"spoilt": ["title"]})
    store.table.compact()
    assert read_state() == ({"spoilt": "v1", "mended": "v2"}, {"spoilt": ["title"]})
    write_actions("v3", remove_invalid=True, spoilt=["genre"])
    assert read_state() == ({"mended": "v2"}, {"spoilt": ["genre"]})


def test_intermediate_tables_use_checkpoint_dir_and_scratch_deletes_only_its_files(
    spark,
):
    materialized_df = materialize(spark.range(3))
    with ScratchSpace(spark) as scratch:
        files = scratch.keep(spark.range(5)).inputFiles()
        assert files and all(exists(spark, file) for file in files)
    assert not any(exists(spark, file) for file in files)
    checkpoint_dir = urlsplit(get_checkpoint_dir(spark)).path
    assert all(
        urlsplit(file).path.startswith(checkpoint_dir)
        for file in [*files, *materialized_df.inputFiles()]
    )
    assert materialized_df.count() == 3


def test_materialize_once_writes_once_and_ignores_incomplete_attempts(
    spark, work, frame
):
    frame(("a", 1, "cut short")).write.parquet(f"{work}/attempt=1")
    os.remove(f"{work}/attempt=1/_SUCCESS")
    for build in (lambda: frame(("a", 2, "whole")), pytest.fail):
        assert materialize_once(spark, work, build).collect() == [("a", 2, "whole")]
    assert numbered_folders(spark, work, "attempt") == [1, 2]


def test_numbered_folders_sorts_numerically_and_ignores_non_matching_names(
    spark, tmp_path
):
    parent = tmp_path / "batch=7"
    for name in ("batch=10", "batch=9", "batch=x", "other=3", "old_batch=4"):
        (parent / name).mkdir(parents=True)
    assert numbered_folders(spark, str(parent), "batch") == [9, 10]
    assert numbered_folders(spark, str(tmp_path / "nowhere"), "batch") == []


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
