"""Tests for the table contents that repair and merge jobs persist, beyond their returned rows."""

import json

import pytest
from cinefold.plans.capture import merge_entity_changes, merge_link_changes
from cinefold.plans.documents import build_all_actions
from cinefold.plans.stored import CompactedLog, validate_stored_documents
from cinefold.plans.stored_sql import UPSERT_BY_ID_SQL
from cinefold.settings import index_folder
from cinefold.sinks.index_store import IndexStore
from cinefold.sources.catalogue import read_catalogue, read_final_catalogue, read_table
from cinefold.sources.handover import read_index_log
from tests.catalogues import add_file, day
from tests.comparing import assert_same_rows, run_query


@pytest.fixture
def index(spark, work):
    return IndexStore(spark, index_folder(work))


@pytest.fixture
def logged(small):
    """The small catalogue with four stored documents: valid, invalid, orphaned, unknown index."""
    keys = [("movies", "f1"), ("movies", "f3"), ("movies", "f9"), ("old", "f8")]
    add_file(
        small, "index_log", [(i, day(1), *key, "old") for i, key in enumerate(keys)]
    )
    return small


def ids(df):
    return sorted(row._id for row in df.collect())


def test_merges_are_idempotent_and_produce_a_readable_catalogue(spark, awkward, work):
    for merge in 2 * [merge_entity_changes, merge_link_changes]:
        merge(spark, awkward, work)
    merged = read_catalogue(spark, work)
    expected = read_final_catalogue(spark, awkward)
    assert_same_rows(build_all_actions(merged), build_all_actions(expected))


def test_merging_overlapping_action_batches_matches_single_upsert(spark, awkward, work):
    actions_df = read_index_log(spark, awkward)
    table = CompactedLog(spark, work)
    for batch_filter in ("action_id >= 100", "action_id < 200", "action_id < 200"):
        table.merge(actions_df.where(batch_filter))
    assert_same_rows(table.read(), run_query(awkward, UPSERT_BY_ID_SQL))


def test_invalid_documents_are_quarantined_with_raw_json(spark, small, work):
    # Synthetic stored documents.
    docs = {
        "good": '{"id":"g","name":""}',
        "cut": '{"id":',
        "typed": '{"id":1,"films":null}',
    }
    add_file(
        small,
        "index_log",
        [(i, day(1), "genres", *item) for i, item in enumerate(docs.items())],
    )
    validate_stored_documents(spark, small, work)
    quarantine_df = read_table(
        spark, work, "quarantine", "_id string, errors array<string>, _source string"
    )
    assert sorted(map(tuple, quarantine_df.collect())) == [
        ("cut", ["_source"], docs["cut"]),
        ("typed", ["films", "id", "name"], docs["typed"]),
    ]
