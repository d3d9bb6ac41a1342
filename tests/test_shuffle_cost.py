"""Tests for shuffle and write volume when tables and their changes are too large to broadcast."""

import random
import shutil
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha2, struct, when, xxhash64

from cinefold.folders import materialize
from cinefold.functions.ids import pack_id, unpack_id
from cinefold.functions.rows import document_key, select_entity_ids
from cinefold.model import CREDIT, FILM, GENRE, PERSON, TAG
from cinefold.operators.nest import collect_sorted_arrays
from cinefold.operators.sizing import SMALL_TABLE_BYTES
from cinefold.operators.skew import NO_HOT_KEYS, find_hot_keys
from cinefold.plans.acceptance import acceptance_report
from cinefold.plans.actions import rebuild_actions
from cinefold.plans.capacity import sync_run_report
from cinefold.plans.capacity_sql import SYNC_RUN_REPORT_SQL
from cinefold.plans.cycle import PollingSync
from cinefold.plans.documents import build_actions, build_all_actions, valid_documents
from cinefold.plans.paging import build_paged_actions
from cinefold.settings import SyncSettings
from cinefold.sources.catalogue import read_catalogue, read_final_catalogue
from cinefold.tables import KeyedTable
from tests.catalogues import add_file, day, create_df, write_source
from tests.comparing import assert_same_rows, run_query, collect_records
from tests.costs import measured, session_with_low_broadcast_threshold

FILMS, CREDITS = 300, 9_000
DESCRIPTION_BYTES = FILMS * 4_000


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """A synthetic catalogue with large casts and person update times spread over three years."""
    rng = random.Random(3)
    ids = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(2 * FILMS)]
    films, persons = ids[:FILMS], ids[FILMS:]
    casts = {film: rng.sample(persons, CREDITS // FILMS) for film in films}
    credits = [(film, person, "actor") for film in films for person in casts[film]]
    timestamps = [day(1).replace(year=2021 + i % 3) for i in range(FILMS)]
    tables = {
        "film_work": [
            (film, "Film", rng.randbytes(2_000).hex(), 5.0, day(1)) for film in films
        ],
        "person": [
            (person, "Ann", updated_at)
            for person, updated_at in zip(persons, timestamps)
        ],
        "genre": [("g", "Drama", None, day(1))],
        "person_film_work": [*credits, (None, None, None)],
        "genre_film_work": [(film, "g") for film in films],
        "person_film_work_changes": [
            (1, day(2), "delete", *credits[0]),
            (2, day(2), "delete", None, None, None),
            (3, day(2), "insert", films[1], persons[1], "writer"),
        ],
    }
    return write_source(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture
def renamed(crowded, tmp_path) -> str:
    """A copy of the ``crowded`` catalogue with synthetic CDC updates that rename every person."""
    source = str(shutil.copytree(crowded, tmp_path / "renamed"))
    persons = enumerate(run_query(crowded, "SELECT id FROM person"))
    renames = [(i, day(2), "update", row["id"], "Bea", day(2)) for i, row in persons]
    add_file(source, "person_changes", renames)
    return source


def test_backfill_aggregates_links_once_for_all_years(spark, crowded, work):
    sync = PollingSync(
        session_with_low_broadcast_threshold(spark),
        SyncSettings.under(work, crowded, indexes=["movies"]),
    )
    with measured(spark) as metrics:
        sync.catch_up_by_year()
    assert sync.index.versions().count() == 3 * FILMS
    assert metrics["rows_shuffled"] < 4 * CREDITS


def test_backfill_writes_pages_with_parent_documents(spark, small, work):
    yearly_sync, full_sync = (
        PollingSync(
            spark,
            SyncSettings.under(
                f"{work}/{name}", small, indexes=["genres"], page_size=1
            ),
        )
        for name in ("sliced", "whole")
    )
    yearly_sync.catch_up_by_year()
    full_sync.run_cycle()
    assert_same_rows(yearly_sync.index.documents(), full_sync.index.documents())


@pytest.mark.parametrize("order", [(), ("rank",)])
def test_large_batches_are_merged_without_shuffling_their_values(spark, work, order):
    session = session_with_low_broadcast_threshold(spark)
    table = KeyedTable(session, work, "id long, rank int, text string", ["id"], order)
    text = concat(*(sha2(concat(col("id"), lit(f"/{i}")), 512) for i in range(8)))

    def make_batch(rank, *bounds):
        return session.range(*bounds, 2).select(
            "id", lit(rank).alias("rank"), text.alias("text")
        )

    table.upsert(make_batch(2, 0, 10_000, 1))
    table.upsert(make_batch(3, 0, 12_000, 3), deletes=col("id") % 2 == 0)
    table.upsert(make_batch(1, 0, 12_000, 5))
    expected = dict.fromkeys(range(10_000), 2)
    expected |= {key: 3 if key % 2 else None for key in range(0, 12_000, 3)}
    last_batch = dict.fromkeys(range(0, 12_000, 5), 1)
    expected = last_batch | expected if order else expected | last_batch
    with measured(spark) as metrics:
        actual = table.read().collect()
    assert sorted(row[:2] for row in actual) == sorted(
        row for row in expected.items() if row[1]
    )
    assert metrics["bytes_shuffled"] < sum(len(row.text) for row in actual) / 10


def test_applying_changes_shuffles_only_affected_rows(spark, crowded):
    with measured(spark) as metrics:
        credits = read_final_catalogue(
            session_with_low_broadcast_threshold(spark), crowded
        )[CREDIT].collect()
    assert len(credits) == CREDITS
    assert sorted(credits) == sorted(
        read_final_catalogue(spark, crowded)[CREDIT].collect()
    )
    assert metrics["rows_shuffled"] < CREDITS / 10


def test_rebuild_shuffles_only_links_of_selected_documents(spark, crowded):
    catalogue = read_catalogue(session_with_low_broadcast_threshold(spark), crowded)
    id_filter = col("_id").startswith("a")
    keys_df = materialize(catalogue[FILM].select(document_key(FILM)).where(id_filter))
    with measured(spark) as metrics:
        rebuilt = rebuild_actions(
            catalogue, keys_df, materialize, entities=[FILM]
        ).collect()
    expected = (
        build_actions(read_catalogue(spark, crowded), FILM).where(id_filter).collect()
    )
    assert expected and sorted(rebuilt) == sorted(expected)
    assert metrics["rows_shuffled"] < CREDITS / 3


def test_salting_a_hot_key_does_not_shuffle_other_keys_twice(spark):
    key = when(col("id") >= 500, col("id") % 2_000).alias("key")
    df = (
        session_with_low_broadcast_threshold(spark, hot_key_rows=100)
        .range(0, 10_000, 1, 2)
        .select("id", key)
    )
    hot_keys = find_hot_keys(df, "key")
    with measured(spark) as baseline:
        expected = dict(
            collect_sorted_arrays(df, "key", NO_HOT_KEYS, "id", ids=col("id")).collect()
        )
    with measured(spark) as metrics:
        actual = dict(
            collect_sorted_arrays(df, "key", hot_keys, "id", ids=col("id")).collect()
        )
    assert hot_keys and actual == expected
    assert metrics["rows_shuffled"] < 1.1 * baseline["rows_shuffled"]


def test_packed_ids_round_trip_without_collisions(spark):
    uuid_str = "61616161-6161-6161-6161-61616161616a"
    ids = [
        uuid_str,
        uuid_str.upper(),
        f"{uuid_str}\n",
        uuid_str.replace("-", ""),
        None,
        "",
        "é" * 8,
    ]
    ids += ["a" * 15, "a" * 15 + "j", "a" * 15 + "\0", "a" * 15 + "j\0"]
    df = create_df(spark, [(raw_id,) for raw_id in ids], "id string")
    packed = pack_id(col("id"))
    actual = df.select("id", F.hex(packed), unpack_id(packed)).collect()
    assert len({row[1] for row in actual}) == len(ids)
    assert all(row[2] == row.id for row in actual)


def test_large_link_tables_are_aggregated_with_packed_ids(spark, crowded):
    string_id_session = session_with_low_broadcast_threshold(spark)
    string_id_session.conf.set(SMALL_TABLE_BYTES, str(2**40))
    with measured(spark) as baseline:
        expected = build_actions(
            read_catalogue(string_id_session, crowded), FILM
        ).collect()
    with measured(spark) as metrics:
        actual = build_actions(
            read_catalogue(session_with_low_broadcast_threshold(spark), crowded), FILM
        ).collect()
    assert sorted(actual) == sorted(expected)
    assert metrics["bytes_shuffled"] < baseline["bytes_shuffled"]


def test_acceptance_report_does_not_shuffle_credit_matches_individually(spark, crowded):
    catalogue = read_catalogue(session_with_low_broadcast_threshold(spark), crowded)
    documents_df = materialize(build_actions(catalogue, FILM).drop("errors"))
    with measured(spark) as metrics:
        report = acceptance_report(documents_df, catalogue).collect()
    assert report and all(row.passed for row in report)
    assert metrics["rows_shuffled"] < 5 * CREDITS


def test_large_rebuild_does_not_materialize_linked_entities(spark, crowded):
    session = session_with_low_broadcast_threshold(spark)
    id_filter = col("_id") < "8"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    catalogue = read_catalogue(session, crowded)
    keys_df = materialize(catalogue[FILM].select(document_key(FILM)).where(id_filter))
    with measured(spark) as metrics:
        rebuilt = rebuild_actions(
            catalogue, keys_df, materialize, entities=[FILM]
        ).collect()
    expected = (
        build_actions(read_catalogue(spark, crowded), FILM).where(id_filter).collect()
    )
    assert expected and sorted(rebuilt) == sorted(expected)
    assert metrics["rows_written"] == len(expected) * (CREDITS // FILMS + 1)


def test_sync_run_report_shuffles_selected_films_once(spark, tmp_path):
    # Random descriptions compress poorly, so they dominate the shuffle size.
    rng = random.Random(5)
    films = [
        (f"f{i}", "Film", rng.randbytes(2_000).hex(), 5.0, day(1)) for i in range(FILMS)
    ]
    tables = {
        "film_work": films,
        "genre": [("g", "Drama", None, day(1))],
        "genre_film_work": [(film[0], "g") for film in films],
    }
    source = write_source(tmp_path / "source", tables)
    with measured(spark) as metrics:
        report = collect_records(
            sync_run_report(session_with_low_broadcast_threshold(spark), source)
        )
    assert_same_rows(report, run_query(source, SYNC_RUN_REPORT_SQL))
    assert metrics["bytes_shuffled"] < 1.5 * DESCRIPTION_BYTES


def test_collecting_unclustered_rows_shuffles_no_more_than_repartition(spark):
    columns = (col("id") % 5_000).alias("key"), xxhash64("id").alias("value")
    df = (
        session_with_low_broadcast_threshold(spark)
        .range(0, 20_000, 1, 4)
        .select(*columns)
    )
    with measured(spark) as baseline:
        df.repartition("key").collect()
    with measured(spark) as metrics:
        actual = collect_sorted_arrays(
            df, "key", NO_HOT_KEYS, "value", entries=struct("value")
        ).collect()
    assert [len(row.entries) for row in actual] == 5_000 * [4]
    assert metrics["bytes_shuffled"] <= baseline["bytes_shuffled"]


def test_short_lists_are_paginated_in_one_pass_without_materializing(spark, crowded):
    catalogue = read_catalogue(session_with_low_broadcast_threshold(spark), crowded)
    with measured(spark) as metrics:
        actions = collect_records(
            build_paged_actions(catalogue, PERSON, 10, materialize)
        )
    hot_key_catalogue = read_catalogue(
        session_with_low_broadcast_threshold(spark, hot_key_rows=1), crowded
    )
    hot_key_catalogue[PERSON].sparkSession.conf.set(SMALL_TABLE_BYTES, str(2**40))
    assert_same_rows(
        actions, build_paged_actions(hot_key_catalogue, PERSON, 10, materialize)
    )
    assert len(actions) > CREDITS / 10 and metrics["rows_written"] == 0


def test_keys_at_broadcast_threshold_do_not_shuffle_all_links(spark, crowded):
    session = session_with_low_broadcast_threshold(spark)
    id_filter = col("_id").startswith("a")
    catalogue = read_catalogue(session, crowded)
    film_keys_df, person_keys_df = (
        catalogue[entity].select(document_key(entity)) for entity in (FILM, PERSON)
    )
    keys_df = materialize(film_keys_df.union(person_keys_df).where(id_filter))
    size_bytes = (
        select_entity_ids(keys_df, FILM)
        ._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", str(size_bytes))
    with measured(spark) as metrics:
        rebuilt = rebuild_actions(catalogue, keys_df, materialize).collect()
    expected = (
        build_all_actions(read_catalogue(spark, crowded)).where(id_filter).collect()
    )
    assert expected and sorted(rebuilt) == sorted(expected)
    assert metrics["rows_shuffled"] < CREDITS


def test_hot_genre_keys_do_not_reshuffle_films(spark, tmp_path):
    # Random titles compress poorly, so they dominate the shuffle size.
    rng = random.Random(11)
    titles = {f"f{i}": rng.randbytes(200).hex() for i in range(FILMS)}
    films = [(film, title, None, 5.0, day(1)) for film, title in titles.items()]
    tags = [(film, f"g{i % 2}") for i, film in enumerate(titles)] + [("f0", "rare")]
    genres = ["g0", "g1", "rare", "unused"]
    tables = {
        "film_work": [*films, films[0]],
        "genre": [(genre, "Drama", None, day(1)) for genre in genres],
        "genre_film_work": [
            *tags,
            *tags[:9],
            (None, "g0"),
            ("gone", "g1"),
            ("f1", None),
        ],
    }
    source = write_source(tmp_path / "source", tables, files=2)
    with measured(spark) as baseline:
        expected = valid_documents(
            read_catalogue(session_with_low_broadcast_threshold(spark), source), GENRE
        ).collect()
    catalogue = read_catalogue(
        session_with_low_broadcast_threshold(spark, hot_key_rows=100), source
    )
    assert len(catalogue.hot_keys(TAG, "genre_id")) == 2
    with measured(spark) as metrics:
        actual = valid_documents(catalogue, GENRE).collect()
    assert sorted(actual) == sorted(expected)
    assert {row.id: row.films for row in actual} == {
        genre: sorted(
            (film, titles[film]) for film, film_genre in tags if film_genre == genre
        )
        for genre in genres
    }
    assert metrics["bytes_shuffled"] < 1.1 * baseline["bytes_shuffled"]
