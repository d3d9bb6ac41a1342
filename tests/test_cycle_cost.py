"""Test how often a sync cycle scans the source and how it handles concurrent source changes."""

import json
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cinefold.model import CREDIT, LINKS
from cinefold.operators.sizing import MAX_LISTED_IDS, SMALL_TABLE_BYTES
from cinefold.plans.cycle import PollingSync
from cinefold.retry import RetryPolicy
from cinefold.settings import SyncSettings
from cinefold.sinks.delivery import SinkUnavailable
from cinefold.sources.catalogue import read_catalogue
from cinefold.sources.handover import read_sync_state
from tests.catalogues import SMALL, add_file, day


def make_large_table_session(spark, max_listed_ids=1_000):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES, "0")
    session.conf.set(MAX_LISTED_IDS, str(max_listed_ids))
    return session


def make_catalogue_with_live_links(
    session, source, log_path, late_credit=None, after_reads=0
):
    """Build the small catalogue with link tables that every job re-reads, as with a database.

    Reads are logged to ``log_path``. ``late_credit`` becomes visible once the credits table has
    been read ``after_reads`` times.
    """

    def make_link_df(link):
        name = link.name
        columns = list(link.key)
        rows = SMALL[link.name]
        late_rows = [late_credit] if late_credit and link is CREDIT else []

        def read_batches(_batches):
            with open(log_path, "a+") as file:
                file.seek(0)
                visible_rows = (
                    rows + late_rows
                    if file.read().split().count(name) >= after_reads
                    else rows
                )
                print(name, file=file)
            yield pa.record_batch(list(map(list, zip(*visible_rows))), columns)

        return session.range(1, numPartitions=1).mapInArrow(read_batches, link.schema)

    return read_catalogue(session, source).replacing(
        {link: make_link_df(link) for link in LINKS}
    )


def make_sync(session, source, work_dir, catalogue):
    settings = SyncSettings.under(
        work_dir, source, start_at=read_sync_state(session, source)
    )
    return PollingSync(session, settings, lambda: catalogue)


@pytest.mark.parametrize("max_listed_ids", [0, 1_000])
def test_cycle_reads_each_link_table_twice(
    spark, small, tmp_path, work, max_listed_ids
):
    session = make_large_table_session(spark, max_listed_ids)
    log_path = tmp_path / "reads"
    counts_by_index = make_sync(
        session, small, work, make_catalogue_with_live_links(session, small, log_path)
    ).run_cycle()
    assert [counts[:2] for counts in counts_by_index.values()] == [
        (2, 1),
        (1, 0),
        (1, 0),
    ]
    assert Counter(log_path.read_text().split()) == {link.name: 2 for link in LINKS}


def test_catch_up_by_year_reads_links_twice_in_total(spark, small, tmp_path, work):
    for year in (2022, 2023):
        add_file(small, "person", [(f"p{year}", "New", day(1).replace(year=year))])
    session = make_large_table_session(spark)
    log_path = tmp_path / "reads"
    sync = make_sync(
        session, small, work, make_catalogue_with_live_links(session, small, log_path)
    )
    sync.catch_up_by_year()
    assert sync.last_cycle() == 3
    assert log_path.read_text().split().count(CREDIT.name) == 2


@pytest.mark.parametrize("max_listed_ids", [0, 1_000])
@pytest.mark.parametrize(
    ("after_reads", "names"), [(1, ["Ann Lee", "No Credits"]), (2, ["Ann Lee"])]
)
def test_credit_inserted_mid_cycle_is_never_partially_visible(
    spark, small, tmp_path, work, max_listed_ids, after_reads, names
):
    session = make_large_table_session(spark, max_listed_ids)
    catalogue = make_catalogue_with_live_links(
        session, small, tmp_path / "reads", ("f1", "p5", "actor"), after_reads
    )
    sync = make_sync(session, small, work, catalogue)
    sync.run_cycle()
    (movie,) = sync.index.documents().where(col("_id") == "f1").collect()
    assert json.loads(movie._source)["actors_names"] == names


@pytest.mark.parametrize(
    ("edit", "batches", "names"),
    [
        (None, 1, ["Ann Lee"]),
        (("person_film_work", [("f1", "p5", "actor")]), 2, ["Ann Lee", "No Credits"]),
    ],
)
def test_failed_delivery_rebuilds_batch_only_if_source_changed(
    spark, small, tmp_path, work, edit, batches, names
):
    received_path = tmp_path / "received"

    def send(_index, body):
        if not received_path.exists():
            raise SinkUnavailable("the sink is restarting")
        with received_path.open("ab") as file:
            file.write(body)

    options = {
        "start_at": read_sync_state(spark, small),
        "retry": RetryPolicy(first_wait=0),
    }
    sync = PollingSync(
        spark,
        SyncSettings.under(work, small, indexes=["movies"], sender=send, **options),
    )
    with pytest.raises(SinkUnavailable):
        sync.run_cycle()
    assert sync.last_cycle() == 0
    received_path.touch()
    if edit:
        add_file(small, *edit)
    assert sync.run_cycle(2) == {"movies": (2, 1, 2, 0)}
    assert (sync.last_cycle(), sync.index.table.version()) == (2, batches)
    movies = map(json.loads, received_path.read_bytes().splitlines()[1::2])
    assert [movie["actors_names"] for movie in movies if movie["id"] == "f1"] == [names]
