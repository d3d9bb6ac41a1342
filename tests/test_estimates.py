"""Check that approximate metrics are within their documented error bounds of the exact values."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from cinefold.model import ENTITIES, LINKS
from cinefold.plans.capacity import (
    approx_commit_lag,
    approx_daily_reindex_load,
    approx_document_sizes,
    approx_hot_keys,
)
from cinefold.plans.sync_sql import BACKFILL_INDEXES_SQL
from tests.comparing import run_query


@pytest.fixture(params=["supplied", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_percentiles(rows, values_by_group, expected_percentiles):
    """Assert that each group has the expected percentiles, within a rank error of 0.5%.

    ``rows`` are ``(group, percentile, count, value)`` tuples, and ``values_by_group`` maps each
    group to its exact values.
    """
    assert sorted(row[:2] for row in rows) == [
        (group, p) for group in sorted(values_by_group) for p in expected_percentiles
    ]
    for group, percentile, count, value in rows:
        values, quantile = values_by_group[group], percentile / 100
        assert count == len(values) and value in values
        assert sum(x < value for x in values) <= (quantile + 0.005) * count
        assert sum(x <= value for x in values) >= (quantile - 0.005) * count


def test_document_sizes(strained, source):
    sizes = defaultdict(list)
    for document in run_query(source, BACKFILL_INDEXES_SQL):
        sizes[document["_index"]].append(len(document["_source"].encode()))
    rows = approx_document_sizes(strained, source).collect()
    assert all(row.max_bytes == max(sizes[row._index]) for row in rows)
    assert_percentiles(
        [(*row[:3], row.size_bytes) for row in rows], sizes, [50, 90, 99]
    )


def test_commit_lag(strained, source):
    lags = defaultdict(list)
    for entity in ENTITIES:
        for change in run_query(
            source, f"SELECT DISTINCT * FROM {entity.changes_name}"
        ):
            if change["op"] != "delete" and change["updated_at"]:
                lag = change["committed_at"] - change["updated_at"]
                lags[entity.name].append(lag // timedelta(microseconds=1))
    assert_percentiles(
        approx_commit_lag(strained, source).collect(), lags, [50, 90, 95, 99]
    )


def test_daily_reindex_load(strained, source):
    change_queries = ["SELECT committed_at, id FROM film_work_changes"]
    for link in LINKS:
        target_changes_join = (
            f"{link.target.changes_name} JOIN {link.name} ON id = {link.target_column}"
        )
        change_queries += [
            f"SELECT committed_at, film_work_id FROM {t}"
            for t in (link.changes_name, target_changes_join)
        ]
    film_ids_by_date = defaultdict(set)
    for change in run_query(
        source, f"FROM ({' UNION '.join(change_queries)}) WHERE id IS NOT NULL"
    ):
        film_ids_by_date[change["committed_at"].date()].add(change["id"])
    exact_counts = {date: len(ids) for date, ids in film_ids_by_date.items()}
    estimates = dict(approx_daily_reindex_load(strained, source).collect())
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_hot_keys(strained, source):
    rows = approx_hot_keys(strained, source).collect()
    for link in LINKS:
        linked_ids = [
            row[link.target_column] for row in run_query(source, f"FROM {link.name}")
        ]
        counts = Counter(key for key in linked_ids if key is not None)
        total = counts.total()
        reported = {row.linked_id: row for row in rows if row.source_table == link.name}
        assert {key for key in counts if counts[key] >= 0.01 * total} <= reported.keys()
        for key, row in reported.items():
            assert row.table_rows == total and counts[key] >= 0.005 * total
            assert abs(row.link_rows - counts[key]) <= 0.0025 * total
