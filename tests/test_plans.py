"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest

from cinefold.jobs import JOBS


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def scans(spark, supplied):
    """Return a function that finds a table's scan lines in a job's physical plan."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def get_scan_lines(job_name, table):
        plan = get_physical_plan(JOBS[job_name](session, supplied))
        return [line for line in plan.splitlines() if f"/{table}.parquet" in line]

    return get_scan_lines


@pytest.mark.parametrize("table", ["film_work", "person", "genre"])
def test_cursor_filter_is_pushed_down(scans, table):
    (scan,) = [line for line in scans("affected_films", table) if "updated_at" in line]
    assert re.search(r"PushedFilters: \[.*GreaterThan\(updated_at,", scan)
    assert scan.endswith("ReadSchema: struct<id:string,updated_at:timestamp_ntz>")


@pytest.mark.parametrize(
    "table", ["film_work", "person", "person_film_work", "genre_film_work"]
)
def test_movie_documents_scans_each_table_once_and_prunes_updated_at(scans, table):
    (scan,) = scans("movie_documents", table)
    assert "updated_at" not in scan


def test_role_filter_is_pushed_down_with_salted_joins(strained, awkward):
    plan = get_physical_plan(JOBS["movie_documents"](strained, awkward))
    assert re.search(r"hashpartitioning\(person_id#\d+, salt#", plan)
    assert "In(role, [actor,director,writer])" in plan


@pytest.mark.parametrize(
    "name", ["reject_causes", "genre_facets", "top_movies_per_genre"]
)
def test_document_reports_avoid_array_aggregation(spark, supplied, name):
    assert "collect_" not in get_physical_plan(JOBS[name](spark, supplied))


@pytest.mark.parametrize("name", ["flatten_stored_documents", "index_reconcile"])
def test_stored_json_is_parsed_once(spark, supplied, name):
    plan = JOBS[name](spark, supplied)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
