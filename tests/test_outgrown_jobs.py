"""Check that jobs match their SQL when rows are prefiltered instead of broadcast-joined to keys."""

import pytest

from cinefold.jobs import JOBS
from tests.comparing import assert_same_rows, run_query
from tests.costs import session_with_low_broadcast_threshold
from tests.test_jobs_match_sql import get_job_sql


@pytest.mark.parametrize(
    "name",
    [
        "sync_run_report",
        "paged_film_lists",
    ],
)
def test_job_matches_sql_with_low_broadcast_threshold(spark, awkward, name):
    actual_df = JOBS[name](
        session_with_low_broadcast_threshold(spark, hot_key_rows=10), awkward
    )
    assert_same_rows(actual_df, run_query(awkward, get_job_sql(name)))
