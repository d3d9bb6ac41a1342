"""Check that each job with a DuckDB reference query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from cinefold.jobs import JOBS
from tests.comparing import assert_same_rows, run_query, collect_records


def get_job_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), f"{job_name.upper()}_SQL", None
    )


@pytest.fixture(scope="module")
def runs(request, spark, strained, supplied, awkward):
    """Run the selected test cases in a thread pool, since jobs on small tables mostly wait."""
    environments = {"supplied": (spark, supplied), "awkward": (strained, awkward)}

    def run_case(name, source):
        session, path = environments[source]
        return collect_records(JOBS[name](session, path)), run_query(
            path, get_job_sql(name)
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["source"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["supplied", "awkward"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_job_sql(name)])
def test_job_matches_sql(runs, name, source):
    actual, expected = runs[name, source].result()
    assert expected, "the source gives this job nothing to do"
    assert_same_rows(actual, expected)
