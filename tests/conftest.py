from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cinefold.operators.sizing import HOT_KEY_ROWS, MAX_LISTED_IDS, SMALL_TABLE_BYTES
from cinefold.session import build_session
from tests.catalogues import SMALL, generate_edge_case_tables, write_source

# The tests run thousands of tiny stages, which are fastest with a fixed heap and C1-only JIT.
JVM_OPTIONS = (
    "-Xms4g -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """A session that forces large-table code paths on small data, in a time zone with DST.

    Broadcast joins and partition coalescing are disabled. The hot key threshold is ten rows, and
    id lists are capped at ten entries.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set(SMALL_TABLE_BYTES, "0")
    session.conf.set(HOT_KEY_ROWS, "10")
    session.conf.set(MAX_LISTED_IDS, "10")
    return session


@pytest.fixture(scope="session")
def supplied() -> str:
    """Path to the externally supplied catalogue of 2,000 films."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2), files=2
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small(tmp_path) -> str:
    """A copy of the hand-written catalogue that the test may add files to."""
    return write_source(tmp_path / "source", SMALL)


@pytest.fixture
def work(tmp_path) -> str:
    return str(tmp_path / "work")
