"""Helpers for comparing Spark results against DuckDB or each other, ignoring row order."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cinefold.model import TABLES
from cinefold.sources.handover import INDEX_LOG, SYNC_STATE

TABLE_NAMES = [
    *(table.name for table in TABLES),
    *(table.changes_name for table in TABLES),
    INDEX_LOG,
    SYNC_STATE,
]


def run_query(source_dir: str, sql: str) -> list[dict]:
    """Run ``sql`` in DuckDB against the tables in ``source_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert equal column order, rows and duplicate counts. Floats use 10 significant digits."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                rows if isinstance(rows, list) else collect_records(rows),
            )
        )
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    rows_match = not extra and not missing
    assert rows_match, (
        f"{len(extra)} surplus rows, such as {str(min(extra, key=str, default=None))[:900]}\n"
        f"{len(missing)} lacking rows, such as {str(min(missing, key=str, default=None))[:900]}"
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(field_value)) for name, field_value in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return f"{value:.10g}" if isinstance(value, float) else value


def rows_scanned(df: DataFrame) -> int:
    """Count the rows read by scan nodes. ``df`` must have been collected with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        s.metrics().apply("numOutputRows").value()
        for s in scans
        if "Scan" in s.nodeName()
    )
