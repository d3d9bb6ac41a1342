"""Test the dedup jobs against their reference SQL. Edge-case texts and vectors are synthetic."""

import math
import random
from pathlib import Path

import duckdb
import pytest

from cinefold.llm import queries, queries_sql
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, random_words

CASES = [
    (queries.line_dedup_report, queries_sql.LINE_DEDUP_REPORT_SQL, "n_removed_lines"),
    (
        queries.substring_dedup_report,
        queries_sql.SUBSTRING_DEDUP_REPORT_SQL,
        "n_removed",
    ),
    (queries.embedding_groups, queries_sql.EMBEDDING_GROUPS_SQL, "n_links"),
]


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    words = random_words(random.Random(0), 120)
    passages = [
        words,
        words[10:59],
        words[10:60],
        ["new", *words[30:], "end"],
        2 * words[::-1],
    ]
    multiline_texts = [
        "a\nb\nc\nd",
        "top\n a \n\nb\r\nc\nend",
        "a\nb\nother\nc\nd",
        "\n".join(7 * "z"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, passages),
        *multiline_texts,
        *EDGE_CASE_TEXTS,
        multiline_texts[0],
    ]
    create_df(spark, enumerate(texts)).write.parquet(f"{data_dir}/documents.parquet")

    chain = [
        [math.cos(0.3 * step), math.sin(0.3 * step)] for step in (3, 0, 2, 1, 1, 8)
    ]
    vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 0],
        [1, 0, 0],
        *chain,
    ]
    embeddings_df = create_df(
        spark, enumerate(vectors), "vec_id bigint, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.mark.parametrize("source", ["supplied", "odd"])
@pytest.mark.parametrize(
    "job, sql, finding", CASES, ids=[job.__name__ for job, *_ in CASES]
)
def test_job_matches_sql(request, spark, job, sql, finding, source):
    data_dir = request.getfixturevalue(source)
    expected = run_duckdb_query(data_dir, sql)
    if source == "odd":
        assert {row[finding] > 0 for row in expected} == {False, True}
    assert_same_rows(job(spark, data_dir), expected)
