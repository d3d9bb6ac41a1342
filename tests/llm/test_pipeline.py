"""Test the pipeline on a synthetic corpus that contains a targeted case for each stage."""

import random

import pytest
from pyspark.sql.functions import col, raise_error

import corpus_pipeline
from cinefold.folders import materialize
from tests.llm.corpora import bag, create_df, random_words, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"
CONFLICTING_COLUMNS = (
    "toxicity",
    "removed",
    "n_removed_lines",
    "document",
    "leaks",
    "item",
    "length",
)
FOOTER = "\nhome\nabout us\ncontact"


def make_paragraph(seed, length=60):
    return " ".join(random_words(random.Random(seed), length, vocabulary=500))


def write_tables(spark, data_dir, docs, labels, items):
    rows = [(doc_id, text, None, text and len(text) or 0) for doc_id, text in docs]
    with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), *CONFLICTING_COLUMNS
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_changes_only_targeted_documents(strained, tmp_path):
    benchmark_item = make_paragraph("item", 30)
    clean = [(doc_id, make_paragraph(doc_id)) for doc_id in range(120)]
    edge_cases = [
        (None, make_paragraph("no id")),
        (300, None),
        (302, make_paragraph("long", 3_000) + FOOTER),
    ]
    toxic = [
        (doc_id, f"{make_paragraph(doc_id)} you stupid idiot")
        for doc_id in range(200, 240)
    ]
    with_footer = (303, make_paragraph(303) + FOOTER)
    only_footer = (304, FOOTER)
    duplicates = [(301, ""), clean[0], (305, clean[1][1].replace(" ", "  "))]
    contaminated = (306, f"{make_paragraph(306)} {benchmark_item}")
    docs = [
        *clean,
        *edge_cases,
        *toxic,
        with_footer,
        only_footer,
        *duplicates,
        contaminated,
    ]
    labels = [
        *((doc_id, 0) for doc_id, _ in clean),
        *((doc_id, 1) for doc_id, _ in toxic[:30]),
    ]
    data_dir = write_tables(strained, tmp_path, docs, labels, [(1, benchmark_item)])

    changes_by_stage = {
        "toxicity": (toxic, []),
        "line_dedup": ([with_footer, only_footer], [(303, make_paragraph(303))]),
        "simhash_near_dedup": (duplicates, []),
        "benchmark_decontamination": ([contaminated], []),
    }
    df = strained.read.parquet(f"{data_dir}/documents.parquet")
    expected = bag(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = df
        df = materialize(stage(strained, df, data_dir))
        removed, added = map(bag, changes_by_stage[name])
        expected, rows = expected - removed + added, df.collect()
        assert df.dtypes == input_df.dtypes
        assert bag(row[:2] for row in rows) == expected
        assert all(
            row.n_chars == len(row.text or "") and row[4:] == CONFLICTING_COLUMNS
            for row in rows
        )

    chunks_df = corpus_pipeline.STAGES[-1][1](strained, df, data_dir)
    assert bag(chunks_df.where("piece = 0").select("doc_id")) == bag(
        df.select("doc_id")
    )


@pytest.mark.parametrize(("docs", "pieces"), [([], []), ([(1, None)], [(1, 0, 0, 1)])])
def test_handles_empty_input_and_null_text(strained, tmp_path, docs, pieces):
    packed_df = corpus_pipeline.run(
        strained, write_tables(strained, tmp_path, docs, [], [])
    )
    assert [row[:4] for row in packed_df.collect()] == pieces


def test_resumes_from_failed_stage(spark, tmp_path, work, monkeypatch):
    calls = []

    def make_drop_stage(doc_id):
        def stage(_spark, docs_df, _data_dir):
            calls.append(doc_id)
            filtered_df = docs_df.where(col("doc_id") != doc_id)
            should_fail = calls == [0, 1]
            return (
                filtered_df.withColumn("text", raise_error("lost").cast("string"))
                if should_fail
                else filtered_df
            )

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(0), make_drop_stage(1), make_drop_stage(2)],
    )
    data_dir = write_tables(spark, tmp_path, list(enumerate("abcd")), [], [])
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run_resumably(spark, data_dir, work)
    for _ in range(2):
        (remaining_row,) = corpus_pipeline.run_resumably(
            spark, data_dir, work
        ).collect()
        assert remaining_row[:2] == (3, "d") and calls == [0, 1, 1, 2]
