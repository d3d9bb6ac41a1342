"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the directory containing the ``labels``
and ``benchmark`` tables. All stages but the last preserve their input columns, including extra
columns with any name. Empty input produces empty output at every stage, and texts are never
truncated, regardless of length.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cinefold.folders import ScratchSpace, materialize, materialize_once
from cinefold.llm.decontamination import drop_contaminated
from cinefold.llm.documents import unique_column_name
from cinefold.llm.line_dedup import dedup_lines
from cinefold.llm.packing import pack_pieces
from cinefold.llm.queries import (
    SEQUENCE_LENGTH,
    benchmark_items,
    fit_toxicity,
    read_table,
    training_pieces,
)
from cinefold.llm.simhash import drop_near_duplicates
from cinefold.llm.toxicity import drop_toxic

logger = logging.getLogger(__name__)


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents.

    Rows are classified on their text only. Null text is treated as empty.
    """
    return drop_toxic(docs, fit_toxicity(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified documents. All others pass through unchanged, including
    null or empty texts, rows without an id, and duplicate rows, which the next stage deduplicates.
    """
    count_column = unique_column_name(docs, "removed")
    is_unchanged = col(count_column) == 0
    deduped = dedup_lines(docs, count_column=count_column).where(
        is_unchanged | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    return deduped.drop(count_column)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id per SimHash cluster, or an arbitrary row if none has an id.

    Duplicate rows share a cluster, as do all null, empty and blank texts.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, benchmark_items(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and assign each chunk a sequence and an offset.

    Null or empty text becomes a single end-of-document token. Rows without an id and duplicate
    rows are packed like any other.
    """
    return pack_pieces(training_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to ``documents``, writing each result to shared storage as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir))


def run_resumably(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like ``run``, but checkpoint each result to ``<work>/<stage>`` and log its row count.

    Rerunning with the same ``work`` directory resumes from the first incomplete stage, so an
    application failure loses at most one stage. Use a new directory for different input.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_once(
            spark, f"{work}/{name}", partial(stage, spark, docs, sf_dir)
        )
        logger.info("Stage %s left %d rows.", name, docs.count())
    return docs
