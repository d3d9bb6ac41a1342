"""Jobs that run each corpus operator on a folder of Parquet tables with production settings.

The jobs report on every row in a compact form, with digests in place of texts and token ids, so
that runs are cheap to store and compare. The operators themselves return the full data.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from cinefold.llm import toxicity
from cinefold.llm.decontamination import find_contamination, split_benchmark_items
from cinefold.llm.embedding_dedup import find_near_duplicate_vectors
from cinefold.llm.license_templates import MENTION
from cinefold.llm.licenses import scan_licenses
from cinefold.llm.line_dedup import dedup_lines
from cinefold.llm.packing import pack_pieces
from cinefold.llm.sharding import assign_shards
from cinefold.llm.simhash import find_near_duplicate_groups
from cinefold.llm.substring_dedup import dedup_substrings, split_words
from cinefold.llm.tokens import token_pieces
from cinefold.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, classify_urls
from cinefold.llm.url_labels import build_seed_labels

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
TOKENIZER_NAME = "word_bpe_49k.json"

SHARDS = 40

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after line deduplication and the number of lines removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_removed_lines", "text")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group and whether it is the representative."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses in each document. The ``base`` columns cover license name mentions."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    mentions = F.filter("licenses", lambda match: match["kind"] == MENTION)
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        col("license_share").alias("score"),
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = training_pieces(read_table(spark, folder, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def training_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return the ``token_pieces`` of ``docs`` with a checksum of the token ids in ``ids_crc32``.

    The tokenizer defaults to ``TOKENIZER_NAME`` in the ``$TOKENIZER_DIR`` directory.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = token_pieces(docs, tokenizer_file, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def is_holdout() -> Column:
    """Return whether a row is in the evaluation holdout set, which covers a third of the ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_toxicity(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on ``docs`` using the folder's labels, excluding the holdout set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return toxicity.ToxicityModel.fit(docs, labels.where(~is_holdout()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the threshold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (
        fit_toxicity(docs, folder)
        .score(docs)
        .select(
            "doc_id",
            is_holdout().alias("held_out"),
            col("toxicity").alias("score"),
            (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        )
    )


def substring_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of duplicated words removed per document and a digest of the rest."""
    deduped = dedup_substrings(read_table(spark, folder, "documents"))
    remaining_words = split_words(concat_ws("", "text")).alias("kept")
    return deduped.select("doc_id", "n_removed", remaining_words).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "kept")


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, for a fixed number of shards balanced by ``bytes``."""
    return assign_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        crc32(concat_ws("", "text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify pages as allowed or blocked using ``URL_RULES``, falling back to the seed model."""
    model = UrlModel.fit(build_seed_labels(spark))
    classified = classify_urls(read_table(spark, folder, "pages"), model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    return split_benchmark_items(read_table(spark, folder, "benchmark"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains benchmark items, along with its top BM25 match."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), benchmark_items(spark, folder)
    )
    scored_leaks = transform(
        "leaks", lambda leak: struct(leak["bm25"], leak.alias("leak"))
    )
    return contamination.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        array_max(scored_leaks)["leak"].alias("worst"),
    ).select("doc_id", "contaminated", "n_items", "worst.*")
