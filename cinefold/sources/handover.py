"""Readers for the legacy loader's state: its sync cursors and the index actions it sent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from cinefold.functions.times import parse_cursor
from cinefold.model import ACTION_ORDER, DOCUMENT_KEY, ENTITIES
from cinefold.operators.keyed import latest_per_key
from cinefold.sources.catalogue import read_table

INDEX_LOG = "index_log"
INDEX_LOG_SCHEMA = (
    "action_id bigint, sent_at timestamp_ntz, _index string, _id string, _source string"
)
SYNC_STATE = "sync_state"
SYNC_STATE_SCHEMA = "source_table string, cursor_text string"


def read_sync_state(spark: SparkSession, folder: str) -> dict[str, datetime]:
    """Return the cursor for each polled table, omitting tables with no parseable cursor."""
    cursors = (
        read_table(spark, folder, SYNC_STATE, SYNC_STATE_SCHEMA)
        .where(col("source_table").isin([entity.name for entity in ENTITIES]))
        .select("source_table", parse_cursor(col("cursor_text")).alias("cursor"))
        .where(year("cursor") >= datetime.min.year)
    )
    return {row.source_table: row.cursor for row in cursors.collect()}


def read_index_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read every index action sent. Actions may be out of order or duplicated."""
    return read_table(spark, folder, INDEX_LOG, INDEX_LOG_SCHEMA)


def read_stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct ``(_index, _id)`` keys in the index log."""
    return read_index_log(spark, folder).select(DOCUMENT_KEY).distinct()


def read_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest logged ``(_index, _id, _source)`` per key; ``_source`` is not validated."""
    latest = latest_per_key(read_index_log(spark, folder), DOCUMENT_KEY, ACTION_ORDER)
    return latest.select(*DOCUMENT_KEY, "_source")
