"""Read change tables as streams and process them with ``foreachBatch``.

Changes can arrive days late and must still be applied, so no job here sets a watermark. Each job
makes its batches idempotent instead: Spark replays an unfinished batch after a restart, and the
replay has no additional effect.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinefold.functions.rows import is_from_table, source_table_column
from cinefold.model import Table
from cinefold.operators.combine import union_by_name
from cinefold.sources.catalogue import Catalogue, table_path

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# State is unbounded without a watermark, so it is kept on disk with changelog checkpointing.
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Start queries one at a time, so none sees temporary options that another is about to unset.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger and batch size settings for a streaming job.

    Without an ``interval``, the job processes the available files and returns. With one, it polls
    for new files at that interval until its query is stopped.
    """

    files_per_batch: int | None = None
    interval: timedelta | None = None


def every(interval: timedelta) -> dict[str, str]:
    """Return the options for a processing-time trigger that fires once per ``interval``."""
    return {"processingTime": f"{interval // timedelta(milliseconds=1)} milliseconds"}


def read_feed(
    spark: SparkSession, folder: str, name: str, schema: str, trigger: TriggerSettings
) -> DataFrame:
    """Read the table ``name`` as a file stream, where each new file appends rows."""
    reader = spark.readStream.schema(schema)
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # A literal streaming path must be a folder, but a glob pattern can also match a single file.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def read_change_feeds(
    spark: SparkSession, folder: str, tables: Sequence[Table], trigger: TriggerSettings
) -> DataFrame:
    """Union the change feeds of ``tables``, keeping all columns and adding ``source_table``."""
    return union_by_name(
        read_feed(
            spark, folder, table.changes_name, table.changes_schema, trigger
        ).select(source_table_column(table), "*")
        for table in tables
    )


def split_by_table(changes: DataFrame) -> Catalogue:
    """Split the output of ``read_change_feeds`` into one DataFrame of changes per table."""
    return Catalogue(
        lambda table: changes.where(is_from_table(table)).select(
            StructType.fromDDL(table.changes_schema).names
        )
    )


def consume(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame], object],
    checkpoint: str,
    trigger: TriggerSettings,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch to ``apply_batch``, resuming from the offsets in ``checkpoint``."""
    writer = (
        stream.writeStream.foreachBatch(lambda batch, _batch_id: apply_batch(batch))
        .outputMode(output_mode)
        .trigger(
            **(every(trigger.interval) if trigger.interval else {"availableNow": True})
        )
    )
    with _QUERY_START_LOCK, _with_default_conf(
        stream.sparkSession, _ROCKSDB_STATE_CONFIG
    ):
        query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _with_default_conf(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily set any ``options`` unset in the session, so a starting query inherits them."""
    unset = [name for name in options if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, options[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)
