"""Helpers for measuring shuffle and output I/O using Spark's stage metrics."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cinefold.operators.sizing import HOT_KEY_ROWS, MAX_LISTED_IDS, SMALL_TABLE_BYTES


def session_with_low_broadcast_threshold(
    spark: SparkSession, hot_key_rows: int = 50_000
) -> SparkSession:
    """Create a session with broadcast joins enabled but a threshold too low for any table."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(SMALL_TABLE_BYTES, "0")
    session.conf.set(MAX_LISTED_IDS, "0")
    session.conf.set(HOT_KEY_ROWS, str(hot_key_rows))
    return session


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield counts of rows and bytes shuffled and written within the block, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    for stage in map(store.lastStageAttempt, stage_ids):
        metrics.update(
            rows_shuffled=stage.shuffleWriteRecords(),
            bytes_shuffled=stage.shuffleWriteBytes(),
            rows_written=stage.outputRecords(),
            bytes_written=stage.outputBytes(),
        )
