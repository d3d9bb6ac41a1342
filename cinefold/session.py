"""Spark session setup and tuning for this package's jobs."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from cinefold.folders import write_shared_file

TUNING_CONFIG = {
    # Read timezone-aware database timestamps in UTC, which has no daylight saving transitions.
    "spark.sql.session.timeZone": "UTC",
    # The hottest keys are salted; adaptive query execution handles the remaining skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With thousands of partitions Spark averages block sizes, which would hide a skewed partition.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Polls and micro-batches rerun the same plans: cache the generated code, and skip recording
    # the Python call site of every expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    options = {**TUNING_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without having it installed.

    Skipped if the package was loaded from an archive, since ``--py-files`` already shipped it.
    """
    package_dir = Path(__file__).parent
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(write_shared_file(spark, ".zip", buffer.getvalue()))
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)
