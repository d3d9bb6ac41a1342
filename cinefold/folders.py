"""File system helpers and intermediate tables on storage shared by all executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Writer options that force the _SUCCESS marker checked by ``is_complete``, regardless of the
# cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Parquet writer options. Ids and JSON are about twice as large with Snappy, Spark's default.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# Either ``materialize`` or ``ScratchSpace.keep``, depending on how long the data is needed.
Materializer = Callable[[DataFrame], DataFrame]


def _java_class(spark: SparkSession, name: str):
    """Look up a class by fully qualified name, using one JVM call instead of one per package."""
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def numbered_folders(spark: SparkSession, parent: str, name: str) -> list[int]:
    """Return the numbers of all ``<parent>/<name>=<number>`` folders in ascending order."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, parent)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(hadoop_path)
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Fetch the listing as one string to avoid a JVM round trip per path.
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(map(int, re.findall(rf"/{name}=(\d+)[,}}]", listing)))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the Spark write to ``folder`` completed successfully."""
    return exists(spark, f"{folder}/_SUCCESS")


def get_folder_size(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``, which must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def move_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Move ``folder`` to ``target``, which must be an unused path on the same file system."""
    (file_system, src), (_, dst) = _resolve_hadoop_path(
        spark, folder
    ), _resolve_hadoop_path(spark, target)
    file_system.mkdirs(dst.getParent())
    if file_system.exists(dst) or not file_system.rename(src, dst):
        raise OSError(f"{folder} cannot be moved to {target}.")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cinefold-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/cinefold-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary folder on shared storage and read them back.

    This truncates the lineage, protects against executor loss and gives Spark the size statistics
    it uses to choose broadcast joins. The folder is deleted when the application exits.
    """
    path = new_temp_path(rows.sparkSession)
    materialized = _write_and_read(rows, path)
    file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return materialized


def materialize_once(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table in ``folder``, building and writing it first if no attempt has completed.

    Each attempt writes to its own subfolder, so partial output is never read or deleted.
    """
    attempt = max(numbered_folders(spark, folder, "attempt"), default=0)
    if not is_complete(spark, f"{folder}/attempt={attempt}"):
        attempt += 1
        build().write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{folder}/attempt={attempt}"
        )
    return spark.read.parquet(f"{folder}/attempt={attempt}")


def write_shared_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write a file to shared storage and return its path. It is deleted on application exit."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, new_temp_path(spark) + suffix
    )
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def _write_and_read(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Context manager that stores intermediate tables in a temporary folder, deleted on exit.

    ``options`` are passed to the Parquet writer, e.g. ``COMPRESSION_OPTIONS`` for document tables.
    """

    def __init__(self, spark: SparkSession, **options: str):
        self._spark = spark
        self._options = options
        self._folder = new_temp_path(spark)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for the duration of the ``with`` block. See ``materialize``."""
        return _write_and_read(rows, self.new_path(), **self._options)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)
