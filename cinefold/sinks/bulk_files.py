"""Serialize documents to the search engine bulk format (NDJSON) and export them to files."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    octet_length,
    split,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from cinefold.folders import (
    SUCCESS_MARKER_OPTIONS,
    create_marker,
    exists,
    is_complete,
    move_folder,
    numbered_folders,
)
from cinefold.functions.json_text import json_object
from cinefold.model import DOCUMENT_KEY, FILM
from cinefold.operators.validate import is_valid

# Maximum documents per request or movies file, and the size limit for any request or file.
BULK_SIZE = 100
MAX_BULK_BYTES = 10 * 1024 * 1024

_ACTION_LINE_BYTES = 80

# Marker file identifying a folder as an export written by this module.
_EXPORT_MARKER = "_CINEFOLD_EXPORT"

# Placeholder index partition that stages invalid documents until the export is complete.
_REJECTED = "_rejected"

# Prefix of every index action. It cannot occur inside a JSON string, where quotes are escaped.
_ACTION_START = '{"index":{"_index":'


def bulk_lines() -> Column:
    """Build a row's index action and ``_source`` lines, or a delete if ``_source`` is null."""

    def build_action(op_type: str) -> Column:
        return json_object(struct(*DOCUMENT_KEY).alias(op_type))

    return coalesce(
        concat(build_action("index"), lit("\n"), "_source"), build_action("delete")
    )


def write_export(
    documents: DataFrame,
    folder: str,
    movies_per_file: int = BULK_SIZE,
    file_bytes: int = MAX_BULK_BYTES,
    mean_bytes: Mapping[str, float] | None = None,
    set_aside: Callable[[DataFrame], object] | None = None,
) -> str:
    """Write the rows' ``bulk_lines`` as the next export under ``folder``, and return its path.

    The export is partitioned by index. Files average ``file_bytes`` in size, never split an
    action, and hold at most ``movies_per_file`` movies. Previous exports are left in place.

    ``mean_bytes`` maps each index to export to its average document size. If omitted, it is
    computed in an extra pass, so ``documents`` should be materialized. If ``set_aside`` is given,
    rows with ``errors`` are excluded, quarantined in ``<folder>_rejected`` and passed to the
    callback as ``(_index, _id, errors)``.
    """
    spark = documents.sparkSession
    roots = folder, _archive_folder(folder), _rejects_folder(folder)
    export_numbers = (
        n for root in roots for n in numbered_folders(spark, root, "export")
    )
    path = f"{folder}/export={max(export_numbers, default=0) + 1}"
    create_marker(spark, f"{path}/{_EXPORT_MARKER}")
    partition_col = col("_index")
    lines = bulk_lines()
    if set_aside:
        partition_col = when(is_valid(), partition_col).otherwise(_REJECTED)
        lines = when(is_valid(), lines).otherwise(json_object(*DOCUMENT_KEY, "errors"))
    if mean_bytes is None:
        mean_size = avg(zeroifnull(octet_length("_source")))
        mean_bytes = dict(documents.groupBy("_index").agg(mean_size).collect())
    no_success_marker = dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")
    for index, size in mean_bytes.items():
        max_records = max(1, int(file_bytes / (size + _ACTION_LINE_BYTES)))
        max_records = (
            min(max_records, movies_per_file) if index == FILM.index else max_records
        )
        index_documents = documents.where(col("_index") == index)
        actions = index_documents.select(
            partition_col.alias("index"), lines.alias("lines")
        )
        writer = actions.write.partitionBy("index").mode("append")
        writer.options(maxRecordsPerFile=max_records, **no_success_marker).text(
            path, lineSep="\n"
        )
    if set_aside:
        set_aside(_move_and_read_rejects(documents, path))
    create_marker(spark, f"{path}/_SUCCESS")
    return path


def replace_export(
    documents: DataFrame, folder: str, movies_per_file: int = BULK_SIZE, **options
) -> str:
    """Run ``write_export``, then archive the other exports this module wrote to ``folder``.

    They are moved to ``<folder>_superseded``, where loaders will not pick them up.
    """
    spark = documents.sparkSession
    path = write_export(documents, folder, movies_per_file, **options)
    for number in numbered_folders(spark, folder, "export"):
        previous_path = f"{folder}/export={number}"
        if previous_path != path and exists(spark, f"{previous_path}/{_EXPORT_MARKER}"):
            move_folder(
                spark, previous_path, f"{_archive_folder(folder)}/export={number}"
            )
    return path


def _move_and_read_rejects(documents: DataFrame, path: str) -> DataFrame:
    """Move the rejects out of the export at ``path`` so loaders skip them, and read them back."""
    spark = documents.sparkSession
    staged_path = f"{path}/index={_REJECTED}"
    reader = spark.read.schema(documents.select(*DOCUMENT_KEY, "errors").schema)
    if not exists(spark, staged_path):
        return reader.json([])
    folder, _, export_name = path.rpartition("/")
    target_path = f"{_rejects_folder(folder)}/{export_name}"
    move_folder(spark, staged_path, target_path)
    return reader.json(target_path, mode="FAILFAST")


def _rejects_folder(folder: str) -> str:
    return f"{folder.rstrip('/')}_rejected"


def _archive_folder(folder: str) -> str:
    return f"{folder.rstrip('/')}_superseded"


def get_current_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest completed export under ``folder``."""
    for number in reversed(numbered_folders(spark, folder, "export")):
        path = f"{folder}/export={number}"
        if is_complete(spark, path):
            return path
    raise FileNotFoundError(f"No finished export lies under {folder}.")


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index actions of the current export, each with its source ``file_name``.

    Records are delimited by the action prefix instead of newlines, so both lines of an action are
    read as one record without a shuffle, and large files remain splittable across tasks.
    """
    records = spark.read.text(
        get_current_export_path(spark, folder), lineSep=_ACTION_START
    )
    lines = split("value", "\n")
    action = from_json(
        concat(lit(_ACTION_START), lines[0]),
        "index struct<_index: string, _id: string>",
    )
    return records.where(col("value") != "").select(
        action["index"]["_index"].alias("_index"),
        action["index"]["_id"].alias("_id"),
        lines[1].alias("_source"),
        substring_index("_metadata.file_path", "/", -2).alias("file_name"),
    )
