"""Upserts by key on plain Parquet, which has no ``MERGE``."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    get,
    getbit,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cinefold.folders import (
    COMPRESSION_OPTIONS,
    SUCCESS_MARKER_OPTIONS,
    get_folder_size,
    is_complete,
    numbered_folders,
)
from cinefold.operators.combine import semi_join, anti_join
from cinefold.operators.keyed import latest_per_key
from cinefold.operators.sieve import bloom_prefilter, should_prefilter
from cinefold.operators.sizing import is_small, estimate_table_bytes

BUCKETS = 32

# Nested batch directories, as (partition name, batches per directory). Finding the latest batch
# takes only a few short listings, regardless of how many batches have been written.
_PARTITION_LEVELS = (("era", 10_000), ("span", 100), ("batch", 1))

# Number of candidate Bloom filter sizes, halving from 1 MB. Parquet keeps the smallest that fits.
_BLOOM_FILTER_SIZES = 10

# Superseded rows are tracked in deletion vectors: one bit per row, in blocks of 64-bit words.
# The vectors are broadcast for tables up to the size limit below.
_WORDS_PER_BLOCK = 64
_BLOOM_FILTER_TABLE_BYTES = 32 * 1024**3

_METADATA_SCHEMA = (
    "deleted boolean, written_in long, era long, span long, batch long, since long"
)


class Batch(NamedTuple):
    """A write that supersedes earlier batches from ``since`` onward; 0 means the whole table."""

    number: int
    since: int


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``, stored as numbered Parquet batches under ``path``.

    Each write appends a batch without modifying existing files, so its cost scales with the batch
    rather than the table. Readers merge later batches onto the base batch (merge-on-read) and
    ignore uncommitted batches. Writes are therefore idempotent, and a failed write leaves the
    table unchanged. Only one writer at a time is supported.

    Without ``order``, the last write wins and keys must be unique within a write. With it, the row
    with the highest values in those columns wins, regardless of write order. Without ``key``, the
    table can only be overwritten in full. ``bucket_by`` hash-partitions batches on that key column.
    Each column in ``looked_up_by`` gets a Parquet Bloom filter, so point lookups skip row groups
    with no matching values. Unlike bucketing, this works for several columns at once.
    ``rows_per_file`` caps the number of rows in each output file.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    looked_up_by: Sequence[str] = ()
    max_batches: int = 32
    rows_per_file: int | None = None

    def is_new(self) -> bool:
        """Return True if no batch has been committed yet."""
        return self.version() == 0

    def version(self) -> int:
        """Return the latest committed batch number, or 0 if there is none."""
        return next((batch.number for batch in self._finished()), 0)

    def upsert(self, df: DataFrame, deletes: Column | None = None) -> DataFrame:
        """Upsert ``df``; rows matching ``deletes`` delete their key instead.

        Returns the upserted rows, read back from the new batch. If ``max_batches`` is exceeded, the
        most recent batches are compacted first. Only ``compact`` rewrites the base batch.
        """
        if self.order:
            df = latest_per_key(df, self.key, self.order)
        live_batches = self._live()
        if len(live_batches) > self.max_batches:
            to_compact = self._recent_and_alike(live_batches[1:])
            self._write(
                self._merged(to_compact), to_compact[0].since, "deleted", "written_in"
            )
        df = df.withColumn("deleted", lit(False) if deletes is None else deletes)
        if not (live_batches or self.order):
            return self.replace(self._present(df))
        return self._write(df, None if live_batches else 0, "deleted")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which must have unique keys, and read it back."""
        return self._write(df, 0)

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the current rows, applying ``key_filter`` to key columns before merging batches."""
        return self._present(self._merged(self._live(), key_filter))

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Read the current rows from only the buckets matching ``bucket_by`` values in ``df``."""
        buckets = df.select(self._bucket()).distinct().collect()
        return self.read(col("bucket").isin([bucket for (bucket,) in buckets]))

    def history(self) -> DataFrame:
        """Read all retained batches, including superseded rows. May contain duplicates."""
        return self._present(self._load(list(self._finished())))

    def changes_after(self, version: int, located: bool = False) -> DataFrame:
        """Return the current row and ``deleted`` flag for each key written after ``version``.

        Rows retain their original batch number, so compaction does not affect the result.
        ``located`` adds each row's ``file_name`` if the result is a plain scan of a single batch.
        """
        batches = [
            batch for batch in self._live() if self.order or batch.number > version
        ]
        changed = self._merged(batches).where(col("written_in") > version)
        file_columns = ["_metadata.file_name"] if located and len(batches) == 1 else []
        return changed.select(*self._fields.names, "deleted", *file_columns)

    def compact(self, deletes_needed: Column | None = None) -> None:
        """Rewrite the table as a single batch, so that reads are plain scans again.

        Tombstones are retained for ``changes_after`` and to suppress late-arriving older rows.
        ``deletes_needed``, a predicate on the key and ``written_in``, limits which are retained.
        """
        df = self._merged(self._live())
        if deletes_needed is not None:
            df = df.where(~col("deleted") | deletes_needed)
        self._write(df, 0, "deleted", "written_in")

    def superseded_folders(self) -> list[str]:
        """List batch directories that new readers skip, for the caller's retention policy."""
        live_numbers = {batch.number for batch in self._live()}
        older_numbers = self._started(self.path, below=max(live_numbers, default=0))
        return [
            self._folder(number)
            for number in sorted(older_numbers)
            if number not in live_numbers
        ]

    def _merged(
        self, batches: list[Batch], key_filter: Column | None = None
    ) -> DataFrame:
        predicate = lit(True) if key_filter is None else key_filter
        base = self._load(batches[:1]).where(predicate)
        if len(batches) <= 1:
            return base
        deltas = self._load(batches[1:]).where(predicate)
        if not is_small(deltas) and should_prefilter(base, deltas.select(*self.key)):
            return self._without_superseded(batches, predicate)
        candidates = (
            deltas.unionByName(semi_join(base, deltas, self.key))
            if self.order
            else deltas
        )
        latest = latest_per_key(candidates, self.key, [*self.order, "written_in"])
        return anti_join(base, deltas, self.key).unionByName(latest)

    def _without_superseded(self, batches: list[Batch], predicate: Column) -> DataFrame:
        """Merge large batches using deletion vectors, shuffling keys rather than full rows."""
        position_columns = {
            "in_file": xxhash64("_metadata.file_path"),
            "at": col("_metadata.row_index"),
        }
        df = self._load(batches).withColumns(position_columns).where(predicate)
        in_base = col("batch") == batches[0].number
        deltas = df.where(~in_base)
        candidates = deltas.unionByName(
            bloom_prefilter(df.where(in_base), deltas, self.key)
        )
        key_window = Window.partitionBy(*self.key).orderBy(
            *map(desc, [*self.order, "written_in"])
        )
        superseded = candidates.withColumn("age", row_number().over(key_window)).where(
            col("age") > 1
        )

        block = floor(col("at") / (64 * _WORDS_PER_BLOCK))
        word = (shiftright("at", 6) % _WORDS_PER_BLOCK).cast("int")
        bit = (col("at") % 64).cast("int")
        word_indices = sequence(lit(0), lit(_WORDS_PER_BLOCK - 1))
        bitmaps = (
            superseded.groupBy("in_file", block.alias("block"), word.alias("word"))
            .agg(
                bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias(
                    "bits"
                )
            )
            .groupBy(
                col("in_file").alias("marked_file"), col("block").alias("marked_block")
            )
            .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("marks"))
            .withColumn(
                "marks", transform(word_indices, lambda i: try_element_at("marks", i))
            )
        )
        if estimate_table_bytes(df) <= _BLOOM_FILTER_TABLE_BYTES:
            bitmaps = broadcast(bitmaps)
        same_block = (col("in_file") == col("marked_file")) & (
            block == col("marked_block")
        )
        is_current = getbit(zeroifnull(get("marks", word)), bit) == 0
        return (
            df.join(bitmaps, same_block, "left")
            .where(is_current)
            .drop(*position_columns, *bitmaps.columns)
        )

    def _recent_and_alike(self, batches: list[Batch]) -> list[Batch]:
        """Select the most recent batches for size-tiered compaction.

        Takes the last two, then earlier ones until one exceeds twice the total size selected. A row
        is thus rewritten only when its batch grows by half, a logarithmic number of times.
        """
        sizes = [
            get_folder_size(self.spark, self._folder(batch.number)) for batch in batches
        ]
        count = 2
        while count < len(sizes) and sizes[-count - 1] <= 2 * sum(sizes[-count:]):
            count += 1
        return batches[-count:]

    def _write(
        self, df: DataFrame, since: int | None, *metadata_columns: str
    ) -> DataFrame:
        number = next(self._started(self.path), 0) + 1
        batch = Batch(number, number if since is None else since)
        columns = [col(field.name).cast(field.dataType) for field in self._fields]
        df = df.select(*columns, *metadata_columns)
        partition_columns = list(self.partition_by)
        if self.bucket_by:
            df = df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
            partition_columns.append("bucket")
        options = (
            SUCCESS_MARKER_OPTIONS
            | COMPRESSION_OPTIONS
            | _bloom_filter_options(self.looked_up_by)
        )
        if self.rows_per_file:
            options["maxRecordsPerFile"] = self.rows_per_file
        df.write.options(**options).partitionBy(*partition_columns).parquet(
            self._files(batch)
        )
        return self._present(self._load([batch]))

    def _load(self, batches: list[Batch]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, {_METADATA_SCHEMA}, bucket long"
        )
        if batches:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self._files, batches)).withColumns(
            {
                "deleted": col("deleted").eqNullSafe(True),
                "written_in": coalesce("written_in", "batch"),
            }
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.where(~col("deleted").eqNullSafe(True)).select(self._fields.names)

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.bucket_by), lit(BUCKETS))

    def _folder(self, number: int) -> str:
        return "/".join(
            [
                self.path,
                *(f"{name}={number // size}" for name, size in _PARTITION_LEVELS),
            ]
        )

    def _files(self, batch: Batch) -> str:
        return f"{self._folder(batch.number)}/since={batch.since}"

    def _started(
        self, parent: str, below: float = math.inf, depth: int = 0
    ) -> Iterator[int]:
        """Yield all batch numbers, committed or not, newest first, listing directories lazily."""
        name, size = _PARTITION_LEVELS[depth]
        for number in reversed(numbered_folders(self.spark, parent, name)):
            if number * size >= below:
                continue
            if size == 1:
                yield number
            else:
                yield from self._started(f"{parent}/{name}={number}", below, depth + 1)

    def _finished(self, below: float = math.inf) -> Iterator[Batch]:
        """Yield the committed batches, newest first."""
        for number in self._started(self.path, below):
            for since in numbered_folders(self.spark, self._folder(number), "since"):
                if is_complete(self.spark, self._files(Batch(number, since))):
                    yield Batch(number, since)

    def _live(self) -> list[Batch]:
        """Return the committed batches that have not been superseded, oldest first."""
        live_batches, remaining = [], self._finished()
        while (batch := next(remaining, None)) is not None:
            live_batches.append(batch)
            if batch.since == 0:
                break
            if batch.since < batch.number:
                remaining = self._finished(below=batch.since)
        return live_batches[::-1]


def _bloom_filter_options(columns: Sequence[str]) -> dict[str, bool | int]:
    options = {"parquet.bloom.filter.adaptive.enabled": True}
    for name in columns:
        options[f"parquet.bloom.filter.enabled#{name}"] = True
        options[f"parquet.bloom.filter.candidates.number#{name}"] = _BLOOM_FILTER_SIZES
    return options


def publish(df: DataFrame, path: str, looked_up_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = KeyedTable(
        df.sparkSession, path, get_schema_ddl(df), looked_up_by=looked_up_by
    )
    return table.replace(df)


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string, with all fields nullable."""
    return df.schema.toNullable().toDDL()


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a row of literals in one partition, to save an offset or pointer as one small file."""
    return spark.range(1, numPartitions=1).select(*columns)
