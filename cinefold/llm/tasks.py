"""Helpers for running NumPy and Arrow code in Spark tasks, on slices of bounded size."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinefold.folders import ScratchSpace
from cinefold.session import ship_package

# Vectorized code needs a few dozen bytes of memory per byte of input text.
SLICE_BYTES = 1 << 20

# Within a ``workspace``, a step's shuffle files are cleaned up once its output is written, and
# Arrow batches sent to Python workers are capped at 8 MB.
_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

Columns = Mapping[str, np.ndarray | pa.Array | list]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column followed by any other columns.

    ``func`` receives whole texts, about ``slice_bytes`` at a time, and returns one value per text.
    Null texts are replaced with empty strings, and invalid UTF-8 bytes with U+FFFD.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        end_offsets = np.cumsum(pc.binary_length(columns[0]).to_numpy(), dtype=np.int64)
        bounds = [
            0,
            *(np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1),
            len(end_offsets),
        ]
        results = (
            func(*(col[start:end] for col in columns))
            for start, end in itertools.pairwise(bounds)
        )
        return pa.concat_arrays(list(results))

    ship_package(SparkSession.active())
    udf = arrow_udf(apply_in_slices, return_type)
    return lambda text, *other_cols: udf(
        make_valid_utf8(coalesce(text, lit(""))), *other_cols
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the equal-length arrays in ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values``, which must be sorted by row index, into ``num_rows`` lists."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``mapInArrow`` after shipping this package, which the workers may not have installed."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Group by the integer column ``key`` and call ``func`` on an iterator of each group's batches.

    Rows are sorted by ``order``, so ``func`` can buffer the leading rows and stream the rest.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def split_by_key(batches):
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            yield from (batch[start:end] for start, end in itertools.pairwise(bounds))

    def apply_per_group(batches):
        for _, group in itertools.groupby(
            split_by_key(batches), lambda batch: batch[key][0]
        ):
            for columns in func(group):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    # An explicit partition count stops AQE from coalescing these small but compute-heavy partitions.
    partitioned = df.repartition(get_shuffle_partitions(df), key)
    return map_batches(
        partitioned.sortWithinPartitions(key, *order), apply_per_group, schema
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a ``ScratchSpace``, temporarily configuring Spark for low disk and worker memory use."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    for name, value in _LOW_RESOURCE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        with ScratchSpace(spark) as scratch:
            yield scratch
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
