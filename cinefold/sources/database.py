"""Read the catalogue from a relational database over JDBC."""

from __future__ import annotations

import math
import re
import uuid
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise, product

from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cinefold.model import TABLES, Link, Table
from cinefold.retry import RetryPolicy
from cinefold.sources.catalogue import Catalogue
from cinefold.tables import publish


@dataclass(frozen=True)
class Database:
    """JDBC settings for the catalogue. ``connections`` limits concurrent reads per table."""

    url: str
    schema: str = "content"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 16
    fetch_size: int = 10_000
    retry: RetryPolicy = RetryPolicy()

    def __post_init__(self) -> None:
        if not re.fullmatch(r"jdbc:\w+:.+", self.url):
            raise ValueError(
                "The database url must have the form jdbc:<product>:<address>."
            )
        if not re.fullmatch(r"[A-Za-z_]\w*", self.schema):
            raise ValueError(f"{self.schema!r} is not a plain schema name.")
        if self.password is not None and not self.user:
            raise ValueError("A database password needs a user.")
        if self.connections < 1 or self.fetch_size < 1:
            raise ValueError("connections and fetch_size must be at least 1.")


def read_database(spark: SparkSession, database: Database) -> Catalogue:
    """Read the live tables, pushing timestamp filters and column pruning down to the database."""
    return Catalogue(lambda table: _read_table(spark, database, table))


def land_catalogue(
    spark: SparkSession, database: Database, landing_path: str
) -> Catalogue:
    """Copy the five tables to ``landing_path``, which any job can then use as its source folder.

    Each file holds a sorted id range, with a Bloom filter on each id column, so a lookup of a few
    ids skips most of a table regardless of which id column of a link it filters on.

    A read that fails with a database error is retried with backoff. Once retries are exhausted
    the error is raised, and readers continue to see that table's previous copy.
    """

    def land_table(table: Table) -> DataFrame:
        df = _read_table(spark, database, table).sortWithinPartitions(*table.key)
        return publish(df, f"{landing_path}/{table.name}", table.id_columns)

    run_with_retry = partial(database.retry.run, transient=is_database_error)
    landed = {table: run_with_retry(partial(land_table, table)) for table in TABLES}
    return Catalogue(landed.__getitem__)


def is_database_error(error: Exception) -> bool:
    """Check whether a ``java.sql.SQLException`` caused ``error``, on connect or inside a task."""
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
    else:
        cause = error._origin if isinstance(error, CapturedException) else None
    while cause is not None:
        if cause.getClass().forName("java.sql.SQLException").isInstance(cause):
            return True
        cause = cause.getCause()
    return False


def split_predicates(table: Table, connections: int) -> list[str]:
    """Build at most ``connections`` JDBC partition predicates; each row matches exactly one.

    Rows are partitioned by id, which is indexed and evenly distributed, whereas a bulk import
    gives many rows the same timestamp. Links are partitioned by both ids, so a hot film or person
    spans several partitions.
    """
    if isinstance(table, Link):
        columns, num_ranges = ["film_work_id", table.target_column], math.isqrt(
            connections
        )
    else:
        columns, num_ranges = ["id"], connections
    ranges = [_id_ranges(column, num_ranges) for column in columns]
    return [" AND ".join(predicates) for predicates in product(*ranges)]


def _id_ranges(column: str, num_ranges: int) -> list[str]:
    """Build equal-width UUID range predicates, open-ended to cover non-UUID text and nulls."""
    bounds = [uuid.UUID(int=2**128 * i // num_ranges) for i in range(1, num_ranges)]
    if not bounds:
        return ["1 = 1"]
    return [
        f"({column} < '{bounds[0]}' OR {column} IS NULL)",
        *[
            f"{column} >= '{low}' AND {column} < '{high}'"
            for low, high in pairwise(bounds)
        ],
        f"{column} >= '{bounds[-1]}'",
    ]


def _read_table(spark: SparkSession, database: Database, table: Table) -> DataFrame:
    options = {
        "user": database.user,
        "password": database.password,
        "fetchsize": str(database.fetch_size),
        "preferTimestampNTZ": "true",
    }
    df = spark.read.jdbc(
        database.url,
        f"{database.schema}.{table.name}",
        predicates=split_predicates(table, database.connections),
        properties={
            name: value for name, value in options.items() if value is not None
        },
    )
    expected_schema = StructType.fromDDL(table.schema)
    df = df.select(expected_schema.names)
    # Any cast, even a no-op, prevents predicate pushdown on its column.
    casts = {
        expected.name: col(expected.name).cast(expected.dataType)
        for expected, actual in zip(expected_schema, df.schema)
        if expected.dataType != actual.dataType
    }
    return df.withColumns(casts)
