"""Persistent polling cursors: one high-water mark per index and source table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from cinefold.functions.times import timestamp_literal
from cinefold.tables import KeyedTable, create_single_row_df

_SCHEMA = (
    "target string, source string, previous timestamp_ntz, changed bigint, "
    "high_water timestamp_ntz, cycle int, overlap bigint"
)


class Subscription(NamedTuple):
    """A ``target`` index and a ``source`` table that it polls."""

    target: str
    source: str


@dataclass(frozen=True)
class Cursor:
    """Sync progress: rows are indexed up to ``high_water``, and ``cycle`` found ``changed`` rows.

    With a lookback, ``overlap`` is a digest of the rows that the next poll will re-read.
    """

    high_water: datetime | None = None
    previous: datetime | None = None
    changed: int = 0
    cycle: int = 0
    overlap: int | None = None


class CursorTable:
    """Stores one cursor per subscription. Saves are atomic and leave earlier versions intact."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _SCHEMA, key=Subscription._fields)

    def load(self) -> dict[Subscription, Cursor]:
        if self.table.is_new():
            return {}
        return {
            Subscription(row.target, row.source): Cursor(
                row.high_water, row.previous, row.changed, row.cycle, row.overlap
            )
            for row in self.table.read().collect()
        }

    def save(self, cursors: Mapping[Subscription, Cursor]) -> DataFrame:
        """Replace the saved cursors with ``cursors`` and return the table as read back."""
        rows = [
            struct(
                lit(subscription.target).alias("target"),
                lit(subscription.source).alias("source"),
                timestamp_literal(cursor.previous).alias("previous"),
                lit(cursor.changed).cast("bigint").alias("changed"),
                timestamp_literal(cursor.high_water).alias("high_water"),
                lit(cursor.cycle).alias("cycle"),
                lit(cursor.overlap).cast("bigint").alias("overlap"),
            )
            for subscription, cursor in cursors.items()
        ]
        return self.table.replace(
            create_single_row_df(self.table.spark, inline(array(*rows)))
        )
