"""Versioned copies of the indexes, with a pointer to the live generation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cinefold.folders import numbered_folders
from cinefold.sinks.index_store import IndexStore
from cinefold.tables import KeyedTable, create_single_row_df


class IndexGenerations:
    """Numbered index stores under ``path``. A single pointer update switches all indexes.

    Generation 0 is stored directly in ``path`` and is live until the first switch.
    """

    def __init__(self, spark: SparkSession, path: str, page_size: int | None = None):
        self._spark = spark
        self._path = path
        self._page_size = page_size
        self._pointer = KeyedTable(spark, f"{path}/pointer", "live int, previous int")

    def store(self, generation: int) -> IndexStore:
        folder = generation_folder(self._path, generation)
        return IndexStore(self._spark, folder, page_size=self._page_size)

    def live_store(self) -> IndexStore:
        return self.store(self.live())

    def begin(self, max_timestamps: DataFrame) -> int:
        """Allocate a generation number and save its ``(source_table, stamp)`` high-water marks."""
        generation = (
            max(numbered_folders(self._spark, self._path, "generation"), default=0) + 1
        )
        self._stamps(generation).replace(max_timestamps)
        return generation

    def built_up_to(self, generation: int) -> dict[str, datetime]:
        """Return the per-table timestamps saved by ``begin``, from which a sync must resume."""
        return dict(self._stamps(generation).read().dropna().collect())

    def live(self) -> int:
        """Return the generation that readers currently use."""
        return self._pointed("live") or 0

    def previous(self) -> int | None:
        """Return the previously live generation, or ``None`` if it was never written."""
        return self._pointed("previous")

    def switch_to(self, generation: int) -> None:
        previous = None if self.live_store().table.is_new() else self.live()
        pointer = [lit(generation).alias("live"), lit(previous).alias("previous")]
        self._pointer.replace(create_single_row_df(self._spark, *pointer))

    def roll_back(self) -> None:
        """Undo the last switch."""
        previous = self.previous()
        if previous is None:
            raise LookupError("There is no earlier generation to go back to.")
        self.switch_to(previous)

    def _pointed(self, column: str) -> int | None:
        return None if self._pointer.is_new() else self._pointer.read().first()[column]

    def _stamps(self, generation: int) -> KeyedTable:
        folder = f"{generation_folder(self._path, generation)}/built_up_to"
        return KeyedTable(
            self._spark, folder, "source_table string, stamp timestamp_ntz"
        )


def generation_folder(path: str, generation: int) -> str:
    return f"{path}/generation={generation}" if generation else path
