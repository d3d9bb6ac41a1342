"""Source datasets for the tests. All films, names and malformed JSON are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cinefold.model import TABLES
from cinefold.sources.handover import (
    INDEX_LOG,
    INDEX_LOG_SCHEMA,
    SYNC_STATE,
    SYNC_STATE_SCHEMA,
)

Tables = dict[str, list[tuple]]

SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    **{table.changes_name: table.changes_schema for table in TABLES},
    INDEX_LOG: INDEX_LOG_SCHEMA,
    SYNC_STATE: SYNC_STATE_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_source(source_dir: Path, tables: Tables, files: int = 1) -> str:
    """Write a source directory. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        for part in range(files if rows else 1):
            add_file(source_dir, name, rows[part::files])
    return str(source_dir)


def add_file(source_dir: Path | str, name: str, rows: list[tuple]) -> None:
    """Append ``rows`` to a source table as a new Parquet file."""
    table_dir = Path(source_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _arrow_table(rows, SCHEMAS[name]), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow, which avoids the Python workers a plain list would start."""
    return spark.createDataFrame(_arrow_table(rows, schema))


def _arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    columns = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(columns))


def day(month: int, day_of_month: int = 1) -> datetime:
    return datetime(2021, month, day_of_month)


# A catalogue small enough to verify by hand. Film f2, person p1 and genre g2 are newer than the
# cursors, and film f4's timestamp equals its cursor.
SMALL: Tables = {
    "film_work": [
        ("f1", "Alpha", "First", 8.5, day(1)),
        ("f2", "Beta, Again", None, None, day(3)),
        ("f3", "No Genre", "Third", 5.0, day(1)),
        ("f4", "No Cast", "Fourth", 0.0, day(2)),
        ("f5", None, "Untitled", 1.0, day(1)),
        ("f6", "Nameless Cast", "Sixth", 2.0, day(1)),
    ],
    "person": [
        ("p1", "Ann Lee", day(3, 2)),
        ("p2", "Ann Lee", day(1)),
        ("p3", "Doe, Jr.", day(1)),
        ("p4", "Яна Ким", day(1)),
        ("p5", "No Credits", day(1)),
        ("p6", None, day(1)),
    ],
    "genre": [
        ("g1", "Drama", "Serious", day(1)),
        ("g2", "Comedy", None, day(3, 3)),
        ("g3", "Unused", "No films", day(1)),
        ("g4", None, "No name", day(1)),
    ],
    "person_film_work": [
        ("f1", "p1", "actor"),
        ("f1", "p1", "actor"),
        ("f1", "p2", "actor"),
        ("f1", "p3", "writer"),
        ("f1", "p3", "director"),
        ("f1", "p4", "director"),
        ("f2", "p2", "producer"),
        ("f5", "p4", "actor"),
        ("f6", "p6", "actor"),
        ("f9", "p1", "writer"),
    ],
    "genre_film_work": [
        ("f1", "g1"),
        ("f1", "g2"),
        ("f2", "g1"),
        ("f4", "g1"),
        ("f5", "g1"),
        ("f6", "g2"),
    ],
    "sync_state": [
        (name, "2021-02-01 00:00:00") for name in ("film_work", "person", "genre")
    ],
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_TEXTS = [
    "",
    " ",
    "Ann Lee",
    " ann  LEE",
    "Doe, Jr.",
    "Doe",
    ",",
    'say "hi" \\ there',
    "two\nlines\r\n\tand more",
    '{"index":{"_index":"movies"}}',
    "Яна Ким",
    "яна ким",
    "René",
    "Zed",
    "amy",
    "long " * 40,
    "～",
    "\U0001f3ac",
]
_EDGE_CASE_IDS = ["", "a,b", "same", "～", "\U0001f3ac", 'q"00']
_RATINGS = [None, 0.0, -1.0, 10.0, 83.0, 7.3, 7.3, 8.0, 0.1 + 0.2, 5.55]
_ROLES = (
    8 * ["actor"] + 3 * ["writer", "director"] + ["Actor", " writer ", "producer", ""]
)

# In New York, the first timestamp falls in a DST gap and the second in a DST overlap.
_CURSOR = datetime(2024, 3, 10, 2, 30)
_COMMIT_STARTS = [
    _CURSOR,
    datetime(2024, 11, 3, 1),
    datetime(2024, 7, 3),
    datetime(2024, 7, 5),
]
_STEPS = [
    timedelta(minutes=minutes)
    for minutes in (-120, -60, -5, 0, 0, 2, 5, 10, 55, 60, 65)
]
_TICKS = [timedelta(microseconds=micros) for micros in (-1, 0, 0, 0, 1)]


def generate_edge_case_tables(seed: int, films: int = 120) -> Tables:
    """Generate random tables with nulls, duplicates, ties, orphans, hot keys and malformed JSON."""
    return _EdgeCaseGenerator(seed, films).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int, films: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.films = films
        self.ids = {
            prefix: [*(f"{prefix}{i}" for i in range(count)), *_EDGE_CASE_IDS]
            for prefix, count in (("f", films), ("p", films), ("g", 8))
        }

    def tables(self) -> Tables:
        credits = [self.credit() for _ in range(4 * self.films)] + 30 * [
            ("f1", "p1", "actor")
        ]
        tags = [self.tag() for _ in range(3 * self.films)] + 30 * [("f2", "g1")]
        tags += [
            (film_id, "g0") for film_id in self.ids["f"] if self.random.random() < 0.9
        ]
        tables = {"person_film_work": credits, "genre_film_work": tags}
        for name, make_row in (
            ("person_film_work", self.credit),
            ("genre_film_work", self.tag),
        ):
            links = self.random.sample(tables[name], 20) + [
                make_row() for _ in range(40)
            ]
            tables[f"{name}_changes"] = self.changes(
                self.random.choices(links, k=self.films)
            )
        for name, make_row in (
            ("film_work", self.film),
            ("person", self.person),
            ("genre", self.genre),
        ):
            ids = self.ids[name[0]]
            tables[name] = [make_row(entity_id) for entity_id in ids]
            tables[f"{name}_changes"] = self.changes(
                [make_row(self.id(name[0], 0.1)) for _ in ids]
            )
        invalid_cursor = self.pick(
            [None, "2024-03-10", "2024-02-30 00:00:00", f"{_CURSOR}\n"]
        )
        cursors = [
            str(_CURSOR),
            str(_CURSOR),
            self.pick([str(_CURSOR), invalid_cursor]),
        ]
        tables[SYNC_STATE] = list(
            zip(self.random.sample(["film_work", "person", "genre"], 3), cursors)
        )
        tables[INDEX_LOG] = self.arriving(
            [self.action(i) for i in range(3 * self.films)]
        )
        return tables

    def rarely(self, rare_value, default, probability: float = 0.04):
        return rare_value if self.random.random() < probability else default

    def id(self, prefix: str, unknown_rate: float = 0.02) -> str:
        known_id = self.rarely(f"{prefix}0", self.pick(self.ids[prefix]), 0.25)
        return self.rarely(f"new{self.random.randrange(4)}", known_id, unknown_rate)

    def text(self) -> str | None:
        return self.rarely(None, self.pick(_TEXTS), 0.06)

    def near(self, base_time: datetime) -> datetime:
        return base_time + self.pick(_STEPS) + self.pick(_TICKS)

    def stamp(self) -> datetime | None:
        old_timestamp = datetime(2023, 1, 1) + self.pick(_TICKS)
        return self.rarely(None, self.rarely(self.near(_CURSOR), old_timestamp, 0.3))

    def film(self, film_id: str) -> tuple:
        fields = (self.text(), self.text(), self.pick(_RATINGS))
        return film_id, *self.rarely(("Zed", None, 7.3), fields, 0.3), self.stamp()

    def person(self, person_id: str) -> tuple:
        return person_id, self.text(), self.stamp()

    def genre(self, genre_id: str) -> tuple:
        return (
            genre_id,
            "Drama" if genre_id == "g0" else self.text(),
            self.text(),
            self.stamp(),
        )

    def ends(self, target_prefix: str) -> tuple:
        return tuple(
            self.rarely(None, self.id(prefix), 0.02) for prefix in ("f", target_prefix)
        )

    def credit(self) -> tuple:
        return *self.ends("p"), self.rarely(None, self.pick(_ROLES), 0.01)

    def tag(self) -> tuple:
        return self.ends("g")

    def changes(self, rows: list[tuple]) -> list[tuple]:
        ops = ["insert", "insert", "update", "update", "delete", "DELETE"]
        return self.arriving(
            [
                (change_id, self.near(self.pick(_COMMIT_STARTS)), self.pick(ops), *row)
                for change_id, row in enumerate(rows)
            ]
        )

    def arriving(self, rows: list[tuple]) -> list[tuple]:
        """Return the rows in random order, with 10% of them duplicated."""
        rows = rows + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def action(self, action_id: int) -> tuple:
        index = self.pick(
            4 * ["movies", "persons"] + 2 * ["genres"] + ["Movies/old", ""]
        )
        doc_id = self.id({"persons": "p", "genres": "g"}.get(index, "f"))
        text_fields = ("title", "description", "director", "full_name", "name")
        array_fields = ("genre", "roles", "actors_names", "writers_names")
        document = {
            "id": doc_id,
            "imdb_rating": self.pick([*_RATINGS, 8]),
            **{name: self.rarely("Zed", self.text(), 0.5) for name in text_fields},
            **{name: [self.damaged(self.text())] for name in array_fields},
            "actors": self.entries("p", "name"),
            "writers": self.entries("p", "name"),
            "films": self.entries("f", "title"),
        }
        payload = json.dumps(
            self.damaged_object(document), ensure_ascii=self.pick([True, False])
        )
        malformed = self.pick(
            [
                None,
                "",
                "[]",
                "null",
                payload[:-1],
                f"{payload} x",
                f"{payload},1]",
                f"[{payload}]",
            ]
        )
        return (
            action_id,
            self.near(datetime(2024, 3, 1)),
            index,
            doc_id,
            self.rarely(malformed, f" {payload}\n", 0.15),
        )

    def entries(self, prefix: str, text_field: str) -> list:
        entries = (
            {"id": self.id(prefix), text_field: self.text()}
            for _ in range(self.random.randrange(4))
        )
        return [self.damaged(self.damaged_object(entry)) for entry in entries]

    def damaged(self, value):
        return self.rarely(
            self.pick([None, 7, "7.3", True, [], {}, [None], "[]", "null"]), value
        )

    def damaged_object(self, fields: dict) -> dict:
        return {
            self.rarely(name.upper(), name): self.damaged(value)
            for name, value in fields.items()
        }
