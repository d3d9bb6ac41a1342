"""Small test corpora and plain Python helpers for the brute-force reference implementations.

All texts in this module are synthetic.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Hashable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÄÖ ß İ 映画\u00a0no\u2003break \U0001f3ac e\u0301 J\u030c",
    "nul\x00byte \x1c and\x85controls",
    "\n\nleading and trailing\n\n",
    "x" * 5_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, arrow_schema)
    return spark.createDataFrame(table, schema).repartition(3)


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each of ``names``, with the column name as its value."""
    return rows.withColumns({name: lit(name) for name in names})


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_supplied_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    values = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values()))


def random_words(rng: random.Random, length: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
