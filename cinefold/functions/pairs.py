"""Pack and unpack the ``id,label`` strings that some loaders use for nested records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, get, lit, split, struct, substring_index

SEPARATOR = ","


def pack_pair(identifier: Column | str, label: Column | str) -> Column:
    """Format a pair as ``id,label``, treating nulls as empty strings."""
    return concat_ws("", identifier, lit(SEPARATOR), label)


def unpack_pair(packed: Column | str) -> Column:
    """Split on the first comma into an ``(id, label)`` struct, preserving commas in the label."""
    parts = split(packed, SEPARATOR, 2)
    return struct(get(parts, 0).alias("id"), get(parts, 1).alias("label"))


def truncate_at_comma(label: Column | str) -> Column:
    """Truncate a label at its first comma, as a reader that splits on every comma would."""
    return substring_index(label, SEPARATOR, 1)
