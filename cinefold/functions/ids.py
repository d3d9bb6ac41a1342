"""Compact binary encoding for ids, since hexadecimal text compresses poorly in shuffles.

The encoding is lossless for any string. A canonical UUID takes 16 bytes. Other ids keep their raw
bytes, plus a padding byte if they are 16 bytes or longer, so the length identifies the format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
_UUID_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))


def pack_id(text: Column) -> Column:
    """Encode an id as binary, preserving equality but not sort order."""
    raw_bytes = text.cast("binary")
    return (
        when(text.rlike(_UUID_PATTERN), unhex(replace(text, lit("-"))))
        .when(octet_length(text) < _UUID_BYTES, raw_bytes)
        .otherwise(concat(raw_bytes, lit(b"\0")))
    )


def unpack_id(packed: Column) -> Column:
    """Decode the output of ``pack_id`` back to the original string."""
    size = length(packed)
    groups = (F.hex(substring(packed, *group)) for group in _UUID_GROUPS)
    return (
        when(size == _UUID_BYTES, lower(concat_ws("-", *groups)))
        .when(size < _UUID_BYTES, packed.cast("string"))
        .otherwise(substring(packed, 1, size - 1).cast("string"))
    )


def unpack_entries(entries: Column | str, label: str) -> Column:
    """Unpack the ids in an array of ``(id, <label>)`` structs and sort it in ascending order."""

    def unpack_entry(entry: Column) -> Column:
        return struct(unpack_id(entry["id"]).alias("id"), entry[label].alias(label))

    return sort_array(transform(entries, unpack_entry))
