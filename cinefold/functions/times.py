"""Time-zone-independent expressions for ``timestamp_ntz`` columns.

Spark's ``date_format``, ``date_trunc`` and ``timestamp_diff`` use the session time zone and shift
timestamps that fall in a daylight-saving gap, while Python ``datetime`` literals use the system
time zone. These helpers avoid both conversions.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    make_dt_interval,
    pmod,
    substring_index,
    when,
)

_EPOCH = datetime(1970, 1, 1)

# Cursors are serialized as yyyy-MM-dd HH:mm:ss.
_CURSOR_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def timestamp_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(value.isoformat() if value else None).cast("timestamp_ntz")


def parse_cursor(text: Column) -> Column:
    """Parse a cursor string, returning null if it is malformed or not a valid timestamp."""
    return when(text.rlike(_CURSOR_PATTERN), text.try_cast("timestamp_ntz"))


def format_cursor(ts: Column) -> Column:
    """Format a timestamp as a cursor string, dropping fractional seconds."""
    return substring_index(ts.cast("string"), ".", 1)


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds."""
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def slot(ts: Column, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing ``ts``, in epoch microseconds."""
    micros = micros_between(timestamp_literal(_EPOCH), ts)
    return micros - pmod(micros, lit(duration // timedelta(microseconds=1)))
