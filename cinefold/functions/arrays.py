"""Array expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    lit,
    transform,
    try_element_at,
    when,
)


def array_or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def sorted_distinct(values: Column | str) -> Column:
    """Deduplicate and sort an array by code point, nulls last. A null array is treated as empty."""
    return array_sort(array_distinct(array_or_empty(values)))


def last_element(values: Column | str) -> Column:
    """Return the last element, or null if there is none."""
    return try_element_at(values, lit(-1))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )


def empty_string_array() -> Column:
    """Return an empty array of strings."""
    return array().cast("array<string>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
