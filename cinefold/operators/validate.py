"""Validate documents against a schema, using nullability to mark required fields."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, exists, forall, isnull, lit
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from cinefold.functions.arrays import names_where
from cinefold.functions.json_text import (
    as_array,
    as_number,
    as_objects,
    as_string,
    is_void,
    get_member,
)


def validate(documents: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their ``schema`` types and list invalid fields in ``errors``, in order.

    A required field is invalid if it is null, or is an array that contains a null or is empty
    despite being marked ``non_empty``.
    """
    typed_columns = {
        field.name: col(field.name).cast(field.dataType.simpleString())
        for field in schema
    }
    errors = names_where(
        {field.name: _is_invalid_field(field) for field in schema if not field.nullable}
    )
    return documents.withColumns({**typed_columns, "errors": errors})


def is_valid() -> Column:
    """Return whether a row's ``errors`` array is empty."""
    return array_size("errors") == 0


def _is_invalid_field(field: StructField) -> Column:
    value = col(field.name)
    if not isinstance(field.dataType, ArrayType):
        return value.isNull()
    has_null = coalesce(exists(value, isnull), lit(True))
    return (
        has_null | (array_size(value) == 0) if field.metadata["non_empty"] else has_null
    )


def json_errors(document: Column, schema: StructType) -> Column:
    """Return the sorted names of the fields in a parsed JSON object that violate ``schema``.

    Types are not coerced and unknown fields are ignored. An optional field may be missing or null;
    a non-nullable array may be missing or empty, but not null.
    """
    fields = sorted(schema, key=lambda field: field.name)
    return names_where(
        {field.name: ~_member_matches_schema(document, field) for field in fields}
    )


def _member_matches_schema(parent: Column, field: StructField) -> Column:
    value = get_member(parent, field.name)
    if field.nullable:
        return is_void(value) | _matches_type(value, field.dataType)
    if isinstance(field.dataType, ArrayType):
        return value.isNull() | _matches_type(value, field.dataType)
    return _matches_type(value, field.dataType)


def _matches_type(value: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, ArrayType):
        return (
            as_string(value) if isinstance(data_type, StringType) else as_number(value)
        ).isNotNull()
    element_type = data_type.elementType
    if isinstance(element_type, StructType):
        all_match = forall(
            as_objects(value),
            lambda record: _record_matches_schema(record, element_type),
        )
    else:
        all_match = forall(
            as_array(value), lambda element: _matches_type(element, element_type)
        )
    return coalesce(all_match, lit(False))


def _record_matches_schema(record: Column, schema: StructType) -> Column:
    return reduce(
        operator.and_, [_member_matches_schema(record, field) for field in schema]
    )
