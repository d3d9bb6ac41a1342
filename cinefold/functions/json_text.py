"""Serialize documents to JSON and parse untrusted JSON.

Untrusted JSON is parsed one level at a time. Each *value* is represented as text: a JSON string is
a marker followed by its content, and any other type is raw JSON whose strings have the same marker.
This preserves types without using VARIANT, which has a size limit and rejects duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from cinefold.functions.arrays import let

_UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1))
_STRICT_JSON_OPTIONS = {
    **_UNLIMITED_LENGTH_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Adding a space after every quote marks each string. After a closing quote it is just whitespace.
_MARKER = " "
_QUOTE, _MARKED_QUOTE = '"', '"' + _MARKER

# Unicode-escaped quotes are normalized so that they get a marker like any other quote.
_UNICODE_ESCAPED_QUOTE = r"\u0022"
_ESCAPED_QUOTE_PATTERN = rf"(?<!\\)((?:\\\\)*+)\{_UNICODE_ESCAPED_QUOTE}"


def json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a compact JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def json_member(field: Column | str) -> Column:
    """Serialize a single field as ``"name":value``."""
    return regexp_replace(json_object(field), r"\A\{|\}\z", "")


def parse_document(text: Column | str, schema: StructType) -> Column:
    """Parse the output of ``json_object`` back into a struct."""
    return from_json(text, schema.simpleString(), _UNLIMITED_LENGTH_OPTIONS)


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a map of members, or null unless it is exactly one valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array and accepted only if the next element is a sentinel, whose unmarked key the input
    cannot forge. Documents, strings and arrays may have any length; the parser's only limits are
    50,000 characters per key and about 1,000 levels of nesting.
    """
    requoted = regexp_replace(text, _ESCAPED_QUOTE_PATTERN, r'$1\\"')
    normalized = when(text.contains(_UNICODE_ESCAPED_QUOTE), requoted).otherwise(text)
    marked = replace(normalized, lit(_QUOTE), lit(_MARKED_QUOTE))
    wrapped = from_json(
        concat(lit('{"pair":['), marked, lit(',{"seal":1}]}')),
        "pair array<map<string, string>>, damaged string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"},
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["damaged"].isNull() & map_contains_key(
            get(parsed["pair"], 1), "seal"
        )
        return when(is_valid, get(parsed["pair"], 0))

    return let(wrapped, unwrap)


def get_member(members: Column, name: str) -> Column:
    """Return a member's value, or null if it is missing. Duplicate keys use the last value."""
    offset_from_end = array_position(reverse(map_keys(members)), _MARKER + name).cast(
        "int"
    )
    value = element_at(map_values(members), -offset_from_end)
    return when(offset_from_end > 0, coalesce(value, lit("null")))


def member_names(members: Column) -> Column:
    return transform(map_keys(members), as_string)


def is_void(value: Column) -> Column:
    """Return whether a value is missing or JSON ``null``."""
    return value.isNull() | (value == "null")


def as_string(value: Column) -> Column:
    """Decode a JSON string. Return null for any other type."""
    content = substr(value, lit(len(_MARKER) + 1))
    return when(
        value.startswith(_MARKER), replace(content, lit(_MARKED_QUOTE), lit(_QUOTE))
    )


def as_number(value: Column) -> Column:
    """Parse a JSON number as a double. Return null for any other type."""
    # The parser emits a quoted infinity for numbers that overflow a double.
    return when(
        ~value.startswith(_MARKER), btrim(value, lit(_QUOTE)).try_cast("double")
    )


def as_array(value: Column) -> Column:
    """Parse a JSON array, mapping ``null`` elements to SQL null. Return null for any other type."""
    return when(
        value.startswith("["), from_json(value, "array<string>", _STRICT_JSON_OPTIONS)
    )


def as_object(value: Column) -> Column:
    """Parse a JSON object into a map of members. Return null for any other type."""
    return when(
        value.startswith("{"),
        from_json(value, "map<string, string>", _STRICT_JSON_OPTIONS),
    )


def as_objects(value: Column) -> Column:
    """Apply ``as_object`` to each element of a JSON array, parsing only once if all are objects."""
    single_pass = from_json(value, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    per_element = transform(as_array(value), as_object)
    return when(value.startswith("["), coalesce(single_pass, per_element))
