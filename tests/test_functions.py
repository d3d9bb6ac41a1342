import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import array, array_size, isnull, lit, struct, transform

from cinefold.functions.arrays import sorted_distinct, last_element
from cinefold.functions.json_text import (
    as_array,
    as_number,
    as_object,
    as_objects,
    as_string,
    is_void,
    json_member,
    get_member,
    parse_object,
)
from cinefold.functions.pairs import truncate_at_comma, pack_pair, unpack_pair
from cinefold.functions.times import (
    format_cursor,
    hour_start,
    micros_between,
    timestamp_literal,
    parse_cursor,
    slot,
)

# Falls in the daylight saving time gap of the `strained` session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 5, 999_999)


@pytest.fixture
def value(strained):
    return (
        lambda expression: strained.range(1, numPartitions=1)
        .select(expression)
        .first()[0]
    )


def text(content):
    return lit(content).cast("string")


@pytest.mark.parametrize(
    ("label", "packed", "whole", "cut"),
    [
        ("Doe, Jr.", "p,Doe, Jr.", "Doe, Jr.", "Doe"),
        (None, "p,", "", ""),
        (",", "p,,", ",", ""),
    ],
)
def test_pack_unpack_and_truncate_pairs(value, label, packed, whole, cut):
    assert value(pack_pair(text("p"), text(label))) == packed
    assert tuple(value(unpack_pair(text(packed)))) == ("p", whole)
    assert value(truncate_at_comma(text(whole))) == cut


def test_sorted_distinct_orders_by_code_point_with_nulls_last(value):
    names = array(*map(text, ["amy", None, "\U0001f3ac", "Zed", "～", "amy", None]))
    assert value(sorted_distinct(names)) == ["Zed", "amy", "～", "\U0001f3ac", None]
    sorted_null_array = sorted_distinct(lit(None).cast("array<string>"))
    assert value(sorted_null_array) == []
    assert value(last_element(sorted_null_array)) is None


@pytest.mark.parametrize(
    "unreadable",
    [
        None,
        "",
        "2024-03-10",
        "2024-03-10T02:30:05",
        "2024-3-10 02:30:05",
        "2024-02-30 00:00:00",
    ]
    + ["2024-03-10 02:30:05.5", "2024-03-10 02:30:05\n", " 2024-03-10 02:30:05"],
)
def test_parse_cursor_returns_null_for_invalid_input(value, unreadable):
    assert value(parse_cursor(text(unreadable))) is None


def test_time_functions_ignore_session_time_zone(value):
    assert value(
        parse_cursor(text("2024-03-10 02:30:05"))
    ) == DST_GAP_TIMESTAMP.replace(microsecond=0)
    assert (
        value(format_cursor(timestamp_literal(DST_GAP_TIMESTAMP)))
        == "2024-03-10 02:30:05"
    )
    assert value(hour_start(timestamp_literal(DST_GAP_TIMESTAMP))) == datetime(
        2024, 3, 10, 2
    )
    assert (
        value(
            micros_between(
                timestamp_literal(DST_GAP_TIMESTAMP),
                timestamp_literal(datetime(2024, 3, 10)),
            )
        )
        == -9_005_999_999
    )


def test_slots_are_tumbling_windows_before_and_after_epoch(value):
    def slot_at(micros):
        timestamp = datetime(1970, 1, 1) + timedelta(microseconds=micros)
        return value(slot(timestamp_literal(timestamp), timedelta(seconds=1)))

    assert (
        slot_at(-1_000_000)
        == slot_at(-1)
        < slot_at(0)
        == slot_at(999_999)
        < slot_at(1_000_000)
    )


# Synthetic examples of malformed JSON documents.
@pytest.mark.parametrize(
    "damaged",
    [
        None,
        "",
        "null",
        "[]",
        '"{}"',
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},2]',
        '{"a":1}]',
    ]
    + [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":"\t"}',
        '{"a":"b}',
        '{"a":[1,]}',
        "{},{}",
    ]
    + [
        '{"a":{"b":"\\x"}}',
        '{"a":01}',
        '{},{"seal":1}]}',
        '{}],"pair":[{}',
        '{"a":[1}',
        "7",
    ],
)
def test_parse_object_requires_single_valid_object(value, damaged):
    assert value(parse_object(text(damaged))) is None


def test_parse_object_allows_surrounding_whitespace(value):
    assert (
        value(as_string(get_member(parse_object(text(' \n{"a": "\\u042f"}\r\n')), "a")))
        == "Я"
    )


def test_duplicate_keys_use_last_value_at_any_depth(value):
    document = parse_object(text('{"a":1,"a":{"b":"x","\\u0062":"\\"y\\\\"}}'))
    assert (
        value(as_string(get_member(as_object(get_member(document, "a")), "b")))
        == '"y\\'
    )


@pytest.mark.parametrize(
    ("json_value", "ids"),
    [
        ('[{"id":"a"},null,{"id":"b"}]', ["a", None, "b"]),
        ('[{"id":"a"},"",7,[{"id":"x"}],{"id":"b"}]', ["a", None, None, None, "b"]),
        ('{"id":"a"}', None),
        ('"[]"', None),
    ],
)
def test_as_objects_parses_only_object_elements_of_arrays(value, json_value, ids):
    objects = as_objects(get_member(parse_object(text(f'{{"a":{json_value}}}')), "a"))
    assert (
        value(transform(objects, lambda obj: as_string(get_member(obj, "id")))) == ids
    )


@pytest.mark.parametrize(
    "literal",
    [r'" \" \"\" "', r'"\u0022 \u0022\u0022"', r'"\\u0022 \\\u0022 \u0022 \\"', '""'],
)
def test_quotes_and_spaces_are_preserved_at_any_depth(value, literal):
    document = parse_object(text(f'{{"a":{literal},"b":[{literal}]}}'))
    extracted = array(get_member(document, "a"), as_array(get_member(document, "b"))[0])
    assert value(transform(extracted, as_string)) == 2 * [json.loads(literal)]


def test_distinguishes_missing_key_json_null_and_string_null(value):
    values = [
        get_member(parse_object(text('{"b":null,"c":"null"}')), name) for name in "abc"
    ]
    assert value(array(*map(isnull, values))) == [True, False, False]
    assert value(array(*map(is_void, values))) == [True, True, False]


@pytest.mark.parametrize(
    ("json_value", "string", "number", "length"),
    [
        ('"7"', "7", None, None),
        ('"[1]"', "[1]", None, None),
        ("7", None, 7.0, None),
        ("7.15", None, 7.15, None),
        ("1e2", None, 100.0, None),
        ("-1e999", None, float("-inf"), None),
        pytest.param("1." + "0" * 2_000, None, 1.0, None, id="a long number"),
        ("[1,null]", None, None, 2),
        ("true", None, None, None),
        ("null", None, None, None),
    ],
)
def test_json_types_are_not_coerced(value, json_value, string, number, length):
    parsed = get_member(parse_object(text(f'{{"a": {json_value} }}')), "a")
    typed_values = struct(
        as_string(parsed), as_number(parsed), array_size(as_array(parsed))
    )
    assert tuple(value(typed_values)) == (string, number, length)


def test_json_member_keeps_nulls_and_inner_braces(value):
    assert value(json_member(text(None).alias("a"))) == '"a":null'
    assert (
        value(json_member(struct(text("}").alias("b")).alias("a"))) == '"a":{"b":"}"}'
    )
