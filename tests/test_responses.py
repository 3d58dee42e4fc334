"""Tests for response parsing. All response bodies are synthetic, and many are intentionally malformed."""

import json
import random
import re
from decimal import Decimal

import pytest

from candlewick import schemas
from candlewick.sources.responses import (
    RANGE_FIELDS,
    parse_daily_bars,
    parse_daily_responses,
    parse_range_bars,
)
from tests.building import daily_response, make_range_response, table
from tests.comparing import assert_same_rows, collect_rows

JSON_VALUES = [
    *(
        "0",
        "-0.0",
        "12",
        "12.9",
        "-12.9",
        "1.5e7",
        "1E-3",
        "9223372036854775807",
        "-9223372036854775808",
    ),
    *(
        "9223372036854775808",
        "9007199254740993.5",
        "1e30",
        "1e-400",
        "0.1234567890123456789012345678901234567890123",
    ),
    *(
        '"12.5"',
        '" 1e2 "',
        '"+.5"',
        '"7."',
        r'"1"',
        '"9223372036854775807.9"',
        '"1e-999999999"',
    ),
    *('" -12 "', '"+7"', '"12.0"', '"9223372036854775807"'),
    *("null", '""', "true", "false", "{}", "[ ]"),
    *(
        '" "',
        '"true"',
        '"null"',
        '"{}"',
        '"NaN"',
        '"Infinity"',
        '"1d"',
        '"0x1p3"',
        '"1_0"',
    ),
    *(r'"1\n"', '"١"', r'"\"1\""'),
    *("[1]", '{"value":1}', '{"a":1,"a":2}'),
]


def reference_parse_number(value):
    if isinstance(value, str) and value:
        return (
            Decimal(value)
            if re.fullmatch(
                r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
            )
            else None
        )
    if isinstance(value, list | dict) and value:
        return None
    return Decimal(value or 0)


def reference_parse_bar(text, fields):
    payload = json.loads(text, parse_float=Decimal)
    numbers = [reference_parse_number(payload.get(field)) for field in fields]
    if None in numbers or not -(2**63) - 1 < numbers[4] < 2**63:
        return None
    if isinstance(volume := payload.get(fields[4]), str) and re.search("[.eE]", volume):
        return None
    return (*map(float, numbers[:4]), int(numbers[4]), float(numbers[5]))


def random_json_objects(fields, prefix=""):
    rng = random.Random(1)
    objects = [[(field, value)] for field in fields[3:5] for value in JSON_VALUES]
    objects += [
        [(rng.choice([*fields, "X"]), rng.choice(JSON_VALUES)) for _ in range(3)]
        for _ in range(1500)
    ]
    return [
        "{"
        + prefix
        + ",\n".join(f'"{name}" : {value}' for name, value in members)
        + "}"
        for members in objects
    ]


def make_daily_responses(spark, bodies, status=200):
    rows = [
        daily_response(request_id, "A", "2026-03-13", body, status)
        for request_id, body in enumerate(bodies)
    ]
    return table(spark, schemas.DAILY_RESPONSES, rows)


def make_range_response_df(spark, body):
    return table(spark, schemas.RANGE_RESPONSES, [make_range_response(1, "A", body)])


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_daily_numbers_match_reference_parser(either_mode):
    bodies = random_json_objects(schemas.BAR_NUMERIC_COLUMNS)
    expected = [
        (i, *bar)
        for i, body in enumerate(bodies)
        if (bar := reference_parse_bar(body, schemas.BAR_NUMERIC_COLUMNS))
    ]
    actual_df = parse_daily_bars(make_daily_responses(either_mode, bodies)).select(
        "request_id", *schemas.BAR_NUMERIC_COLUMNS
    )
    assert_same_rows(actual_df, expected, tolerance=0)


def test_range_numbers_match_reference_parser(spark):
    fields = list(RANGE_FIELDS.values())
    elements = random_json_objects(fields, '"t":0,')
    expected = [
        (i, *bar)
        for i, text in enumerate(elements, 1)
        if (bar := reference_parse_bar(text, fields))
    ]
    actual_df = parse_range_bars(
        make_range_response_df(spark, '{"results":[' + ",".join(elements) + "]}")
    )
    assert_same_rows(
        actual_df.select("element_no", *schemas.BAR_NUMERIC_COLUMNS),
        expected,
        tolerance=0,
    )


def test_daily_body_must_be_a_single_valid_json_object(spark):
    invalid = [
        None,
        "",
        " ",
        "null",
        "5",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        "{}x",
        "{}]",
        "{},{}",
        "{}{}",
        "{},",
        "<html>",
    ]
    invalid += [
        "{'close':1}",
        '{"close":1,}',
        '{"x":NaN}',
        '{"close":01}',
        '{},{"_seal":"0"}]',
    ]
    assert parse_daily_bars(make_daily_responses(spark, invalid)).isEmpty()
    assert (
        parse_daily_bars(
            make_daily_responses(spark, ["{}", " \n{}\t", '{"_seal":1}'])
        ).count()
        == 3
    )


def test_bar_key_comes_from_request_and_outcome_from_status(spark):
    body = {
        "symbol": "OTHER",
        "from": "1999-01-01",
        "close": 2,
        "CLOSE": 3,
        "previous": {"close": 4},
    }
    rows = [
        daily_response(status or 0, "A", "soon", body, status)
        for status in (200, 399, 400, 403, 404, 500, None)
    ]
    parsed_df = parse_daily_responses(
        table(
            spark, schemas.DAILY_RESPONSES, [*rows, daily_response(1, "A", "soon", "{")]
        )
    )
    assert dict(collect_rows(parsed_df.select("request_id", "outcome"))) == {
        **dict.fromkeys([200, 399], "bar"),
        **dict.fromkeys([403, 404], "no_data"),
        **dict.fromkeys([0, 400, 500], "request_failed"),
        1: "bad_body",
    }
    assert set(
        collect_rows(
            parsed_df.filter("outcome = 'bar'").select("symbol", "date", "close")
        )
    ) == {("A", "soon", 2)}


def test_range_parser_skips_only_invalid_elements(spark):
    valid_times = [
        86_399_999,
        86_400_000,
        -1,
        1.5e12,
        -62_135_596_800_000,
        253_402_300_799_999,
    ]
    invalid_times = [-62_135_596_800_001, 253_402_300_800_000, "0", None, True, [0]]
    elements = [
        None,
        7,
        '{"t":0}',
        [{"t": 0}],
        {"T": 0},
        *({"t": t} for t in invalid_times + valid_times),
    ]
    dates = [
        "1970-01-01",
        "1970-01-02",
        "1969-12-31",
        "2017-07-14",
        "0001-01-01",
        "9999-12-31",
    ]
    assert collect_rows(
        parse_range_bars(make_range_response_df(spark, elements)).select(
            "element_no", "date"
        )
    ) == list(enumerate(dates, 12))


@pytest.mark.parametrize(
    "body",
    [
        "{}",
        '{"results":null}',
        '{"results":{"t":0}}',
        '{"results":[{"t":0}]',
        '[{"t":0}]',
    ],
)
def test_range_response_without_valid_results_array_has_no_bars(spark, body):
    assert parse_range_bars(make_range_response_df(spark, body)).isEmpty()


def test_bar_dates_can_use_exchange_time_zone(spark):
    assert (
        parse_range_bars(
            make_range_response_df(spark, [{"t": 3_600_000}]), zone="America/New_York"
        )
        .first()
        .date
        == "1969-12-31"
    )
