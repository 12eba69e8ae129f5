"""Tests for field parsers and timestamp arithmetic. The malformed inputs are synthetic."""

import math
import re
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import configured
from tinetrack.functions import parsing, times
from tinetrack.functions.ratios import percent
from tinetrack.sources.records import from_records


def evaluate(spark, values, sql_type, expression):
    df = from_records(spark, zip(values), {"x": sql_type})
    result = (
        df.selectExpr(expression)
        if isinstance(expression, str)
        else df.select(expression)
    )
    return [row[0] for row in result.collect()]


CASES = {
    "double": {
        "2.50": 2.5,
        " -1e2 ": -100.0,
        ".5": 0.5,
        "5.": 5.0,
        "+3": 3.0,
        "1e-999": 0.0,
        "1e999": None,
        "9" * 400: None,
        "3d": None,
        "1f": None,
        "0x1p3": None,
        "1,75": None,
        "inf": None,
        "Infinity": None,
        "NaN": None,
        "１２": None,
        "1\t": None,
        "1\n": None,
        " ": None,
        "": None,
        ".": None,
        "1e": None,
        None: None,
    },
    "int": {
        "1": 1,
        "1.0": 1,
        "1.9": 1,
        "-1.9": -1,
        "2": 2,
        " True ": 1,
        "False": 0,
        "true": None,
        "2147483647.9": 2147483647,
        "2147483648": None,
        "-2147483648.5": -2147483648,
        "x": None,
    },
    "bigint": {
        "1736121600000": 1736121600000,
        " 7 ": 7,
        "1.7361216E+12": 1736121600000,
        "-0.9": 0,
        "9007199254740993": 9007199254740992,
        "9223372036854775807": None,
        "-9223372036854775808": -(2**63),
        "1e300": None,
    },
    "boolean": {
        "True": True,
        "t": True,
        " YES ": True,
        "oN": True,
        "1": True,
        "False": False,
        "N": False,
        "off": False,
        "0": False,
        "1.0": None,
        "tru": None,
        "yeſ": None,
        "NA": None,
    },
    "timestamp_ntz": {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        " 2026-03-08 02:30:00.5 ": datetime(2026, 3, 8, 2, 30, 0, 500_000),
        "0001-01-01T00:00:00": datetime(1, 1, 1),
        "0000-01-01T00:00:00": None,
        "2025-02-29T00:00:00": None,
        "2025-01-01T24:00:00": None,
        "2025-01-01T00:00:60": None,
        "2025-01-01": None,
        "2025-1-1 0:0:0": None,
        "2025-01-01T00:00:00Z": None,
        "2025-01-01T00:00:00.1234567": None,
        "2025-01-01T00:00:00.": None,
    },
    "string": {
        "007": "007",
        " a ": " a ",
        "na": "na",
        " NA": " NA",
        "NA": None,
        "": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("sql_type", CASES)
def test_parses_valid_strings_and_returns_null_for_invalid(spark, sql_type, ansi):
    cases = CASES[sql_type]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(spark, cases, "string", parsing.parse_as("x", sql_type))
    assert dict(zip(cases, parsed)) == cases


@pytest.mark.parametrize("sql_type", CASES)
def test_missing_value_tokens_parse_as_null(spark, sql_type):
    parsed = evaluate(
        spark, parsing.MISSING_TOKENS, "string", parsing.parse_as("x", sql_type)
    )
    assert set(parsed) == {None}


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789.+-eEd ", max_size=7), min_size=100, max_size=200))
def test_to_double_matches_python_float(spark, texts):
    def parse_float(text):
        is_numeric = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return float(text) if is_numeric and math.isfinite(float(text)) else None

    assert evaluate(spark, texts, "string", parsing.to_double("x")) == list(
        map(parse_float, texts)
    )


def test_time_functions_ignore_session_time_zone(spark, as_if_large):
    millis = [0, -1, 1_772_937_000_500, times.YEAR_1_MS, times.YEAR_10000_MS - 1]
    timestamps = [
        datetime(1970, 1, 1) + timedelta(milliseconds=value) for value in millis
    ]
    for name, part in times.time_parts("x").items():
        expected = [
            t.weekday() if name == "weekday" else getattr(t, name) for t in timestamps
        ]
        assert evaluate(spark, millis, "bigint", part) == expected
    assert evaluate(spark, millis, "bigint", times.utc_date("x")) == [
        t.date() for t in timestamps
    ]
    assert evaluate(spark, millis, "bigint", times.format_timestamp("x")) == [
        t.isoformat(" ", "seconds") for t in timestamps
    ]
    assert (
        evaluate(spark, timestamps, "timestamp_ntz", times.epoch_millis("x")) == millis
    )
    assert evaluate(spark, timestamps, "timestamp_ntz", times.hour_start("x")) == [
        t.replace(minute=0, second=0, microsecond=0) for t in timestamps
    ]


def test_out_of_range_timestamps_do_not_raise(spark):
    millis = [None, times.YEAR_1_MS - 1, times.YEAR_10000_MS, 2**63 - 1, -(2**63)]
    assert set(evaluate(spark, millis, "bigint", times.format_timestamp("x"))) == {
        "Invalid timestamp"
    }
    assert set(evaluate(spark, millis, "bigint", times.utc_date("x"))) == {None}
    assert evaluate(spark, millis, "bigint", times.time_parts("x")["hour"]) == [
        None,
        23,
        0,
        7,
        16,
    ]


def test_sub_millisecond_timestamps_are_floored(spark):
    just_before_epoch = [datetime(1969, 12, 31, 23, 59, 59, 999_500)]
    assert evaluate(
        spark, just_before_epoch, "timestamp_ntz", times.epoch_millis("x")
    ) == [-1]
    assert evaluate(spark, [-1], "bigint", times.utc_date("x")) == [date(1969, 12, 31)]


def test_percent_rounds_half_up(spark):
    assert evaluate(spark, [1, 23, 0, 2000], "bigint", percent("x", "2000")) == [
        0.1,
        1.2,
        0,
        100,
    ]
