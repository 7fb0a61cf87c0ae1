"""Test parsing, JSON and time functions. The corrupt inputs are synthetic."""

import json
import math
import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from annuary.functions.compare import relative_difference, is_close
from annuary.functions.documents import is_valid, parse_document, with_parsed_json
from annuary.functions.instants import utc_day, utc_month
from annuary.functions.parsing import (
    country_key,
    parse_integer,
    parse_number,
    parse_year,
    strip,
)
from annuary.session import settings
from tests.support import assert_rows, make_df, utc


def assert_maps(spark, column_fn, cases):
    df = make_df(spark, [(text,) for text in cases], "text string")
    assert_rows(df.select("text", column_fn(col("text"))), cases.items())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parse_number(either_mode):
    numbers = {
        "12": 12.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "\t7\r\n": 7.0,
    }
    invalid = [
        "NaN",
        "inf",
        "-Infinity",
        "1d",
        "1f",
        "1,5",
        "12 [9-15]",
        "0x1p3",
        "1e999",
        "1_0",
    ]
    more_invalid = ["", ".", "+-1", "1 2", " 1", "\x001", "١٢", None]
    assert_maps(
        either_mode, parse_number, numbers | dict.fromkeys(invalid + more_invalid)
    )


def test_parse_year(either_mode):
    years = {"2019": 2019, " 2019.0 ": 2019, "2.019e3": 2019, "-2147483648": -(2**31)}
    invalid = ["2019.5", "2019-Q1", "FY2019", "2147483648", "1e999", "", None]
    assert_maps(either_mode, parse_year, years | dict.fromkeys(invalid))


def test_parse_integer(either_mode):
    invalid = ["1.0", " 1", "1\n", "1e2", "2147483648", "", None]
    assert_maps(
        either_mode, parse_integer, {"+07": 7, "-1": -1} | dict.fromkeys(invalid)
    )


def test_country_key_handles_unicode_case_and_whitespace(spark):
    cases = {" Türkiye\x1f": "TÜRKIYE", " große  Insel\n": "GROSSE  INSEL", "　": ""}
    assert_maps(spark, country_key, cases | {"​x": "​X", None: None})


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-.eEdxp \t\x1c ", max_size=6), min_size=150))
def test_fast_paths_match_reference_implementations(spark, texts):
    def parse_number_reference(text):
        match = re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
        )
        return float(text) if match and math.isfinite(float(text)) else None

    assert_maps(
        spark, parse_number, {text: parse_number_reference(text) for text in texts}
    )
    assert_maps(spark, strip, {text: text.strip() for text in texts})


VALID_JSON = ["null", "7", '"x"', "[]", ' {\n"a": [1]\n} ', '{"a": "b"}']
INVALID_JSON = [
    None,
    "",
    " ",
    "{} x",
    "{} {}",
    "1,2",
    "1]",
    '{"a": [1',
    '{"a": [NaN]}',
    "{'a': 1}",
]
INVALID_JSON += [
    '{"a": [1,]}',
    '{"a": [01]}',
    '{"b": "\t"}',
    '{},"b":1',
    "﻿{}",
    "[" * 5000,
]


def test_both_parsers_require_exactly_one_complete_json_value(spark):
    expected = dict.fromkeys(VALID_JSON, True) | dict.fromkeys(INVALID_JSON, False)
    assert_maps(spark, lambda text: is_valid(parse_document(text)), expected)
    df = make_df(spark, [(text,) for text in expected], "text string")
    parsed = with_parsed_json(df, col("text"), "struct<a: array<string>>")
    assert_rows(parsed.select("text", "is_json"), expected.items())


def test_schema_mismatch_nulls_only_the_affected_element(spark):
    text = json.dumps({"value": [{"a": 1}, 5, {"a": None}], "Value": "other"})
    df = make_df(spark, [(text,)], "text string")
    parsed = with_parsed_json(
        df, col("text"), "struct<value: array<map<string, string>>>"
    )
    assert parsed.first().content.value == [{"a": "1"}, None, {"a": None}]


def test_is_close_and_relative_difference(spark):
    cases = [
        (None, None, True, None),
        (None, 0.0, False, None),
        (0.0, 0.0, True, 0.0),
        (1e12, 1e12 + 1, True, 1e-12),
        (-1.0, 3.0, False, 4 / 3),
    ]
    pairs = make_df(spark, [case[:2] for case in cases], "a double, b double")
    a, b = pairs.a, pairs.b
    assert_rows(pairs.select(a, b, is_close(a, b), relative_difference(a, b)), cases)


def test_utc_day_and_month_ignore_session_time_zone(spark):
    cases = [
        (utc(2025, 2, 28, 23, 59, 59, 999999), date(2025, 2, 28), "2025-02"),
        (utc(2025, 3, 1), date(2025, 3, 1), "2025-03"),
        (utc(1969, 12, 31, 12), date(1969, 12, 31), "1969-12"),
    ]
    timestamps = make_df(spark, [case[:1] for case in cases], "at timestamp")
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        result = timestamps.select(utc_day(timestamps.at), utc_month(timestamps.at))
        assert_rows(result, [case[1:] for case in cases])
