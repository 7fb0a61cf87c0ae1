"""Test column resolution, cleaning and averaging of observations. Invalid inputs are synthetic."""

import pytest

from annuary.model import OBSERVATIONS_SCHEMA
from annuary.operators.normalize import RULES, MissingColumnError, normalize
from annuary.sources.queries import normalize_who, normalize_worldbank
from tests.support import assert_rows, make_df, collect_sorted_rows

RAW_SCHEMA = "country string, year string, indicator string, value string"


@pytest.mark.parametrize("source", RULES)
def test_values_with_same_normalized_key_are_averaged(spark, source):
    rows = [
        (" spain\t", "2019", " x ", "1"),
        ("SPAIN", "2019.0", "x", "3"),
        ("Spain", "2019", "x", "NaN"),
        ("Spain", "2019.5", "x", "9"),
        (None, "2019", "x", "5"),
        ("", "1960", "X", "7"),
    ]
    expected = [("SPAIN", 2019, "x", 2.0), ("", 1960, "X", 7.0)]
    assert_rows(normalize(make_df(spark, rows, RAW_SCHEMA), RULES[source]), expected)


@pytest.mark.parametrize("source", RULES)
def test_only_sdmx_keeps_keys_with_null_values(spark, source):
    result = normalize(
        make_df(spark, [("Spain", "2019", "x", "junk")], RAW_SCHEMA), RULES[source]
    )
    assert_rows(result, [("SPAIN", 2019, "x", None)] if source == "sdmx" else [])


def test_first_matching_column_alias_is_used_even_when_null(spark):
    df = make_df(
        spark, [("ESP", "2019", "31", None), ("TUR", "2019", "31", "30.5")], RAW_SCHEMA
    )
    renamed = df.toDF("SpatialDimKey", "TimeDim", "Value", "value")
    assert_rows(normalize(renamed, RULES["who"]), [("TUR", 2019, "unknown", 30.5)])


def test_sdmx_accepts_provider_column_names_and_numeric_types(spark):
    schema = "LOCATION string, TIME_PERIOD double, INDICATOR string, OBS_VALUE double"
    rows = [
        ("ESP", 2019.0, "x", float("nan")),
        ("ESP", 2019.0, "x", 4.0),
        ("ESP", 0.5, "x", 1.0),
    ]
    assert_rows(
        normalize(make_df(spark, rows, schema), RULES["sdmx"]),
        [("ESP", 2019, "x", 4.0)],
    )


@pytest.mark.parametrize(
    ("source", "missing"),
    [
        ("who", "country"),
        ("who", "year"),
        *(("sdmx", name) for name in OBSERVATIONS_SCHEMA.names),
    ],
)
def test_missing_required_column_raises_with_column_name(spark, source, missing):
    with pytest.raises(MissingColumnError, match=missing):
        normalize(
            make_df(spark, [("a", "1", "x", "1")], RAW_SCHEMA).drop(missing),
            RULES[source],
        )


@pytest.mark.parametrize(
    ("source", "missing"),
    [("who", "value"), *(("worldbank", name) for name in OBSERVATIONS_SCHEMA.names)],
)
def test_missing_optional_column_returns_empty_df_with_schema(spark, source, missing):
    result = normalize(
        make_df(spark, [("a", "1", "x", "1")], RAW_SCHEMA).drop(missing), RULES[source]
    )
    assert result.schema == OBSERVATIONS_SCHEMA
    assert result.isEmpty()


def test_normalize_is_idempotent(spark, small_tables):
    normalized = normalize_worldbank(spark, small_tables)
    assert_rows(
        normalize(normalized, RULES["worldbank"]), collect_sorted_rows(normalized)
    )


def test_who_rows_are_sorted_by_indicator_country_and_year(spark, small_tables):
    rows = normalize_who(spark, small_tables).collect()
    assert rows == sorted(rows, key=lambda row: (row.indicator, row.country, row.year))
