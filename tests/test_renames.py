"""Tests for migrating stored facts to current country names, using fictional countries."""

import pytest
from annuary.model import (
    COUNTRIES_SCHEMA,
    DIMENSION_SCHEMA,
    LONG_MART_SCHEMA,
    STAGING_SCHEMA,
)
from annuary.plans.renames import get_country_renames, rename_countries
from tests.support import assert_rows, make_df, utc

OLD, NEW = utc(2024, 1, 1), utc(2025, 1, 1)


def test_country_renames_exclude_names_still_in_use(spark):
    stored_names = {
        "AAA": "SHARED",
        "BBB": "SHARED",
        "CCC": "DELTA",
        "DDD": "GAMMA",
        "XXX": "RETIRED",
    }
    current_names = {
        "AAA": "Straße ",
        "BBB": "Beta",
        "CCC": "Gamma",
        "DDD": "Delta",
        "EEE": "New",
    }
    dimension_df = make_df(
        spark, [("AA0", "SHARED"), *stored_names.items()], DIMENSION_SCHEMA
    )
    countries_df = make_df(
        spark, [(*item, None) for item in current_names.items()], COUNTRIES_SCHEMA
    )
    assert_rows(
        get_country_renames(dimension_df, countries_df), [("SHARED", "STRASSE ")]
    )


def test_key_conflicts_prefer_latest_load_then_unrenamed_row_then_smallest_old_name(
    spark,
):
    renames_df = make_df(
        spark, [("A", "Z"), ("B", "Z")], "country string, current_name string"
    )
    facts = [
        ("A", 1960, "alone", 1.0, OLD),
        ("A", 2000, "later", None, NEW),
        ("Z", 2000, "later", 2.0, OLD),
        ("A", 2000, "unmoved", 3.0, OLD),
        ("Z", 2000, "unmoved", 4.0, OLD),
        ("A", 2000, "smallest", 5.0, OLD),
        ("B", 2000, "smallest", 6.0, OLD),
        ("A ", 2000, "padded", 7.0, OLD),
    ]
    assert_rows(
        rename_countries(make_df(spark, facts, STAGING_SCHEMA), renames_df),
        [
            ("Z", 1960, "alone", 1.0, OLD),
            ("Z", 2000, "later", None, NEW),
            ("Z", 2000, "unmoved", 4.0, OLD),
            ("Z", 2000, "smallest", 5.0, OLD),
            ("A ", 2000, "padded", 7.0, OLD),
        ],
    )
