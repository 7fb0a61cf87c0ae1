"""Test decoding of provider responses. All bodies, valid or corrupt, are synthetic."""

import json

import pytest

from annuary.model import PAYLOADS_SCHEMA
from annuary.quality.fields import profile_fields
from annuary.sources import cubes, sdmx, worldbank
from annuary.sources.extract import extract
from annuary.sources.payloads import validate_payloads
from tests.bodies import make_cube_body, make_page_body, make_payload, make_who_body
from tests.support import assert_rows, make_df

AREAS = ("REF_AREA", ["ESP", "TUR", "USA"])
YEARS = ("TIME_PERIOD", ["2019", "2020"])
OBSERVATIONS = {
    "0:0:0": [10.5, 0, None],
    "0:1:1": ["11.5"],
    "1:2:0": [12.0],
    "1:7:1": [3.0],
    "0:x:0": [4.0],
    "0:0:1": ["NaN"],
    "1:0:0": [None],
    "1:1:0": [],
    "2:0:0": ["junk"],
    "9:0:0": [1.0],
    "-1:0:0": [1.0],
}


@pytest.fixture
def extracted(spark, countries):
    return lambda source, *rows: extract(
        source, make_df(spark, rows, PAYLOADS_SCHEMA), countries
    )


def test_who_resolves_fields_once_per_payload(extracted):
    standard_body = make_who_body(
        ("ESP", 2019, 20.0),
        ("ESP", "2019.0", "26"),
        ("TUR", "n/a", 30.0),
        ("esp", 2019, 1.0),
        {"SpatialDim": "TUR", "TimeDim": 2019, "Value": "31"},
        None,
    )
    fallback_record = {"SpatialDimKey": "TUR", "TimeDimKey": 1970, "Value": "31"}
    result = extracted(
        "who",
        make_payload("who", "usual", standard_body),
        make_payload("who", "keyed", make_who_body(fallback_record)),
        make_payload(
            "who",
            "null counts as present",
            make_who_body(fallback_record, {"NumericValue": None}),
        ),
        make_payload(
            "who", "no year", make_who_body({"SpatialDim": "ESP", "NumericValue": 1})
        ),
    )
    spain_rows = [("Spain", 2019, "usual", 20.0), ("Spain", 2019, "usual", 26.0)]
    assert_rows(result, [*spain_rows, ("Türkiye", 1970, "keyed", 31.0)])


def test_extract_uses_latest_response_and_deduplicates_payloads(extracted):
    latest = make_payload("who", "retried", make_who_body(("ESP", 2019, 2)), day=2)
    result = extracted(
        "who",
        latest,
        latest,
        make_payload("who", "retried", make_who_body(("ESP", 2019, 1)), day=1),
        make_payload("who", "broke later", make_who_body(("ESP", 2019, 3))),
        make_payload("who", "broke later", make_who_body(("ESP", 2019, 4)), status=503),
    )
    assert_rows(result, [("Spain", 2019, "retried", 2.0)])


def test_worldbank_keeps_rows_with_invalid_dates_but_drops_null_values(extracted):
    body = make_page_body(
        1, ("ESP", "2019Q1", 9), ("ESP", "2020", None), ("", "2019", 7), 5
    )
    result = extracted("worldbank", make_payload("worldbank", "x", body))
    assert_rows(result, [("Spain", None, "x", 9.0)])


def test_worldbank_extracts_only_complete_downloads(spark, extracted):
    def make_page(page_count):
        return make_page_body(page_count, ("ESP", "2019", 1))

    downloads = {
        "whole": {1: make_page(2), 2: make_page("2"), 3: "<html>"},
        "ends early": {1: make_page(3), 2: make_page_body(3), 3: make_page(3)},
        "gap": {1: make_page(3), 3: make_page(3)},
        "no start": {0: make_page(0), 2: make_page(2)},
        "cut off": {1: make_page(2), 2: make_page(2)[:-3]},
        "uncounted": {1: make_page(None)},
    }
    rows = [
        make_payload("worldbank", indicator, body, page_no)
        for indicator, pages in downloads.items()
        for page_no, body in pages.items()
    ]
    counts = extracted("worldbank", *rows).groupBy("indicator").count()
    assert_rows(counts, [("whole", 2), ("ends early", 1)])
    assert_rows(
        worldbank.compute_download_states(
            worldbank.decode_latest_pages(make_df(spark, rows, PAYLOADS_SCHEMA))
        ),
        [
            ("whole", "complete", 2, 2),
            ("ends early", "complete", 2, 1),
            ("gap", "waiting", 2, 1),
            ("no start", "waiting", 1, 0),
            ("cut off", "failed", 2, 1),
            ("uncounted", "failed", 1, 0),
        ],
    )


@pytest.mark.parametrize(
    ("feed", "labels", "names"),
    [
        ("expenditure", ["MSRD", "SR", "EST"], ["x"] * 5),
        (
            "body_weight",
            ["MSRD", "SR", "EST"],
            ["x_measured", "x_self_reported", "x_est", "x_unknown"],
        ),
        (
            "tax_rate",
            ["AW67", "_Z", "EST"],
            ["x_aw67", "x_total", "x_other", "x_other", "x_other"],
        ),
    ],
)
def test_cube_feeds_filter_observations_and_derive_indicator_names(
    extracted, feed, labels, names
):
    retained = [("Spain", 2019, 10.5), ("Spain", 2020, 11.5), ("Türkiye", 2019, 12.0)]
    retained += [("Türkiye", 2020, 3.0), ("Spain", 2019, 4.0)]
    expected = [
        (country, year, name, value)
        for (country, year, value), name in zip(retained, names)
    ]
    quarters = ("TIME_PERIOD", ["2019", "2020-Q1"])
    result = extracted(
        "sdmx",
        make_payload(
            feed, "x", make_cube_body(OBSERVATIONS, AREAS, ("METHOD", labels), YEARS)
        ),
        make_payload(
            feed,
            "quarterly",
            make_cube_body(OBSERVATIONS, AREAS, ("METHOD", labels), quarters),
        ),
        make_payload(
            feed,
            "bad value",
            make_cube_body({"0:0": [1], "1:0": ["n/a"]}, AREAS, YEARS),
        ),
        make_payload(feed, "no time", make_cube_body({"0": [1]}, AREAS)),
    )
    assert_rows(result, [*expected, ("Spain", 2020, names[0], None)])


def test_indicator_uses_only_first_candidate_with_data(spark, countries, extracted):
    candidates = [
        "<html>",
        make_cube_body({"2:0": [1]}, AREAS, YEARS),
        make_cube_body({"0:0": [2], "x:0": [2]}, AREAS, YEARS),
        make_cube_body({"1:0": [3]}, YEARS, AREAS),
        make_cube_body({"0:0": [4], "1:0": [4]}, AREAS, YEARS),
    ]
    rows = [
        make_payload("expenditure", "x", body, rank)
        for rank, body in enumerate(candidates, 1)
    ]
    assert_rows(extracted("sdmx", *rows), [("Spain", 2020, "x", 3.0)])
    report = sdmx.summarize_cube_outcomes(
        sdmx.decode_cells(make_df(spark, rows, PAYLOADS_SCHEMA), countries)
    )
    assert_rows(
        report.select("request_no", "outcome", "n_rows"),
        [
            (1, "broken", 0),
            (2, "empty", 0),
            (3, "failed", 0),
            (4, "chosen", 1),
            (5, "unused", 2),
        ],
    )


@pytest.mark.parametrize(
    ("feed", "code_lists", "position"),
    [
        ("body_weight", [["SR"], ["MSRD"], ["A"]], 1),
        ("tax_rate", [["AW67"], ["AW67", "_Z"], ["_Z", "AW67"]], 1),
        ("tax_rate", [["A"], ["_Z"], ["AW67"]], 1),
        ("tax_rate", [["MSRD"]], None),
        ("expenditure", [["MSRD", "AW67"]], None),
    ],
)
def test_label_dimension_is_detected_from_codes(spark, feed, code_lists, position):
    body = make_cube_body(
        {}, *(("D", codes) for codes in code_lists), ("REF_AREA", ["SR"])
    )
    parsed = cubes.read_cubes(
        make_df(spark, [make_payload(feed, "x", body)], PAYLOADS_SCHEMA)
    )
    assert cubes.describe_layouts(parsed).first().label_position == position


def test_flatten_maps_invalid_indices_to_empty_codes(spark):
    body = make_cube_body({"1:0:5": [1], "-1:+1": ["x"], "0": None}, YEARS, AREAS)
    parsed = cubes.read_cubes(
        make_df(spark, [make_payload("tax_rate", "x", body)], PAYLOADS_SCHEMA)
    )
    assert_rows(
        cubes.flatten(parsed).drop("payload_id"),
        [
            ("1:0:5", "ESP", "2020", "TIME_PERIOD=2020;REF_AREA=ESP", 1.0),
            ("-1:+1", "TUR", None, "TIME_PERIOD=;REF_AREA=TUR", None),
            ("0", None, "2019", "TIME_PERIOD=2019;REF_AREA=", None),
        ],
    )


def test_payload_validation_classifies_failures(spark):
    valid_body = make_who_body(("ESP", 2019, 1), None)
    expected = {
        make_payload("who", "x", valid_body, status=None): (False, "no_answer", None),
        make_payload("who", "x", valid_body, status=400): (False, "http_error", None),
        make_payload("who", "x", valid_body + "}"): (False, "malformed", None),
        make_payload("who", "x", make_page_body(1, ("ESP", "2019", 1))): (
            False,
            "empty",
            0,
        ),
        make_payload("who", "x", valid_body): (True, "ok", 2),
        make_payload("other", "x", valid_body): (True, "empty", 0),
    }
    result = validate_payloads(make_df(spark, [*expected, *expected], PAYLOADS_SCHEMA))
    assert_rows(result, [(*row[:2], *outcome) for row, outcome in expected.items()])


def test_field_profile_counts_valid_records_once(spark):
    valid = make_payload(
        "worldbank", "x", make_page_body(1, {"a": "1"}, {"a": None, "A": {"b": 2}}, 7)
    )
    double_encoded = make_payload(
        "worldbank", "y", json.dumps([{"pages": 1}, '[{"a": 1}]'])
    )
    trailing_data = make_payload("worldbank", "z", make_page_body(1, {"a": 1}) + ",1")
    profile = profile_fields(
        make_df(spark, [valid, valid, double_encoded, trailing_data], PAYLOADS_SCHEMA)
    )
    assert_rows(
        profile, [("worldbank", "a", 1, 2, 1, 1), ("worldbank", "A", 1, 1, 0, 0)]
    )
