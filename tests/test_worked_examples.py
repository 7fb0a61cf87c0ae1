"""Test the built-in queries on small datasets against hand-calculated expected results.

All API responses and tracebacks are synthetic.
"""

import json
from datetime import timedelta

import pytest

from annuary.registry import QUERIES
from tests.bodies import (
    COUNTRIES,
    make_cube_body,
    make_page_body,
    make_payload,
    make_who_body,
)
from tests.support import assert_rows, utc, write_tables

JAN = utc(2025, 1, 1)
FEB = utc(2025, 2, 1)
MAY = utc(2025, 5, 1)
CUBE_DIMENSIONS = ("REF_AREA", ["ESP", "TUR"]), ("TIME_PERIOD", ["2019", "2020-Q1"])
PER_CAPITA_INDICATOR = "pharma_expenditure_per_capita_usd_ppp"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        return QUERIES[query_name](
            spark, write_tables(tmp_path, **{"countries": COUNTRIES, **tables})
        )

    return run_query


def who(
    area="ESP",
    year="2019",
    indicator="x",
    value="1",
    batch=JAN,
    received=None,
    row_id=0,
):
    return (
        row_id,
        area,
        year,
        indicator,
        None,
        None,
        value,
        "9",
        None,
        batch,
        received or batch,
    )


def worldbank_row(
    country_name="Spain",
    year="2019",
    indicator="x",
    value="1",
    batch=JAN,
    received=None,
    row_id=0,
):
    return (row_id, country_name, year, indicator, value, batch, received or batch)


def sdmx_row(
    area="ESP",
    year="2019",
    indicator="x",
    value="1",
    batch=JAN,
    received=None,
    row_id=0,
):
    return (row_id, area, year, indicator, value, None, batch, received or batch)


def staging_row(year, value, indicator="x", country="A", loaded=JAN):
    return (country, year, indicator, value, loaded)


def fact_row(year, value, indicator="x", country="A", source="who"):
    return (country, year, indicator, value, source, JAN)


def step(
    step_id,
    step_name="extract_who",
    status="OK",
    seconds=1,
    rows=None,
    schedule=1,
    trace=None,
):
    start = JAN + timedelta(days=step_id)
    end = None if seconds is None else start + timedelta(seconds=seconds)
    return (step_id, schedule, step_name, start, end, status, None, rows, trace)


def test_fetch_resume_plan(run):
    record = ("ESP", "2019", 1)
    failed_retry = make_payload("who", "a", None, status=503, day=2)
    result = run(
        "fetch_resume_plan",
        indicator_catalog=[
            ("a", "who", "A", None, None),
            ("a", "unknown feed", "A", None, None),
            ("b", "expenditure", "B", ["u", None, "v"], []),
            *(
                (name, "worldbank", "C", None, None)
                for name in ("paged", "empty", "junk")
            ),
        ],
        payloads=[
            make_payload("who", "a", make_who_body(record)),
            failed_retry,
            failed_retry,
            make_payload("who", "unplanned", None),
            make_payload("expenditure", "b", "{}"),
            *(
                make_payload("worldbank", "paged", make_page_body(3, record), page)
                for page in (1, 3)
            ),
            make_payload("worldbank", "empty", make_page_body(3)),
            make_payload("worldbank", "junk", make_page_body(1e12, record)),
        ],
    )
    assert_rows(
        result,
        [
            ("who", "a", 1, "broken", 2, utc(2025, 6, 2)),
            ("expenditure", "b", 2, "absent", 0, None),
            ("worldbank", "paged", 2, "absent", 0, None),
            ("worldbank", "junk", 1, "impossible_page_count", 1, utc(2025, 6, 1)),
        ],
    )


def test_extract_outcomes(run):
    multi_method_body = make_cube_body(
        {"0:0:0": [1], "0:0:1": [2]}, *CUBE_DIMENSIONS, ("METHOD", ["MSRD", "SR"])
    )
    result = run(
        "extract_outcomes",
        indicator_catalog=[
            (name, "who", "A", None, None) for name in ("good", "broken", "new")
        ],
        payloads=[
            make_payload("who", "good", "<html>"),
            make_payload(
                "who",
                "good",
                make_who_body(("ESP", 1970, 1), ("TUR", 2019, 1), ("USA", 2020, 1)),
            ),
            make_payload("who", "broken", "<html>"),
            make_payload("worldbank", "undated", make_page_body(1, ("ESP", "junk", 1))),
            make_payload("body_weight", "stem", multi_method_body),
            make_payload("other", "stray", make_who_body(("ESP", 2019, 1))),
        ],
    )
    assert_rows(
        result,
        [
            ("who", "good", True, 1, 0, 2, 2, 1970, 2019, "extracted"),
            ("who", "broken", True, 1, 1, 0, 0, None, None, "no_rows"),
            ("who", "new", True, 0, 0, 0, 0, None, None, "not_fetched"),
            ("worldbank", "undated", False, 1, 0, 1, 1, None, None, "extracted"),
            ("body_weight", "stem", False, 1, 0, 2, 1, 2019, 2019, "extracted"),
            ("other", "stray", False, 1, 0, 0, 0, None, None, "no_rows"),
        ],
    )


def test_extract_failures(run):
    record = ("ESP", "2019", 1)
    renamed_field_record = {"Area": "ESP", "TimeDim": 2019, "NumericValue": 1}
    cause_by_payload = {
        make_payload("who", "sound", make_who_body(record, ("ESP", None, None))): None,
        make_payload("who", "empty", make_who_body()): None,
        make_payload("who", "down", None, status=500): "broken_response",
        make_payload(
            "who", "renamed", make_who_body(renamed_field_record)
        ): "missing_field",
        make_payload(
            "who", "no year", make_who_body(("ESP", None, 1))
        ): "missing_field",
        make_payload(
            "who", "no value", make_who_body(("ESP", 2019, None))
        ): "missing_field",
        make_payload("worldbank", "sound", make_page_body(1, record)): None,
        make_payload("worldbank", "sound", "a surplus page", 2): None,
        make_payload("worldbank", "gap", make_page_body(2, record)): None,
        make_payload("worldbank", "cut off", make_page_body(2, record)): None,
        make_payload("worldbank", "cut off", "[{", 2): "broken_response",
        make_payload(
            "worldbank", "uncounted", make_page_body(None, record)
        ): "missing_page_count",
        make_payload(
            "tax_rate", "sound", make_cube_body({"0:0": [1]}, *CUBE_DIMENSIONS)
        ): None,
        make_payload("tax_rate", "empty", json.dumps({})): None,
        make_payload("tax_rate", "down", "<html>"): "broken_response",
        make_payload(
            "tax_rate", "no area", make_cube_body({"0": [1]}, CUBE_DIMENSIONS[1])
        ): "missing_dimension",
        make_payload(
            "tax_rate", "no time", make_cube_body({"0": [1]}, CUBE_DIMENSIONS[0])
        ): "missing_dimension",
        make_payload(
            "tax_rate", "quarterly", make_cube_body({"0:1": [1]}, *CUBE_DIMENSIONS)
        ): "faulty_cube",
    }
    expected_failures = [
        (*row[1:4], cause) for row, cause in cause_by_payload.items() if cause
    ]
    result = run("extract_failures", payloads=cause_by_payload)
    assert_rows(result, [*expected_failures, ("worldbank", "gap", 2, "missing_page")])


def test_country_code_lookup(run):
    codes = ["ESP", "ESP", "\xa0esp", "USA", "", None]
    assert_rows(
        run(
            "country_code_lookup", who_rows=map(who, codes), sdmx_rows=[sdmx_row("TUR")]
        ),
        [
            ("who", "ESP", "listed", "ESP", "Spain", 2),
            ("who", "\xa0esp", "repairable", "ESP", "Spain", 1),
            ("who", "USA", "unlisted", None, None, 1),
            ("who", "", "unlisted", None, None, 1),
            ("sdmx", "TUR", "listed", "TUR", "Türkiye", 1),
        ],
    )


def test_reject_quarantine(run):
    result = run(
        "reject_quarantine",
        who_rows=[
            who(),
            who(None, None),
            who("esp", indicator=None),
            *[who(year="1989")] * 2,
        ],
        worldbank_rows=[
            worldbank_row("", indicator=""),
            worldbank_row(year="1989", value="1,5"),
        ],
        sdmx_rows=[
            sdmx_row(value=None),
            sdmx_row(year="x", indicator=None),
            sdmx_row(year="2019.5"),
        ],
    )
    assert_rows(
        result.select("source", "reason", "raw_text"),
        [
            ("who", "no_country", None),
            ("who", "unlisted_code", "esp"),
            *[("who", "before_floor", "1989")] * 2,
            ("worldbank", "bad_value", "1,5"),
            ("sdmx", "no_indicator", None),
            ("sdmx", "bad_year", "2019.5"),
        ],
    )


def test_transform_funnel(run):
    late_cutoff = JAN + timedelta(hours=24)
    result = run(
        "transform_funnel",
        who_rows=[who(value=None, batch=FEB)],
        sdmx_rows=[
            *[sdmx_row(received=late_cutoff)] * 2,
            sdmx_row(value=None, row_id=1),
            sdmx_row(
                year="2020",
                value=None,
                received=late_cutoff + timedelta(microseconds=1),
                row_id=2,
            ),
            sdmx_row("USA", row_id=3),
        ],
    )
    assert_rows(
        result, [("who", FEB, 1, 0, 0, 0, 0, 0), ("sdmx", JAN, 5, 1, 1, 4, 2, 1)]
    )


def test_duplicate_key_spread(run):
    rows = [
        *(sdmx_row(value=value) for value in ("1", "1", "4", None)),
        *(sdmx_row(year="2020", value=value) for value in ("2", "2.0", None)),
        sdmx_row(year="2020", value="3", batch=FEB),
    ]
    result = run("duplicate_key_spread", sdmx_rows=rows, who_rows=[who(year="2020")])
    assert_rows(result, [("sdmx", JAN, "SPAIN", 2019, "x", 3, 2, 1.0, 4.0, 2.0)])


def test_staging_change_preview(run):
    incoming_values = {
        2001: "1",
        2003: None,
        2004: None,
        2005: "1.0000000001",
        2006: "1.1",
        2007: "1",
    }
    staging_values = {
        2002: 1.0,
        2003: 1.0,
        2004: None,
        2005: 1.0,
        2006: 1.0,
        2007: None,
    }
    batch = [
        sdmx_row(year=str(year), value=value, batch=FEB)
        for year, value in incoming_values.items()
    ]
    result = run(
        "staging_change_preview",
        sdmx_rows=[*batch, sdmx_row(year="2002", value="9")],
        staging_sdmx=[
            staging_row(year, value, country="SPAIN")
            for year, value in staging_values.items()
        ],
        staging_who=[staging_row(2001, 1.0, country="SPAIN")],
    )
    assert_rows(result, [("sdmx", "x", 1, 1, 1, 2, 2), ("who", "x", 0, 1, 0, 0, 0)])


def test_constraint_violations(run):
    result = run(
        "constraint_violations",
        who_rows=[
            who("usa "),
            who("USA", "2019.0"),
            who("USA", batch=FEB),
            *[who(year="x")] * 2,
        ],
        staging_sdmx=[
            *[staging_row(2019, 1.0)] * 3,
            staging_row(2019, 1.0, country="a"),
        ],
        mart_long=[fact_row(None, 1.0)],
        dim_country=[("ESP", "A"), ("ESP", "B"), ("ÉSP", "C"), ("ES", "D")],
        run_log=[
            step(1),
            step(1, status=None),
            step(2, status="ok"),
            step(3, status="ERROR"),
        ],
    )
    assert result.count() == 18
    assert_rows(
        result.filter("n_violations != 0"),
        [
            ("who_rows", "null_key", 2),
            ("who_rows", "duplicate_key", 1),
            ("staging_sdmx", "duplicate_key", 2),
            ("mart_long", "null_key", 1),
            ("dim_country", "duplicate_key", 1),
            ("dim_country", "code_length", 1),
            ("run_log", "duplicate_key", 1),
            ("run_log", "status_value", 1),
        ],
    )


def test_panel_profile(run):
    rows = [
        staging_row(1980, None, "y", "É", FEB),
        *(staging_row(2019, 0.0, "x", name) for name in "aZ"),
    ]
    empty_tables = ("staging_worldbank", "staging_sdmx", "mart_long")
    assert_rows(
        run("panel_profile", staging_who=rows),
        [
            ("staging_who", 3, 2, 2, 3, 1980, 2019, FEB, "Z|a|É"),
            *((name, 0, 0, 0, 0, None, None, None, "") for name in empty_tables),
        ],
    )


def test_indicator_coverage(run):
    rows = [
        fact_row(2000, 1.0, source="sdmx"),
        fact_row(2003, 0.0, source="WHO"),
        fact_row(2001, 1.0, country="B"),
        fact_row(1990, None, country="C", source="worldbank"),
        fact_row(2000, None, "blank"),
    ]
    assert_rows(
        run("indicator_coverage", mart_long=rows),
        [
            ("x", 1, 3, 2, 2000, 2003, 3 / 8, 1, 0, 1, 1),
            ("blank", 1, 0, 0, None, None, None, 0, 0, 0, 0),
        ],
    )


def test_staging_freshness(run):
    rows = [
        staging_row(2018, 1.0),
        staging_row(2019, None, loaded=FEB),
        staging_row(2019, 1.0, "missed"),
    ]
    assert_rows(
        run(
            "staging_freshness",
            staging_who=rows,
            staging_sdmx=[staging_row(2019, 1.0, loaded=MAY)],
        ),
        [
            ("who", "x", 2, 1, FEB, 0.0),
            ("who", "missed", 1, 0, JAN, 31.0),
            ("sdmx", "x", 1, 0, MAY, 0.0),
        ],
    )


def test_unmatched_countries(run):
    facts = [
        fact_row(2019, 1.0, country=name)
        for name in ("SPAIN", "TURKEY", "TÜRKIYE", "RETIRED")
    ]
    result = run(
        "unmatched_countries",
        mart_long=[
            *facts,
            fact_row(1980, None, "y", "Spain"),
            fact_row(2000, 1.0, "x", "Spain"),
        ],
        dim_country=[
            ("ESP", "SPAIN"),
            ("OLD", "SPAIN"),
            ("TUR", "TURKEY"),
            ("RET", "RETIRED"),
        ],
    )
    assert_rows(
        result,
        [
            ("SPAIN", 2, 2, 1, 1, 2019, 2019),
            ("TURKEY", 1, 0, 1, 1, 2019, 2019),
            ("TÜRKIYE", 0, 1, 1, 1, 2019, 2019),
            ("Spain", 0, 0, 2, 2, 1980, 2000),
        ],
    )


def test_source_agreement(run):
    pairs = {1980: (0.0, 0.0), 2001: (4.0, 1.0), 2002: (-2.0, 2.0), 2003: (None, 5.0)}
    result = run(
        "source_agreement",
        staging_sdmx=[
            staging_row(year, sdmx_value) for year, (sdmx_value, _) in pairs.items()
        ],
        staging_who=[
            staging_row(year, who_value) for year, (_, who_value) in pairs.items()
        ],
        staging_worldbank=[staging_row(2001, 4.0, country="a")],
    )
    assert_rows(result, [("x", "sdmx", "who", 3, 1, 1, 7 / 3, 4.0, (0 + 0.75 + 2) / 3)])


def test_mart_reconciliation(run):
    mart_values = {1980: 1.0, 2002: 1.0, 2003: 1.0, 2004: 1.0, 2005: None}
    staging_values = {1981: 1.0, 2001: None, 2003: 1.0, 2004: None, 2005: None}
    result = run(
        "mart_reconciliation",
        mart_long=[fact_row(*item) for item in mart_values.items()],
        staging_who=[staging_row(*item, loaded=MAY) for item in staging_values.items()],
        staging_sdmx=[staging_row(2003, None)],
    )
    assert_rows(
        result.drop("country", "indicator"),
        [
            (2001, "missing", None, None, None, "who"),
            (2002, "orphan", 1.0, "who", None, None),
            (2003, "source_differs", 1.0, "who", None, "sdmx"),
            (2004, "value_differs", 1.0, "who", None, "who"),
        ],
    )


def test_run_step_statistics(run):
    log = [
        *(
            step(step_id, "a", seconds=seconds)
            for step_id, seconds in enumerate([-1, 2.5, 4, 60])
        ),
        step(4, "a", "ERROR", None),
        step(5, "a", "OK", None),
        step(6, "a", None, 999),
        step(7, "b", "ERROR"),
    ]
    assert_rows(
        run("run_step_statistics", run_log=log),
        [
            ("a", 7, 4, 1, 1, 2.5, 60.0, utc(2025, 1, 7), "unknown"),
            ("b", 1, 0, 1, 0, None, None, utc(2025, 1, 8), "error"),
        ],
    )


def test_run_volume_alerts(run):
    row_counts = [100, 1, 100, 50, 24, 48, 97]
    log = [
        *(step(2 * i, rows=row_count) for i, row_count in enumerate(row_counts)),
        *(
            step(20 + i, "load_who", rows=row_count)
            for i, row_count in enumerate(row_counts)
        ),
        step(7, status="ERROR", rows=0),
        step(9, seconds=None, rows=0),
        step(11, rows=0, schedule=2),
    ]
    result = run("run_volume_alerts", run_log=log).select(
        "id", "rows_out", "usual_rows", "alert"
    )
    assert_rows(result, [(8, 24, 50, "drop"), (12, 97, 48, "surge")])


def test_run_error_summary(run):
    frames = 'Traceback (most recent call last):\n  File "job.py", line 1, in load\n    Run()\n'
    chain_separator = (
        "\nThe above exception was the direct cause of the following exception:\n\n"
    )
    java_trace = ": org.apache.spark.SparkException: lost\n\tat a.B.c(B.java:1)\nCaused by: a.BError\n"
    traces = [
        f"{frames}db.errors.UniqueViolation: duplicate key\nDETAIL:  Key (id)=(1) exists.\n",
        f"{frames}db.errors.UniqueViolation: duplicate key\nHINT:  Try again.\n",
        f"{frames}KeyError: 'a'\n{chain_separator}{frames}socket.timeout: timed out\n",
        f"{frames}py4j.protocol.Py4JJavaError: An error occurred.\n{java_trace}",
        frames + '  File "deep.py", line 2, in again\n' * 20_000 + "KeyboardInterrupt",
        "OSError: disk full\nNote: none",
        "Killed: by hand",
        None,
    ]
    log = [
        step(i, status="ERROR", schedule=i, trace=trace)
        for i, trace in enumerate(traces)
    ]
    result = run("run_error_summary", run_log=[*log, step(9, trace=traces[0])])
    assert_rows(
        result.select("error_type", "n_failures", "n_schedules"),
        [
            ("db.errors.UniqueViolation", 2, 2),
            ("socket.timeout", 1, 1),
            ("py4j.protocol.Py4JJavaError", 1, 1),
            ("KeyboardInterrupt", 1, 1),
            ("OSError", 1, 1),
            ("unknown", 2, 2),
        ],
    )


def test_year_columns_pivot(run):
    values = {2013: None, 2014: 1.0, 2015: 2.0, 2016: None, 2024: 3.0, 2025: 4.0}
    rows = [*(fact_row(*item) for item in values.items()), fact_row(1990, None, "old")]
    assert_rows(
        run("year_columns_pivot", mart_long=rows),
        [("A", "x", 2.0, *[None] * 8, 3.0, 2), ("A", "old", *[None] * 10, 0)],
    )


def test_year_over_year_change(run):
    rows = [
        fact_row(2000, -4.0),
        fact_row(2001, None),
        fact_row(2005, 0.0),
        fact_row(2006, 3.0, source="sdmx"),
    ]
    result = run(
        "year_over_year_change", mart_long=[*rows, fact_row(2004, 9.0, country="B")]
    )
    assert_rows(
        result.drop("country", "indicator"),
        [
            (2000, -4.0, None, None, None, None),
            (2005, 0.0, 2000, 4.0, 100.0, False),
            (2006, 3.0, 2005, 3.0, None, True),
            (2004, 9.0, None, None, None, None),
        ],
    )


def test_latest_values(run):
    rows = [
        fact_row(2000, 9.0),
        fact_row(2001, 1.0, source="sdmx"),
        fact_row(2009, None),
    ]
    other_country_rows = [
        fact_row(2004, 2.0, country="B"),
        fact_row(2020, None, country="C"),
    ]
    assert_rows(
        run("latest_values", mart_long=rows + other_country_rows),
        [("A", "x", 2001, 1.0, "sdmx", 3, 2), ("B", "x", 2004, 2.0, "who", 0, 1)],
    )


def test_series_gap_fill(run):
    values = {1989: 50.0, 2019: None, 2020: 1.0, 2021: None, 2023: 7.0, 2025: 50.0}
    result = run(
        "series_gap_fill", mart_long=[fact_row(*item) for item in values.items()]
    )
    assert_rows(
        result.drop("country", "indicator"),
        [
            (2020, 1.0, "observed"),
            (2021, 3.0, "interpolated"),
            (2022, 5.0, "interpolated"),
            (2023, 7.0, "observed"),
            (2024, 7.0, "carried"),
        ],
    )


def test_series_trend_forecast(run):
    values = {
        1989: 99.0,
        2019: None,
        2020: 4.0,
        2021: 4.0,
        2022: 0.0,
        2023: 2.0,
        2024: 0.0,
    }
    rows = [
        *(fact_row(*item) for item in values.items()),
        *(fact_row(year, 0.1, "flat") for year in range(1990, 2020, 5)),
        *(fact_row(year, 1.0, "short") for year in range(2021, 2026)),
    ]
    assert_rows(
        run("series_trend_forecast", mart_long=rows),
        [
            *(("A", 2024 + horizon, "x", -1.0 * horizon, 5) for horizon in (1, 2, 3)),
            *(("A", 2024 + horizon, "flat", 0.1, 6) for horizon in (1, 2, 3)),
        ],
    )


def test_country_ranking(run):
    values = {"A": 5.0, "B": 5.0, "C": 2.0, "D": 1.0, "E": None, "unlisted": 9.0}
    result = run(
        "country_ranking",
        mart_long=[
            fact_row(2019, value, country=name) for name, value in values.items()
        ],
        dim_country=[*((name * 3, name) for name in "ABCDE"), ("OLD", "A")],
    )
    assert_rows(
        result.select("country", "n_countries", "value_rank", "median_value"),
        [("A", 4, 1, 3.5), ("B", 4, 1, 3.5), ("C", 4, 3, 3.5), ("D", 4, 4, 3.5)],
    )


def test_subregion_weighted_means(run):
    cases = [
        (2019, "SPAIN", 1.0, 10.0),
        (2019, "TÜRKIYE", 3.0, 2.0),
        (2019, "Spain", 9.0, 9.0),
        (2020, "SPAIN", 0.0, 9.0),
        (2020, "TÜRKIYE", 3.0, None),
    ]
    rows = [
        fact_row(year, indicator_value, indicator, country)
        for year, country, population, value in cases
        for indicator, indicator_value in (("population", population), ("x", value))
    ]
    assert_rows(
        run("subregion_weighted_means", mart_long=rows),
        [
            ("subregion", "South", "x", 2019, 1, 1.0, 10.0),
            ("subregion", "unassigned", "x", 2019, 1, 3.0, 2.0),
            ("all", "all", "x", 2019, 2, 4.0, 4.0),
        ],
    )


def test_self_report_gap(run):
    pairs = {2000: (9.0, 4.0), 2001: (3.0, 4.0), 2002: (5.0, None)}
    indicators = ("w_measured_measured", "w_measured_self_reported")
    rows = [
        fact_row(year, *item)
        for year, pair in pairs.items()
        for item in zip(pair, indicators)
    ]
    result = run(
        "self_report_gap", mart_long=[*rows, fact_row(2000, 1.0, "w_self_reported")]
    )
    assert_rows(result, [("w_measured", "A", 2, 2.0, 2001, -1.0)])


def test_medicine_spending_growth(run):
    pairs = {2000: (10.0, 2.0), 2001: (12.0, 5.0), 2002: (12.0, None), 2003: (1.0, 1.0)}
    indicators = ("population", PER_CAPITA_INDICATOR)
    rows = [
        *(
            fact_row(year, *item)
            for year, pair in pairs.items()
            for item in zip(pair, indicators)
        ),
        *(
            fact_row(year, 20.0, "pharma_expenditure_pct_total")
            for year in (2000, 2001)
        ),
        fact_row(2001, 10.0, "health_expenditure_pct_gdp"),
    ]
    expected_metrics = [
        (2000, 20.0, None, None, None),
        (2001, 60.0, 4.0, 36.0, 2.0),
        (2003, 1.0, None, None, None),
    ]
    countries = [("AAA", "A"), ("OLD", "A")]
    result = run("medicine_spending_growth", mart_long=rows, dim_country=countries)
    assert_rows(
        result,
        [(*country, *metrics) for country in countries for metrics in expected_metrics],
    )


def test_medicine_spending_correlates(run):
    series = {
        PER_CAPITA_INDICATOR: [0.0] * 5 + [1.0] * 5,
        "mostly": [0.0] * 4 + [7e9, 0.0] + [7e9] * 4,
        "flat": [0.1] * 10,
        "short": [None, *map(float, range(9))],
    }
    rows = [
        fact_row(2000 + i // 2, value, name, "AB"[i % 2])
        for name, values in series.items()
        for i, value in enumerate(values)
    ]
    result = run(
        "medicine_spending_correlates",
        mart_long=[*rows, fact_row(2000, 1.0, "flat", "C")],
    )
    assert_rows(result, [("mostly", 10, 2, 0.6), ("flat", 10, 2, None)])


def test_source_calibration(run):
    source_series = {
        "x": range(12),
        "flat": [1] * 10 + [2, 3],
        "short": [None, *range(11)],
    }
    reference_values = [*(2.0 * i + 1 for i in range(10)), None]
    result = run(
        "source_calibration",
        staging_worldbank=[
            staging_row(*item, name)
            for name, values in source_series.items()
            for item in enumerate(values, 1980)
        ],
        staging_sdmx=[
            staging_row(*item, name)
            for name in source_series
            for item in enumerate(reference_values, 1980)
        ],
    )
    assert_rows(
        result, [("A", 1990, "x", 10.0, 21.0, 10), ("A", 1991, "x", 11.0, 23.0, 10)]
    )
