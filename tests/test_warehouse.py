"""Tests for opening, attaching and verifying a warehouse given only its root path."""

import json
from pathlib import Path

import pytest

from annuary import cli
from annuary.model import (
    DIMENSION_SCHEMA,
    LONG_MART_SCHEMA,
    PAYLOADS_SCHEMA,
    RUN_LOG_SCHEMA,
    STAGING_SCHEMA,
)
from annuary.plans.queries import warehouse_verification
from annuary.plans.refresh import refresh
from annuary.quality.verification import verify
from annuary.storage.warehouse import Warehouse
from tests.bodies import make_payload, make_who_body
from tests.support import assert_rows, make_df, utc

OLD = utc(2024, 1, 1)
NOW = utc(2025, 7, 1, 0, 0, 0, 1)


def get_file_mtimes(root):
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("*")}


def make_facts_df(spark, *rows):
    return make_df(
        spark, [("SPAIN", *row, "who", OLD) for row in rows], LONG_MART_SCHEMA
    )


def test_missing_or_ambiguous_warehouse_raises_error(spark, folder):
    with pytest.raises(FileNotFoundError, match="has not been built"):
        cli.main(["attach", "--warehouse", folder.path])
    for namespace in ("one", "two"):
        dimension_df = make_df(spark, [("ESP", namespace)], DIMENSION_SCHEMA)
        Warehouse(spark, folder.path, mart_namespace=namespace).dimension.replace(
            dimension_df
        )
    with pytest.raises(ValueError, match="several warehouses"):
        Warehouse.open(spark, folder.path)
    warehouse = Warehouse.open(spark, folder.path, mart_namespace="two")
    assert_rows(warehouse.dimension.read(), [("ESP", "two")])


def test_verification_counts_current_rows_and_is_read_only(spark, countries, folder):
    root = (folder / "warehouse").path
    report_path = (folder / "report").path
    warehouse = Warehouse(spark, root)
    existing_rows = [
        ("SPAIN", 1980, "x", None, utc(2030, 1, 1)),
        ("SPAIN", 2019, "x", 1.0, OLD),
    ]
    warehouse.staging["who"].replace(make_df(spark, existing_rows, STAGING_SCHEMA))
    payloads_df = make_df(
        spark,
        [make_payload("who", "x", make_who_body(("ESP", 2019, 2)))],
        PAYLOADS_SCHEMA,
    )
    refresh(warehouse, payloads_df, countries, load_time=NOW)
    warehouse.long_mart.upsert(make_facts_df(spark, (2020, "unlogged", 3.0)))

    mtimes_before = get_file_mtimes(root)
    cli.main(["verify", "--warehouse", root, "--output", report_path])
    assert get_file_mtimes(root) == mtimes_before
    assert_rows(
        spark.read.parquet(report_path).drop("preview"),
        [
            ("staging_who", 2, 1, 1980, 2019, 1),
            ("staging_worldbank", None, None, None, None, 0),
            ("staging_sdmx", None, None, None, None, 0),
            ("dim_country", 2, None, None, None, 2),
            ("mart_long", 2, 1, 2019, 2020, 1),
            ("country_year_wide", 1, None, 2019, 2019, 1),
            ("run_log", 12, None, None, None, None),
        ],
    )
    previews = dict(
        spark.read.parquet(report_path).select("table_name", "preview").collect()
    )
    assert previews["staging_sdmx"] is None
    assert sorted(json.loads(previews["staging_who"]), key=lambda row: row["year"]) == [
        dict(
            zip(
                STAGING_SCHEMA.names,
                ("SPAIN", 1980, "x", None, "2030-01-01T00:00:00.000000Z"),
            )
        ),
        dict(
            zip(
                STAGING_SCHEMA.names,
                ("SPAIN", 2019, "x", 2.0, "2025-07-01T00:00:00.000001Z"),
            )
        ),
    ]
    steps = json.loads(previews["run_log"])
    assert len({step["id"] for step in steps}) == 5
    assert [list(step) for step in steps] == [RUN_LOG_SCHEMA.names] * 5


def test_verification_distinguishes_empty_and_missing_tables(spark, folder):
    warehouse = Warehouse(spark, folder.path)
    warehouse.long_mart.replace(make_facts_df(spark))
    report_df = verify(warehouse)
    assert report_df.count() == 7 and not warehouse.audit.exists()
    assert_rows(
        report_df.dropna(thresh=2), [("mart_long", 0, None, None, None, None, "[]")]
    )
