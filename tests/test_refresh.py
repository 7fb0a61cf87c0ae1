"""End-to-end tests for failure recovery, publishing and the CLI."""

import logging

import pytest
from pyspark.sql.functions import col

from annuary import cli
from annuary.model import (
    CATALOG_SCHEMA,
    LONG_MART_SCHEMA,
    PAYLOADS_SCHEMA,
    SDMX_ROWS_SCHEMA,
    STAGING_SCHEMA,
)
from annuary.plans.refresh import refresh
from annuary.quality.runs import summarize_runs
from annuary.storage.warehouse import Warehouse
from tests.bodies import make_cube_body, make_page_body, make_payload, make_who_body
from tests.support import assert_rows, make_df, utc

OLD = utc(2024, 1, 1)
FIRST = utc(2025, 7, 1)
SECOND = utc(2025, 7, 1, 6)

NAN_CUBE_BODY = make_cube_body(
    {"0:0": ["NaN"]}, ("REF_AREA", ["TUR"]), ("TIME_PERIOD", ["2019"])
)
RESPONSES = [
    make_payload(
        "who",
        "population",
        make_who_body(("ESP", 2019, 40), ("ESP", 2019, 50), ("ESP", 1989, 1)),
    ),
    make_payload("worldbank", "population", make_page_body(1, ("TUR", "2019", 83))),
    make_payload("expenditure", "population", NAN_CUBE_BODY),
]


def test_failed_refresh_keeps_commits_and_rerun_completes(
    spark, countries, folder, monkeypatch
):
    def failing_upsert(*_args, **_kwargs):
        raise OSError("made-up failure")

    payloads_df = make_df(spark, RESPONSES, PAYLOADS_SCHEMA)
    failing_warehouse = Warehouse(spark, folder.path)
    monkeypatch.setattr(failing_warehouse.staging["sdmx"], "upsert", failing_upsert)
    with pytest.raises(OSError):
        refresh(failing_warehouse, payloads_df, countries, load_time=FIRST)

    warehouse = Warehouse(spark, folder.path)
    existing_tables = [
        name for name, table in warehouse.tables.items() if table.exists()
    ]
    assert existing_tables == ["staging_who", "staging_worldbank"]

    refresh(warehouse, payloads_df, countries, load_time=SECOND)
    assert_rows(
        warehouse.long_mart.read(),
        [
            ("SPAIN", 2019, "population", 45.0, "who", SECOND),
            ("TÜRKIYE", 2019, "population", None, "sdmx", SECOND),
        ],
    )
    audit_df = warehouse.audit.read()
    errors_df = audit_df.filter(col("error_msg").contains("made-up failure"))
    assert_rows(
        errors_df.select("step", "status", "rows_in"), [("load_sdmx", "ERROR", None)]
    )
    assert_rows(
        summarize_runs(audit_df).select("run_no", "n_steps", "last_step", "outcome"),
        [(1, 9, "load_sdmx", "failed"), (2, 12, "integration_wide_sql", "complete")],
    )


def test_refreshed_warehouse_is_queryable_from_later_session(spark, folder):
    root = (folder / "warehouse").path
    make_df(spark, RESPONSES, PAYLOADS_SCHEMA).write.parquet((folder / "payloads").path)
    payload_args = ["--payloads", (folder / "payloads").path]
    cli.main(["refresh", "--warehouse", root, *payload_args, "--skip-publish"])
    for namespace in ("mart", "staging"):
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")

    def run_and_read_output(name, *command):
        cli.main([*command, "--output", (folder / name).path])
        return spark.read.parquet((folder / name).path)

    statement = "SELECT iso3, population FROM mart.country_year_wide"
    result_df = run_and_read_output("sql", "sql", statement, "--warehouse", root)
    assert_rows(result_df, [("ESP", 45.0), ("TUR", None)])
    assert spark.table("staging.run_log").count() == 12
    counts_df, sample_df, history_df = (
        run_and_read_output(name, "query", name, root)
        for name in ("table_counts", "preview_sample", "run_history")
    )
    assert_rows(counts_df.select("n_rows"), [(1,), (1,), (1,), (47,), (2,), (2,)])
    assert_rows(sample_df.select("country"), [("SPAIN",), ("TÜRKIYE",)])
    assert_rows(history_df.select("n_steps", "outcome"), [(12, "complete")])
    with pytest.raises(FileNotFoundError, match="has not been built"):
        cli.main(["sql", statement, "--warehouse", (folder / "mistyped").path])


def test_cli_extracts_after_resuming_download_with_no_pending_requests(spark, folder):
    payloads_path, catalog_path, output_path = (
        (folder / name).path for name in ("payloads", "catalog", "output")
    )
    make_df(spark, RESPONSES, PAYLOADS_SCHEMA).write.parquet(
        payloads_path, partitionBy="feed"
    )
    make_df(
        spark, [("population", "who", "MADE_UP", None, None)], CATALOG_SCHEMA
    ).write.parquet(catalog_path)
    cli.main(
        ["download", "--payloads", payloads_path, "--catalog", catalog_path, "--resume"]
    )
    assert spark.read.schema(PAYLOADS_SCHEMA).parquet(payloads_path).count() == len(
        RESPONSES
    )
    cli.main(
        ["extract", "worldbank", "--payloads", payloads_path, "--output", output_path]
    )
    assert_rows(
        spark.read.parquet(output_path), [("Türkiye", 2019, "population", 83.0)]
    )


def test_cli_refresh_fails_fast_without_export_dir(spark, folder):
    with pytest.raises(SystemExit, match="--export-dir"):
        cli.main(["refresh", "--warehouse", folder.path, "--payloads", folder.path])
    assert folder.names() == []


def test_cli_runs_registered_query(spark, small_tables, capsys):
    cli.main(["query", "table_counts", small_tables])
    assert "country_year_wide" in capsys.readouterr().out
