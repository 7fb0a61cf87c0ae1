"""Tests for keyed tables, scratch space, the audit log and exports."""

import os
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from annuary.model import (
    DOUBLE,
    INT,
    OBSERVATIONS_SCHEMA,
    STORAGE_KEY,
    STRING,
    build_schema,
)
from annuary.session import settings
from annuary.sources.queries import worldbank_extract
from annuary.storage.audit import AuditLog
from annuary.storage.exports import PartitionedExport, SortedExport
from annuary.storage.scratch import ScratchSpace, create_scratch_folder, scratch_owner
from annuary.storage.table import KeyedTable
from tests.support import assert_rows, make_df

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=INT)
WIDE_SCHEMA = build_schema(iso3=STRING, year=INT, value=DOUBLE)


@pytest.fixture
def pairs(spark):
    return lambda **values: make_df(spark, values.items(), KEY_VALUE_SCHEMA)


def list_data_files(root):
    return {path.relative_to(root) for path in Path(root).rglob("*.parquet")}


@pytest.mark.parametrize("method", ["upsert", "rewrite"])
def test_writes_upsert_by_key_and_are_visible_to_new_reader(folder, pairs, method):
    write = getattr(KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"]), method)
    expected = {}
    for batch in (
        {"a": 1, "b": 2},
        {"b": None, "c": 3},
        {"b": 4},
        {},
        {"a": None, "d": 5},
    ):
        write(pairs(**batch))
        expected |= batch
        reader = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
        assert_rows(reader.read(), expected.items())
        assert reader.count() == len(expected)


def test_missing_table_reads_as_empty(folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    assert not table.exists()
    assert table.read().schema == KEY_VALUE_SCHEMA and table.count() == 0


def test_catalog_name_conflict_is_logged_without_failing_write(
    spark, folder, pairs, caplog
):
    spark.sql("CREATE VIEW default.taken AS SELECT 7 AS mine")
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], catalog_name="default.taken")
    table.upsert(pairs(a=1))
    assert "the catalog doesn't show it" in caplog.text
    assert_rows(table.read(), [("a", 1)])
    assert_rows(spark.table("default.taken"), [(7,)])


@pytest.mark.parametrize("method", ["replace", "upsert", "rewrite"])
def test_failed_write_leaves_table_unchanged(spark, folder, pairs, method):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], seed=pairs(a=1))
    value = when(col("id") == 99, raise_error("made-up failure")).otherwise(lit(0))
    failing_df = spark.range(100).select(
        col("id").cast("string").alias("key"), value.alias("value")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        getattr(table, method)(failing_df)
    assert_rows(table.read(), [("a", 1)])
    table.upsert(pairs(b=2))
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_uncommitted_data_is_ignored(folder, pairs, tmp_path):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    table.replace(pairs(a=1))
    table.replace(pairs(a=2))
    max(tmp_path.glob("*/_ROWS")).write_text("")
    max(tmp_path.glob("*/._ROWS.crc")).unlink()
    assert_rows(table.read(), [("a", 1)])


def test_writer_deletes_only_its_own_obsolete_versions(folder, pairs):
    KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"]).replace(pairs(a=0))
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], grace=timedelta(0))
    for value in range(1, 5):
        table.rewrite(pairs(a=value))
    assert [int(name.partition("-")[0]) for name in folder.names()] == [1, 4, 5]
    assert table.obsolete_folders() == [
        (folder / name).path for name in folder.names()[:2]
    ]


def test_catalog_tracks_latest_snapshot_and_schema(spark, folder, pairs):
    KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], catalog_name="follows.t").upsert(
        pairs(a=1)
    )
    assert_rows(spark.table("follows.t"), [("a", 1)])
    wide_table = KeyedTable(folder, WIDE_SCHEMA, ["iso3"], catalog_name="follows.t")
    wide_table.replace(make_df(spark, [("ESP", 2019, 1.0)], WIDE_SCHEMA))
    assert_rows(spark.table("follows.t"), [("ESP", 2019, 1.0)])


def test_upserts_are_visible_in_sql_and_active_version_count_is_bounded(
    spark, folder, pairs
):
    table = KeyedTable(
        folder / "it's `here`",
        KEY_VALUE_SCHEMA,
        ["key"],
        catalog_name="follows.patches",
    )
    expected = {f"k{n}": n for n in range(30)}
    table.replace(pairs(**expected))
    for i in range(20):
        batch = {f"k{i * 7 % 40}": None, "often": i}
        table.upsert(pairs(**batch), n_rows=2)
        expected |= batch
        assert_rows(spark.table("follows.patches"), expected.items())
        assert len(table.folder.names()) - len(table.obsolete_folders()) <= 4
        assert_rows(table.read(), expected.items())


def test_scratch_owner_cleans_up_query_scratch_data(spark, small_tables, tmp_path):
    with settings(spark, {"spark.annuary.scratch.owner": str(tmp_path)}), scratch_owner(
        spark
    ):
        assert worldbank_extract(spark, small_tables).count() and list_data_files(
            tmp_path
        )
    assert list(tmp_path.iterdir()) == []


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark, pairs):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with ScratchSpace(spark) as scratch:
        saved_path = scratch.save(pairs(a=1)).inputFiles()[0].removeprefix("file://")
        assert saved_path.startswith(checkpoint_dir) and os.path.exists(saved_path)
    assert not os.path.exists(saved_path) and os.path.exists(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "local-cluster[2,1,1024]"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "test")


def test_audit_log_distinguishes_completed_failed_and_interrupted_steps(folder):
    with AuditLog(folder).step("fine", rows_in=5) as counts:
        counts.rows_out = 3
    with pytest.raises(ValueError), AuditLog(folder).step("failed", rows_in=5):
        raise ValueError("made-up failure")
    with pytest.raises(KeyboardInterrupt), AuditLog(folder).step("killed", rows_in=5):
        raise KeyboardInterrupt
    audit_df = AuditLog(folder).read()
    has_ended = audit_df.end_ts >= audit_df.start_ts
    has_traceback = audit_df.error_msg.like("Traceback%made-up%")
    assert_rows(
        audit_df.select(
            "id", "step", "status", "rows_in", "rows_out", has_ended, has_traceback
        ),
        [
            (1, "fine", "OK", 5, 3, True, None),
            (2, "failed", "ERROR", None, None, True, True),
            (3, "killed", "OK", None, None, None, None),
        ],
    )


def test_republishing_leaves_no_stale_partitions_or_catalog_entries(spark, folder):
    export = PartitionedExport(folder / "it's here", WIDE_SCHEMA)
    retained_row = ("007", 2019, None)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for rows in (
            [retained_row, ("TUR", 2019, 2.0), ("007", 1990, 3.0)],
            [retained_row],
            [],
        ):
            export.overwrite(make_df(spark, rows, WIDE_SCHEMA))
            export.register("republished.t")
            assert_rows(export.read_registered("republished.t"), rows)
            assert spark.sql("SHOW PARTITIONS republished.t").count() == len(rows)
            spark.sql("DROP TABLE republished.t")
            assert_rows(export.read(), rows)
            export.register("republished.t")
    assert export.folder.names() == ["_SUCCESS"]


def test_export_refresh_does_not_rewrite_unchanged_partitions(spark, folder):
    folder /= "100% sure"
    export = PartitionedExport(folder, WIDE_SCHEMA)
    unchanged_rows = [("ESP", 2018, None), ("ESP", 2019, 1.0)]
    export.overwrite(make_df(spark, [*unchanged_rows, ("TUR", 2019, 2.0)], WIDE_SCHEMA))
    files_before = list_data_files(folder.path)
    rows = [*unchanged_rows, ("TUR", 2019, None), ("TUR", 2020, 3.0)]
    assert_rows(
        export.refresh(make_df(spark, rows, WIDE_SCHEMA)),
        [("TUR", 2019), ("TUR", 2020)],
    )
    assert_rows(export.refresh(make_df(spark, rows, WIDE_SCHEMA)), [])
    assert_rows(export.read(), rows)
    assert files_before & list_data_files(folder.path) == {
        path for path in files_before if "ESP" in str(path)
    }

    assert_rows(
        export.refresh(make_df(spark, unchanged_rows, WIDE_SCHEMA)),
        [("TUR", 2019), ("TUR", 2020)],
    )
    assert_rows(export.read(), unchanged_rows)
    assert files_before & list_data_files(folder.path) == {
        path for path in files_before if "ESP" in str(path)
    }


def test_export_refuses_to_overwrite_unrelated_files_or_managed_table(
    spark, folder, tmp_path
):
    export = PartitionedExport(folder, WIDE_SCHEMA)
    df = make_df(spark, [("ESP", 2019, 1.0)], WIDE_SCHEMA)
    (tmp_path / "thesis.txt").write_text("the only copy")
    with pytest.raises(ValueError, match="thesis.txt"):
        export.overwrite(df)
    df.write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="not an external table"):
        export.register("default.precious")


def test_sorted_export_is_globally_ordered_by_code_point(spark, folder, tmp_path):
    names = ["", "Z", "a", "é", "ｚ", "𝒜"]
    sorted_rows = [
        (c, year, i, None) for i in names for c in names for year in (-1, 999, 2019)
    ]
    export = SortedExport(folder, OBSERVATIONS_SCHEMA, STORAGE_KEY)
    export.overwrite(
        make_df(spark, [("earlier", 1, "export", 1.0)], OBSERVATIONS_SCHEMA)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export.overwrite(make_df(spark, reversed(sorted_rows), OBSERVATIONS_SCHEMA))
    files = sorted(tmp_path.glob("*.parquet"))
    assert len(files) > 1
    assert [
        tuple(r.values()) for file in files for r in pq.read_table(file).to_pylist()
    ] == sorted_rows
    assert_rows(
        export.read_numbered(), [(n, *row) for n, row in enumerate(sorted_rows, 1)]
    )
