"""Test relational table storage against an embedded database. The credentials are fake."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from annuary.model import DIMENSION_SCHEMA, KEY, LONG_MART_SCHEMA, STAGING_SCHEMA
from annuary.session import settings
from annuary.storage.database import Database, scratch_database
from tests.support import assert_rows, make_df, utc

EARLIER = utc(2024, 3, 31, 2, 30, 0, 123456)
LATER = utc(2025, 6, 1)
STORED_ROWS = [
    ("CÔTE D'OR", 2019, "x", 1e-300, EARLIER),
    ("CÔTE D'OR ", 2019, "x", 0.1 + 0.2, EARLIER),
    ("", -(2**31), "", None, EARLIER),
    ("𝒜", 2**31 - 1, "x", 3.0, EARLIER),
]


@pytest.fixture
def database(spark):
    database = scratch_database(spark)
    database.upsert(make_df(spark, STORED_ROWS, STAGING_SCHEMA), "staging", "t", KEY)
    return database


def assert_only_table_has_rows(spark, database, expected):
    assert_rows(database.read(spark, "staging", "t", ["*"], split_by="year"), expected)
    assert database.table_names(spark, "staging") == ["t"]


def test_upsert_matches_keys_exactly_and_is_idempotent(spark, database):
    batch = [
        ("CÔTE D'OR", 2019, "x", None, LATER),
        ("CÔTE D'OR  ", 2019, "x", 5.0, LATER),
    ]
    for _ in range(2):
        database.upsert(make_df(spark, batch, STAGING_SCHEMA), "staging", "t", KEY)
        assert_only_table_has_rows(spark, database, STORED_ROWS[1:] + batch)


@pytest.mark.parametrize("method", ["upsert", "replace"])
def test_duplicate_key_batch_raises_and_leaves_table_unchanged(spark, database, method):
    batch = [
        ("𝒜", 2**31 - 1, "x", 9.0, LATER),
        *(("N", 1, "x", v, LATER) for v in (1.0, 2.0)),
    ]
    with pytest.raises(ValueError, match="duplicate key"):
        getattr(database, method)(
            make_df(spark, batch, STAGING_SCHEMA), "staging", "t", KEY
        )
    assert_only_table_has_rows(spark, database, STORED_ROWS)


def test_rows_from_retried_tasks_are_deduplicated(spark, database, monkeypatch):
    original_save = DataFrameWriter.save

    def save_twice(writer, **options):
        original_save(writer, **options)
        original_save(writer, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    rows = [*STORED_ROWS[:2], ("CÔTE D'OR  ", *STORED_ROWS[0][1:])]
    database.replace(make_df(spark, rows, STAGING_SCHEMA), "staging", "t", KEY)
    assert_only_table_has_rows(spark, database, rows)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid", "America/St_Johns"])
def test_nulls_and_timestamps_round_trip_in_any_time_zone(spark, database, zone):
    # In Madrid the first two share a local time (DST overlap), and the third's UTC time is in a DST gap.
    timestamps = [utc(2024, 10, 27, hour, 30, 59, 999999) for hour in (0, 1)]
    timestamps += [EARLIER, utc(1969, 12, 31, 23, 59, 59, 1), utc(2000, 1, 1), None]
    rows = list(zip(range(6), ["", None, " a ", "é" * 9000, "null", None], timestamps))
    jvm_time_zone = spark._jvm.java.util.TimeZone
    original_zone = jvm_time_zone.getDefault()
    jvm_time_zone.setDefault(jvm_time_zone.getTimeZone(zone))
    try:
        with settings(spark, {"spark.sql.session.timeZone": zone}):
            df = make_df(spark, rows, "year int, source string, load_ts timestamp")
            database.replace(df, "staging", "t", ["year"])
            assert_only_table_has_rows(spark, database, rows)
    finally:
        jvm_time_zone.setDefault(original_zone)


def test_upsert_accepts_manually_created_table(spark):
    database = scratch_database(spark)
    with database._connect(spark) as connection:
        columns = ['"country" VARCHAR(99)', '"year" INT', '"indicator" VARCHAR(99)']
        connection.create_table(
            "staging", "t", [*columns, '"value" DOUBLE', '"load_ts" TIMESTAMP']
        )
    for _ in range(2):
        database.upsert(
            make_df(spark, STORED_ROWS, STAGING_SCHEMA), "staging", "t", KEY
        )
    assert_only_table_has_rows(spark, database, STORED_ROWS)
    assert database.read_counted(spark, "staging", "t", ["year"], "year")[1] == len(
        STORED_ROWS
    )


def test_single_partition_input_is_written_in_parallel(spark, database):
    sc = spark.sparkContext
    sc.setJobGroup("upload", "")
    database.replace(spark.range(0, 1000, numPartitions=1), "staging", "numbers")
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup("upload")))
    assert (
        tracker.getStageInfo(max(last_job.stageIds)).numTasks
        == database.write_connections
        > 1
    )


def test_read_is_partitioned_and_prunes_columns(spark, database, capsys):
    years = database.read(spark, "staging", "t", ["year"], split_by="year")
    years.explain()
    assert "ReadSchema: struct<year:int>" in capsys.readouterr().out
    assert years.rdd.getNumPartitions() == database.read_connections


def test_repr_omits_secrets():
    database_repr = repr(
        Database("jdbc:postgresql://db.example/x?password=made-up", "me", "made-up")
    )
    assert "made-up" not in database_repr
