"""Tests for the physical plan properties that determine performance at scale."""

import re
from contextlib import redirect_stdout
from datetime import timedelta
from io import StringIO

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds, when

from annuary.model import LONG, PAYLOADS_SCHEMA, build_schema
from annuary.operators import joins
from annuary.operators.frames import explode_range
from annuary.operators.joins import BROADCAST_ROW_LIMIT, join_salted
from annuary.operators.timelines import Timeline
from annuary.registry import QUERIES
from annuary.session import settings
from annuary.sources import cubes, sdmx, who, worldbank
from annuary.sources.inputs import InputReader
from annuary.storage.table import KeyedTable
from tests.bodies import make_cube_body, make_payload
from tests.support import assert_rows, make_df, collect_sorted_rows

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def plan_of(result):
    with redirect_stdout(StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def find_plan_operators(plan, name):
    return re.findall(rf"^\(\d+\) {name}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


def largest_partition_fraction(df):
    partition_sizes = [row["count"] for row in df.groupBy("task").count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("who_extract", 0),
        ("sdmx_decode", 0),
        ("normalize_sdmx", 1),
        ("source_priority", 1),
        ("wide_custom_columns", 1),
        ("series_gap_fill", 1),
        ("outlier_clipping", 1),
        ("country_ranking", 1),
        ("mart_reconciliation", 2),
        ("preview_sample", 0),
    ],
)
def test_plans_are_jvm_only_with_expected_shuffle_count(
    spark, small_tables, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, small_tables))
    assert len(find_plan_operators(plan, "Exchange")) == shuffles
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("many_retries", [False, True])
def test_response_bodies_are_parsed_once_and_never_shuffled(
    spark, small_tables, countries, monkeypatch, many_retries
):
    if many_retries:
        monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", -1)
    payloads_df = InputReader(spark, small_tables).table("payloads")
    decoded_dfs = (
        who.responses(payloads_df),
        worldbank.decode_latest_pages(payloads_df),
        sdmx.decode_cells(payloads_df, countries),
    )
    for plan in map(plan_of, decoded_dfs):
        assert plan.count("from_json(") <= 1 and plan.count(".parseJson(") == 1
        assert not any(
            "body#" in exchange for exchange in find_plan_operators(plan, "Exchange")
        )
        limits = find_plan_operators(plan, "WindowGroupLimit")
        assert any("Partial" in limit for limit in limits) == many_retries
        assert bool(find_plan_operators(plan, "Exchange")) == many_retries
        assert re.search(r"PushedFilters: .*\(feed", plan)


@pytest.mark.parametrize(
    "name", ["who_extract", "sdmx_decode", "sdmx_dimension_discovery"]
)
def test_filters_on_decoded_fields_do_not_reparse_json(spark, small_tables, name):
    assert plan_of(QUERIES[name](spark, small_tables)).count("from_json(") == 1


def test_broadcast_and_shuffle_plans_select_same_latest_responses(
    spark, data_dir, monkeypatch
):
    broadcast_rows = collect_sorted_rows(QUERIES["who_extract"](spark, data_dir))
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", -1)
    assert_rows(QUERIES["who_extract"](spark, data_dir), broadcast_rows)


def test_large_cube_is_decoded_without_copying_code_lists(spark, countries):
    observations = {f"0:0:{n}": [n] for n in range(20_000)}
    method_dimension = ("METHOD", ["MSRD", *(f"code {n}" for n in range(1, 20_000))])
    body = make_cube_body(
        observations, ("REF_AREA", ["ESP"]), ("TIME_PERIOD", ["2019"]), method_dimension
    )
    payloads_df = make_df(
        spark, [make_payload("body_weight", "x", body)], PAYLOADS_SCHEMA
    )
    decoded_dfs = {
        "codes": cubes.flatten(cubes.read_cubes(payloads_df)),
        "suffix": sdmx.decode_cells(payloads_df, countries),
    }
    for column, df in decoded_dfs.items():
        for generator in find_plan_operators(plan_of(df), "Generate"):
            passthrough_columns = re.findall(
                r"\[([^\[]*)\], (?:true|false), \[", generator
            )
            assert passthrough_columns and not re.search(
                "dimensions|area|time#|label", passthrough_columns[-1]
            )
        assert len(df.toArrow()[column].unique()) == 20_000


def test_explode_range_distributes_large_range_across_partitions(spark):
    pages_df = explode_range(spark.range(1), "page", lit(2), lit(3_000_000))
    assert (
        largest_partition_fraction(pages_df.withColumn("task", spark_partition_id()))
        < 0.5
    )


def test_read_after_small_upsert_does_not_shuffle(spark, folder):
    seed_df = spark.range(1000).withColumn("value", col("id"))
    table = KeyedTable(folder, build_schema(id=LONG, value=LONG), ["id"], seed=seed_df)
    table.upsert(seed_df.limit(3))
    with settings(spark, LARGE_TABLE_CONF):
        assert not find_plan_operators(plan_of(table.read()), "Exchange")


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") < 6000, 0).otherwise(col("id"))
    )
    summary_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = join_salted(skewed_df, summary_df, ["key"], "id")
        assert (
            largest_partition_fraction(
                joined_df.withColumn("task", spark_partition_id())
            )
            < 0.2
        )


def test_timeline_distributes_single_large_group_across_partitions(spark):
    events_df = spark.range(9000).select(
        "id", lit(1).alias("g"), timestamp_seconds(col("id") * 600).alias("at")
    )
    timeline = Timeline(["g"], "at", "id", timedelta(hours=1))
    with settings(spark, LARGE_TABLE_CONF):
        episodes_df = timeline.number_episodes(
            events_df, col("id") % 13 == 0, "episode"
        )
        with_partition_id_df = episodes_df.withColumn(
            "task", spark_partition_id()
        ).where("episode > 0")
        assert largest_partition_fraction(with_partition_id_df) < 0.2
