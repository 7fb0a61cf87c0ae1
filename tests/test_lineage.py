"""Test lineage from mart values back to their source payloads."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from annuary.model import PAYLOADS_SCHEMA
from annuary.operators import joins
from annuary.quality.lineage import build_lineage
from annuary.session import settings
from annuary.sources.extract import extract_with_lineage
from tests.bodies import make_cube_body, make_page_body, make_payload, make_who_body
from tests.support import assert_rows, make_df, utc
from tests.test_scaling import LARGE_TABLE_CONF, largest_partition_fraction

LINEAGE_SCHEMA = """source string, country string, year int, indicator string, value double,
    payload_id long, fetched_at timestamp"""
DAY = utc(2025, 6, 1)


def cube(value):
    return make_cube_body(
        {"0:0": [value]}, ("REF_AREA", ["TUR"]), ("TIME_PERIOD", ["2019"])
    )


def make_single_record_pages(spark, count, indicator):
    return spark.range(count, numPartitions=2).select(
        when(col("id") % 2 == 0, "worldbank").otherwise("who").alias("source"),
        lit("Spain").alias("country"),
        lit(2019).alias("year"),
        indicator.cast("string").alias("indicator"),
        col("id").cast("double").alias("value"),
        (col("id") + 1).alias("payload_id"),
        lit(DAY).alias("fetched_at"),
    )


def test_lineage_lists_contributing_and_overridden_payloads(spark, countries):
    who_records = [("ESP", 2019, 7), ("TUR", 2019, 8), ("ESP", 1989, 1)]
    who_payload = make_payload("who", " x", make_who_body(*who_records), day=2)
    page1 = make_payload(
        "worldbank", "x", make_page_body(2, ("ESP", "2019", 1), ("ESP", "2019", 2))
    )
    page2 = make_payload(
        "worldbank", "x", make_page_body(2, ("ESP", "2019", 9), ("ESP", "junk", 5)), 2
    )
    selected_cube = make_payload("expenditure", "x", cube("NaN"))
    excluded = [
        make_payload("who", " x", make_who_body(("ESP", 2019, 99))),
        make_payload("worldbank", "cut off", make_page_body(2, ("ESP", "2019", 99))),
        make_payload("expenditure", "x", cube(99), 2),
    ]
    payloads = make_df(
        spark,
        [who_payload, page1, page1, page2, selected_cube, *excluded],
        PAYLOADS_SCHEMA,
    )
    spain_key = ("SPAIN", 2019, "x")
    turkey_key = ("TÜRKIYE", 2019, "x")
    day = utc(2025, 6, 1)
    assert_rows(
        build_lineage(extract_with_lineage(payloads, countries)),
        [
            (*spain_key, page1[0], "worldbank", day, 2, 1.5, True, 4.0),
            (*spain_key, page2[0], "worldbank", day, 1, 9.0, True, 4.0),
            (*spain_key, who_payload[0], "who", utc(2025, 6, 2), 1, 7.0, False, 4.0),
            (*turkey_key, selected_cube[0], "sdmx", day, 1, None, True, None),
            (*turkey_key, who_payload[0], "who", utc(2025, 6, 2), 1, 8.0, False, None),
        ],
    )


def test_skewed_key_is_spread_across_partitions_and_has_one_mart_value(spark):
    records = make_single_record_pages(
        spark, 9000, when(col("id") < 6000, 0).otherwise(col("id"))
    )
    with settings(spark, LARGE_TABLE_CONF):
        lineage = build_lineage(records)
        # Reference mart_value so the optimizer does not prune the steps that compute it.
        with_partition_id = lineage.withColumn("task", spark_partition_id()).filter(
            "mart_value > 0"
        )
        assert largest_partition_fraction(with_partition_id) < 0.2
    hot_key_counts = (
        lineage.filter("indicator = '0'").groupBy("used", "mart_value").count()
    )
    assert_rows(hot_key_counts, [(True, 2999.0, 3000), (False, 2999.0, 3000)])
    assert (
        lineage.filter(
            "indicator != '0' AND used AND mart_value = payload_value"
        ).count()
        == 3000
    )
    assert lineage.count() == 9000


@pytest.mark.parametrize("all_crowded", [False, True])
def test_lineage_drops_null_keys_but_counts_duplicates_and_null_values(
    spark, monkeypatch, all_crowded
):
    if all_crowded:
        monkeypatch.setattr(joins, "CROWD_ROWS", 0)
    records = [
        ("who", None, 2019, "x", 1.0, 1, DAY),
        ("who", "A", None, "x", 1.0, 1, DAY),
        ("who", "A", 2019, None, 1.0, 1, DAY),
        *[("who", "a ", 2019, "", 1.0, 2, DAY)] * 2,
        ("who", "A", 2019, " ", 4.0, None, None),
        ("who", "A", 2019, "x", 5.0, 3, DAY),
        ("sdmx", "A", 2019, "x", None, 3, DAY),
    ]
    assert_rows(
        build_lineage(make_df(spark, records, LINEAGE_SCHEMA)),
        [
            ("A", 2019, "", 2, "who", DAY, 2, 1.0, True, 2.0),
            ("A", 2019, "", None, "who", None, 1, 4.0, True, 2.0),
            ("A", 2019, "x", 3, "who", DAY, 1, 5.0, False, None),
            ("A", 2019, "x", 3, "sdmx", DAY, 1, None, True, None),
        ],
    )
    assert_rows(build_lineage(make_df(spark, [], LINEAGE_SCHEMA)), [])
