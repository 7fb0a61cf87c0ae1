"""Tests for the generic operators, checked against plain Python reference implementations."""

from collections import defaultdict
from datetime import timedelta
from functools import partial
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from annuary.model import DIMENSION_SCHEMA, HEADLINE_INDICATORS, OBSERVATIONS_SCHEMA
from annuary.operators import kmeans
from annuary.operators.components import connected_components
from annuary.operators.frames import explode_range
from annuary.operators.joins import SizeEstimate, join_salted
from annuary.operators.priority import explain_priority, deduplicate_by_priority
from annuary.operators.quantiles import exact_percentiles
from annuary.operators.regression import fit_least_squares
from annuary.operators.reshape import join_country_codes, pivot_wide
from annuary.operators.timelines import Timeline
from annuary.operators.upsert import merge, overlay
from annuary.session import settings
from annuary.sources.inputs import InputReader
from tests.brute_force import least_reachable
from tests.support import assert_rows, make_df, collect_sorted_rows, utc


@pytest.mark.parametrize("combine", [merge, partial(overlay, size=SizeEstimate(9, 99))])
def test_upsert_overwrites_existing_rows_even_with_null(spark, combine):
    target_df = make_df(spark, [("a", 1), ("b", 2), ("c", 3)], "key string, value int")
    updates_df = make_df(
        spark, [(5, "b"), (None, "c"), (7, "d")], "value int, key string"
    )
    assert_rows(
        combine(target_df, updates_df, ["key"]),
        [("a", 1), ("b", 5), ("c", None), ("d", 7)],
    )


def test_priority_ignores_values_and_ranks_unknown_sources_last_by_name(spark):
    values_by_source = {
        "zeta": {"c": 6.0, "d": 5.0},
        "who": {"a": 8.0, "b": 8.0, "c": 8.0},
        "worldbank": {"a": 9.0, "b": None},
        "sdmx": {"a": 10.0, "b": None},
        "alpha": {"d": None},
    }
    source_dfs = {
        source: make_df(
            spark, [("X", 2019, *item) for item in values.items()], OBSERVATIONS_SCHEMA
        )
        for source, values in values_by_source.items()
    }
    expected = [
        ("X", 2019, "a", 10.0, "sdmx", 3, "worldbank", 9.0, False),
        ("X", 2019, "b", None, "sdmx", 3, "worldbank", None, True),
        ("X", 2019, "c", 8.0, "who", 2, "zeta", 6.0, False),
        ("X", 2019, "d", None, "alpha", 2, "zeta", 5.0, True),
    ]
    assert_rows(explain_priority(source_dfs), expected)
    assert_rows(deduplicate_by_priority(source_dfs), [row[:5] for row in expected])


def test_pivot_keeps_all_null_rows_and_emits_every_matching_country_code(spark):
    facts = [
        ("SPAIN", 2019, "a", 1.0),
        ("SPAIN", 2019, "a", 3.0),
        ("TÜRKIYE", 2019, "z", 40.0),
    ]
    facts += [("ESP", 2019, "a", 9.0), ("SPAIN ", 2019, "a", 9.0)]
    dimension_df = make_df(
        spark,
        [("ESP", "SPAIN"), ("SPA", "SPAIN"), ("TUR", "TÜRKIYE")],
        DIMENSION_SCHEMA,
    )
    wide_df = pivot_wide(
        make_df(spark, facts, OBSERVATIONS_SCHEMA),
        dimension_df,
        {"a.1": "a", "never": "b"},
    )
    assert wide_df.columns == ["iso3", "country_name", "year", "a.1", "never"]
    spain_rows = [(code, "SPAIN", 2019, 3.0, None) for code in ("ESP", "SPA")]
    assert_rows(wide_df, [*spain_rows, ("TUR", "TÜRKIYE", 2019, None, None)])


def test_pivot_matches_native_spark_pivot(spark, small_tables):
    facts_df, dimension_df = map(
        InputReader(spark, small_tables).table, ("mart_long", "dim_country")
    )
    grouped = join_country_codes(facts_df, dimension_df).groupBy(
        "iso3", "country_name", "year"
    )
    expected_df = grouped.pivot("indicator", list(HEADLINE_INDICATORS)).agg(
        F.max("value")
    )
    assert_rows(pivot_wide(facts_df, dimension_df), collect_sorted_rows(expected_df))


def test_explode_range_handles_multiple_blocks_and_max_int(spark):
    bounds_df = make_df(
        spark, [(1, 1), (2, 200_000), (2**31 - 3, 2**31 - 1)], "low int, high int"
    )
    grouped = explode_range(bounds_df, "n", col("low"), col("high")).groupBy("low")
    summary_df = grouped.agg(F.min("n"), F.max("n"), count_distinct("n"), count("*"))
    expected = [
        (low, low, high, high - low + 1, high - low + 1)
        for low, high in collect_sorted_rows(bounds_df)
    ]
    assert_rows(summary_df, expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = make_df(
        spark, [(n % 4 or None, n // 2) for n in range(300)], "key int, member int"
    )
    right_df = make_df(
        spark, [(1, "one"), (2, "two"), (9, "nine")], "key int, name string"
    )
    assert_rows(
        join_salted(left_df, right_df, ["key"], "member", how),
        collect_sorted_rows(left_df.join(right_df, "key", how)),
    )


@pytest.mark.parametrize("band_bits", [0, 3, 20])
def test_percentiles_are_exact_for_any_band_width(spark, band_bits):
    rng = Random(1)
    groups = {
        str(size): [rng.randint(-50, 50) for _ in range(size)]
        for size in (1, 2, 20, 401)
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percentiles = {"low": 1, "median": 50, "p95": 95, "top": 100}
    values_df = make_df(spark, rows, "g string, v long")
    result_df = exact_percentiles(values_df, "g", "v", percentiles, band_bits)
    expected = [
        (
            name,
            *(
                sorted(values)[(len(values) * p + 99) // 100 - 1]
                for p in percentiles.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize("minutes", [1, 7, 10_000])
def test_timeline_results_are_independent_of_time_bucket_size(spark, minutes):
    rng = Random(2)
    events = [
        (
            rng.randint(1, 3),
            utc(2025, 1, 1) + timedelta(minutes=rng.randrange(60)),
            event_id,
        )
        for event_id in range(150)
    ]
    expected = []
    seen_ids = defaultdict(list)
    episode_counts = defaultdict(int)
    for group, _, event_id in sorted(events):
        episode_counts[group] += event_id % 5 == 0 or not seen_ids[group]
        expected.append((event_id, episode_counts[group], seen_ids[group][-3:]))
        seen_ids[group].append(event_id)

    timeline = Timeline(["g"], "at", "id", timedelta(minutes=minutes))
    events_df = make_df(spark, events, "g int, at timestamp, id int")
    episodes_df = timeline.number_episodes(events_df, col("id") % 5 == 0, "episode")
    assert_rows(
        timeline.with_preceding(episodes_df, "id", 3, "before").drop("g", "at"),
        expected,
    )


@pytest.mark.parametrize("links_per_batch", [1, 10_000])
def test_connected_components_handles_long_chains_hubs_and_cycles(
    spark, links_per_batch
):
    chain = [f"c{i}" for i in Random(3).sample(range(40), 40)]
    edges = [*zip(chain, chain[1:]), *(("hub", f"spoke{i}") for i in range(50))]
    edges += [
        ("é", "z"),
        ("z", "Z"),
        ("Z", "é"),
        ("z", "é"),
        ("alone", "alone"),
        ("", "ｚ"),
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        result_df = connected_components(make_df(spark, edges, "a string, b string"))
    assert_rows(
        result_df,
        [pair for pair in least_reachable(edges).items() if pair[0] != pair[1]],
    )


def test_least_squares_matches_numpy_with_large_feature_offsets(spark):
    points = np.random.default_rng(4).normal([1e6, 80, 0], [1, 0.01, 5], (60, 3))
    points_df = make_df(spark, map(tuple, points), "a double, b double, y double")
    model = fit_least_squares(points_df, ["a", "b"], "y")
    centred = points - points.mean(axis=0)
    expected_weights = np.linalg.lstsq(centred[:, :2], centred[:, 2])[0]
    assert list(model.weights.values()) == pytest.approx(expected_weights, rel=1e-7)


def test_least_squares_returns_none_without_unique_solution(spark):
    rows = [(n / 7, 0.1, n * 3 / 7 + 1, float(n * n)) for n in range(9)]
    points_df = make_df(
        spark, rows, "a double, constant double, multiple double, y double"
    )
    assert fit_least_squares(points_df, ["a", "constant"], "y") is None
    assert fit_least_squares(points_df, ["a", "multiple"], "y") is None
    assert fit_least_squares(points_df.limit(0), ["a"], "y") is None
    assert (
        fit_least_squares(points_df, ["a", "constant"], "y", ridge=1e-9).weights[
            "constant"
        ]
        == 0
    )


def test_kmeans_cluster_count_does_not_exceed_distinct_points(spark):
    points_df = make_df(spark, [(0.0,), (-0.0,), (1e-13,), (5.0,), (5.0,)], "x double")
    sizes_df = kmeans.run_kmeans(points_df, ["x"], 4).groupBy("cluster_id").count()
    assert sorted(size for _, size in collect_sorted_rows(sizes_df)) == [2, 3]


def test_kmeans_recovers_from_empty_initial_cluster(spark):
    points_df = make_df(
        spark, [(base + n,) for base in (0.0, 10.0, 30.0) for n in (-1, 1)], "x double"
    )
    clusters = kmeans.run_kmeans(points_df, ["x"], 3, start=[0.0, 6.0, 900.0]).groupBy(
        "cluster_id"
    )
    summary_df = clusters.agg(avg("x"), F.max("distance")).drop("cluster_id")
    assert_rows(summary_df, [(0.0, 1.0), (10.0, 1.0), (30.0, 1.0)])
