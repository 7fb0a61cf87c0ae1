"""Test models and estimates against brute-force results, stated bounds or held-out values."""

from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from annuary.analytics import queries
from annuary.analytics.breaks import detect_level_shifts
from annuary.analytics.duplicates import group_duplicate_indicators
from annuary.analytics.effects import fit_effects
from annuary.analytics.nowcast import nowcast
from annuary.analytics.outliers import clip_outliers
from annuary.analytics.spending import PER_CAPITA_INDICATOR, predict_spending
from annuary.analytics.trajectories import cluster_trajectories
from annuary.model import OBSERVATIONS_SCHEMA, STRING, build_schema
from annuary.quality import panels
from annuary.quality import queries as reports
from annuary.session import settings
from annuary.sources.inputs import InputReader
from tests import brute_force
from tests.brute_force import group_into_series
from tests.support import assert_rows, make_df, collect_sorted_rows

PREDICTORS = [
    "gdp_per_capita_usd",
    "obesity_adults",
    "diabetes_prevalence_20_79",
    "life_expectancy_total",
]


@pytest.fixture(scope="session")
def stored(spark, data_dir):
    return collect_sorted_rows(InputReader(spark, data_dir).table("mart_long"))


def make_series(country, indicator, values, first_year=2000):
    return [
        (country, year, indicator, value)
        for year, value in enumerate(values, first_year)
    ]


def test_mart_outliers_match_brute_force(spark, data_dir, stored):
    assert_rows(
        queries.outlier_clipping(spark, data_dir),
        brute_force.outliers(group_into_series(stored)),
    )


def test_outlier_clipping_iterates_until_convergence(spark):
    rows = [
        *make_series(
            "A", "layers", [1.0, 2.0] * 10 + [None] + [100.0**n for n in range(1, 15)]
        ),
        *make_series("A", "constant", [0.1] * 30),
        *make_series("A", "then constant", [0.1] * 30 + [-50.0]),
        *make_series("A", "two at once", [0.0] * 40 + [9.0, -9.0]),
        *make_series("A", "on the limit", [0.0] * 17 + [1.0, -1.0]),
        *make_series("A", "single", [5.0]),
    ]
    outliers = clip_outliers(make_df(spark, rows, OBSERVATIONS_SCHEMA))
    assert_rows(outliers, brute_force.outliers(group_into_series(rows)))
    summary = outliers.groupBy("indicator").agg(count("*"), F.max("round_no"))
    assert_rows(
        summary, [("layers", 14, 14), ("then constant", 1, 1), ("two at once", 2, 1)]
    )


def test_mart_effects_match_brute_force(spark, data_dir, stored):
    expected = brute_force.effects(group_into_series(stored))
    assert_rows(queries.country_year_effects(spark, data_dir), expected)


def test_effects_match_brute_force_when_indicator_spans_arrow_batches(spark):
    rng = Random(1)
    rows = [
        (f"C{country}", year, indicator, rng.choice([None, rng.uniform(-9, 9), 1.0]))
        for indicator, size in {"large": 12, "small": 3, "other": 2, "lone": 1}.items()
        for country in range(size)
        for year in range(2000, 2000 + size)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        fitted = fit_effects(make_df(spark, rows, OBSERVATIONS_SCHEMA))
        assert_rows(fitted, brute_force.effects(group_into_series(rows)))


def test_mart_duplicate_indicator_groups_match_brute_force(spark, data_dir, stored):
    expected = brute_force.indicator_groups(stored)
    assert_rows(queries.duplicate_indicator_groups(spark, data_dir), expected)


def test_duplicate_indicators_require_matching_informative_series_in_same_country(
    spark,
):
    rising = [0.0, 1.0, 2.0, 3.0, 4.0]
    falling = [9.0, 8.0, 7.0, 6.0, 5.0]
    rows = [
        *make_series("A", "b", rising),
        *make_series("A", "é", [-0.0, *rising[1:], None]),
        *make_series("B", "é", falling),
        *make_series("B", "Z", falling),
        *make_series("B", "other country", rising),
        *make_series("A", "other years", rising, 2001),
        *(
            row
            for name in ("short", "short too")
            for row in make_series("A", name, rising[:4])
        ),
        *(
            row
            for name in ("flat", "flat too")
            for row in make_series("A", name, [1.0] * 5)
        ),
        *make_series("A", "null", [None]),
    ]
    groups = group_duplicate_indicators(make_df(spark, rows, OBSERVATIONS_SCHEMA))
    assert_rows(groups, brute_force.indicator_groups(rows))
    assert_rows(groups.filter("group_size > 1"), [(name, "Z", 3) for name in "bZé"])


def test_spending_model_matches_least_squares_fit(spark, data_dir, stored):
    values = {row[:3]: row[3] for row in stored}
    samples = {
        key: [values.get((*key, name)) for name in (PER_CAPITA_INDICATOR, *PREDICTORS)]
        for key in {row[:2] for row in stored}
    }
    valid_samples = {
        key: s for key, s in samples.items() if None not in s and min(s[:2]) > 0
    }
    design = np.array(
        [[1, np.log(s[1]), *s[2:]] for s in valid_samples.values()]
    ).reshape(-1, 5)
    actual = np.array([sample[0] for sample in valid_samples.values()])
    train_mask = np.array([year <= 2020 for _, year in valid_samples], dtype=bool)
    predicted = np.exp(
        design @ np.linalg.lstsq(design[train_mask], np.log(actual[train_mask]))[0]
    )
    expected = [
        (*key, "train" if is_train else "test", float(y_true), float(y_pred))
        for key, is_train, y_true, y_pred in zip(
            valid_samples, train_mask, actual, predicted
        )
    ]
    assert_rows(queries.medicine_spending_model(spark, data_dir), expected)


def test_spending_model_predicts_null_with_too_few_training_rows(spark):
    rng = Random(2)
    names = (PER_CAPITA_INDICATOR, *PREDICTORS)
    rows = [
        ("A", year, name, rng.uniform(1, 9))
        for year in range(2017, 2024)
        for name in names
    ]
    scored = predict_spending(
        make_df(spark, rows, OBSERVATIONS_SCHEMA), train_through=2020
    )
    assert_rows(
        scored.select("year", "predicted"), [(year, None) for year in range(2017, 2024)]
    )


def test_clusters_are_compact_and_consistent(spark, data_dir, stored):
    trajectories = {
        key: np.array([values.get(year, np.nan) for year in range(2015, 2023)])
        for key, values in group_into_series(stored).items()
    }
    z_scores = {
        key: (t - t.mean()) / t.std()
        for key, t in trajectories.items()
        if np.ptp(t) > 0
    }
    result = collect_sorted_rows(queries.trajectory_clusters(spark, data_dir))
    assert [row[:2] for row in result] == sorted(z_scores)
    if result:
        points = np.array([z_scores[row[:2]] for row in result])
        labels = np.array([row[2] for row in result])
        assert set(labels) == set(range(6))
        centroids = np.array(
            [points[labels == cluster_id].mean(axis=0) for cluster_id in range(6)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        reported = np.array([row[3] for row in result])
        assert reported == pytest.approx(
            distances[np.arange(len(labels)), labels], abs=1e-9
        )
        assert (distances.argmin(axis=1) == labels).mean() >= 0.99
        assert (reported**2).sum() <= 0.75 * ((points - points.mean(axis=0)) ** 2).sum()


def test_clusters_are_independent_of_partitioning(spark, small_tables):
    facts = InputReader(spark, small_tables).table("mart_long")
    baseline = cluster_trajectories(facts, range(2015, 2023), 6)
    assert_rows(
        cluster_trajectories(facts.repartition(7), range(2015, 2023), 6),
        collect_sorted_rows(baseline),
    )


@pytest.mark.parametrize("n_shapes", [1, 4, 7])
def test_clustering_is_scale_invariant_and_maximizes_nonempty_clusters(spark, n_shapes):
    rows = [
        row
        for power in range(1, n_shapes + 1)
        for scale in (0.1, 3.0, 7e9)
        for row in make_series(
            str(scale), str(power), [scale * (5 + x**power) for x in range(8)]
        )
    ]
    rows += make_series("A", "flat", [0.1] * 8) + make_series(
        "A", "gap", [None, *map(float, range(7))]
    )
    result = cluster_trajectories(
        make_df(spark, rows, OBSERVATIONS_SCHEMA), range(2000, 2008), 6
    )
    assignments = collect_sorted_rows(
        result.select("indicator", "cluster_id").distinct()
    )
    assert len(assignments) == n_shapes
    assert {cluster_id for _, cluster_id in assignments} == set(range(min(n_shapes, 6)))


def test_nowcast_covers_eligible_series(spark, data_dir, stored):
    expected = [
        (*key, values[2021], values.get(2022))
        for key, values in group_into_series(stored).items()
        if values.get(2021, 0) > 0 and sum(year <= 2021 for year in values) >= 5
    ]
    result = queries.panel_nowcast(spark, data_dir)
    assert_rows(result.drop("predicted"), expected)
    assert np.isfinite([row[-1] for row in collect_sorted_rows(result)]).all()


@pytest.mark.parametrize("last_year", [2015, 2021])
def test_nowcast_outperforms_last_value_baseline(spark, data_root, last_year):
    result = queries.panel_nowcast(spark, str(data_root / "sf0.01"), last_year)
    scored = result.filter("actual > 0").collect()
    model_error = median(abs(row.predicted / row.actual - 1) for row in scored)
    assert model_error <= 0.9 * median(
        abs(row.baseline / row.actual - 1) for row in scored
    )


def test_nowcast_does_not_leak_future_data(spark, small_tables):
    facts = InputReader(spark, small_tables).table("mart_long")
    history_only = nowcast(facts.filter("year <= 2021").repartition(5), 2021).drop(
        "actual"
    )
    assert collect_sorted_rows(history_only) == collect_sorted_rows(
        nowcast(facts, 2021).drop("actual")
    )


def test_detects_and_classifies_injected_level_shifts_without_false_positives(spark):
    rng = Random(3)

    def make_noisy_series(country, indicator, offset, switches_source=False):
        return [
            (
                country,
                year,
                indicator,
                100 + 2 * (year - 2000) + rng.uniform(-1, 1) + offset(year),
                "sdmx" if switches_source and year >= 2010 else "who",
            )
            for year in range(2000, 2020)
            if (country, year) != ("B", 2009)
        ]

    def make_step(size):
        return lambda year: size * (year >= 2010)

    rows = [
        *make_noisy_series("A", "new source", make_step(-8), switches_source=True),
        *(
            row
            for country in "ABC"
            for row in make_noisy_series(country, "new method", make_step(30))
        ),
        *make_noisy_series("D", "new method", make_step(0)),
        *make_noisy_series("E", "new method", make_step(4)),
        *make_noisy_series("E", "too slight alone", make_step(4)),
        *make_noisy_series("A", "revised", make_step(30)),
        *make_noisy_series("A", "seamless switch", make_step(0), switches_source=True),
        *make_noisy_series("A", "spike", lambda year: 900 * (year == 2010)),
        *make_noisy_series("A", "short dip", lambda year: -30 * (year in (2010, 2011))),
        *make_noisy_series("A", "faster growth", lambda year: 4 * max(0, year - 2010)),
        *(
            ("A", year, "zeros", 0.0 if year % 5 else None, "who")
            for year in range(2000, 2020)
        ),
    ]
    shifts = detect_level_shifts(
        make_df(spark, rows, build_schema(*OBSERVATIONS_SCHEMA, source=STRING))
    )
    assert_rows(
        shifts.select("country", "indicator", "year", "cause", F.round("shift", -1)),
        [
            ("A", "new source", 2010, "source_change", -10),
            *(
                (country, "new method", 2010, "suspected_method_change", 30)
                for country in "ABC"
            ),
            ("A", "revised", 2010, "suspected_method_change", 30),
        ],
    )


def test_detects_shift_at_source_change_but_ignores_growth_and_transient_dips(spark):
    def make_growth_series(
        indicator, rate, factor=lambda year: 1, switch_year=9999, countries="A"
    ):
        return [
            (country, year, indicator, factor(year) * rate ** (year - 1960), source)
            for country in countries
            for year in range(1960, 2025)
            for source in ["sdmx" if year >= switch_year else "who"]
        ]

    def make_shifted_series(shift_year):
        return make_growth_series(
            f"switch {shift_year}",
            1.08,
            lambda year: 1.3 if year >= shift_year else 1,
            shift_year,
        )

    slow_recovery = {2008: 0.7, 2009: 0.8, 2010: 0.9}
    rows = [
        *(
            row
            for rate in (1.05, 1.1, 1.15)
            for row in make_growth_series(str(rate), rate, countries="ABCDE")
        ),
        *make_growth_series(
            "dip",
            1.03,
            lambda year: 0.7 if 2008 <= year <= 2010 else 1,
            countries="ABCDE",
        ),
        *make_growth_series(
            "slow recovery",
            1.03,
            lambda year: slow_recovery.get(year, 1),
            countries="ABCDE",
        ),
        *(
            row
            for year in (1961, 1966, 2023, 2024)
            for row in make_shifted_series(year)
        ),
    ]
    shifts = detect_level_shifts(
        make_df(spark, rows, build_schema(*OBSERVATIONS_SCHEMA, source=STRING))
    )
    relative_shift = col("shift") / col("value_after")
    assert_rows(
        shifts.select("indicator", "year", "cause", "provisional", relative_shift),
        [
            (f"switch {year}", year, "source_change", year != 1966, 0.3 / 1.3)
            for year in (1961, 1966, 2023, 2024)
        ],
    )


def test_mart_level_shifts_lie_between_consecutive_observations(
    spark, data_dir, stored
):
    all_series = group_into_series(stored)
    for shift in queries.series_break_detection(spark, data_dir).collect():
        values = all_series[shift.country, shift.indicator]
        assert shift.previous_year == max(year for year in values if year < shift.year)
        assert shift.value_before == values[shift.previous_year]
        assert shift.value_after == values[shift.year]


def test_sample_is_subset_of_mart_and_independent_of_partitioning(
    spark, data_dir, stored
):
    sampled = collect_sorted_rows(reports.preview_sample(spark, data_dir))
    assert len(set(sampled)) == len(sampled) == min(10, len(stored))
    assert set(sampled) <= set(stored)
    shuffled = InputReader(spark, data_dir).table("mart_long").repartition(5)
    assert collect_sorted_rows(panels.sample(shuffled, 10, seed=0)) == sampled


def test_samples_are_uniformly_distributed(spark):
    facts = make_df(
        spark, make_series("A", "x", [None] * 1000, first_year=0), OBSERVATIONS_SCHEMA
    )
    years = [
        row.year
        for seed in range(10)
        for row in panels.sample(facts, 100, seed).collect()
    ]
    assert np.bincount(np.array(years) // 250) == pytest.approx([250] * 4, abs=50)
