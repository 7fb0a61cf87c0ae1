"""Brute-force reference implementations of calculations that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations
from statistics import fmean, stdev

Series = dict[tuple[str, str], dict[int, float]]


def group_into_series(facts: Iterable[tuple]) -> Series:
    """Group non-null values into a year-to-value mapping per country and indicator."""
    series = defaultdict(dict)
    for country, year, indicator, value, *_ in facts:
        if value is not None:
            series[country, indicator][year] = value
    return series


def least_reachable(edges: list[tuple]) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def indicator_groups(facts: list[tuple]) -> list[tuple]:
    eligible_series = [
        (*key, values)
        for key, values in group_into_series(facts).items()
        if len(values) >= 5 and len(set(values.values())) > 1
    ]
    edges = [
        (a[1], b[1])
        for a, b in combinations(eligible_series, 2)
        if a[0] == b[0] and a[2] == b[2]
    ]
    labels = least_reachable([*edges, *{(row[2], row[2]) for row in facts}])
    return [
        (indicator, label, list(labels.values()).count(label))
        for indicator, label in labels.items()
    ]


def outliers(series: Series) -> list[tuple]:
    outlier_rows = []
    for (country, indicator), inliers in series.items():
        iteration = 1
        while len(inliers) > 1:
            mean, threshold = fmean(inliers.values()), 3 * stdev(inliers.values()) * (
                1 + 1e-9
            )
            outlier_years = {
                year
                for year, value in inliers.items()
                if threshold and abs(value - mean) > threshold
            }
            if not outlier_years:
                break
            outlier_rows += [
                (country, year, indicator, inliers[year], iteration)
                for year in outlier_years
            ]
            inliers = {
                year: value
                for year, value in inliers.items()
                if year not in outlier_years
            }
            iteration += 1
    return outlier_rows


def effects(series: Series) -> list[tuple]:
    panels = defaultdict(dict)
    for (country, indicator), values in series.items():
        panels[indicator][country] = values
    fitted_rows = []
    for indicator, panel in panels.items():
        year_effects = {year: 0.0 for values in panel.values() for year in values}
        for _ in range(10):
            country_effects = {
                c: fmean(v - year_effects[year] for year, v in panel[c].items())
                for c in panel
            }
            year_effects = {
                year: fmean(
                    panel[c][year] - country_effects[c]
                    for c in panel
                    if year in panel[c]
                )
                for year in year_effects
            }
        for country, values in panel.items():
            fitted_rows += [
                (
                    country,
                    year,
                    indicator,
                    values.get(year),
                    country_effects[country] + year_effects[year],
                )
                for year in year_effects
            ]
    return fitted_rows
