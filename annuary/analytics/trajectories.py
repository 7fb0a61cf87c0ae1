"""Cluster series by trajectory shape, independent of unit and level."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop, try_divide, when

from annuary.model import SERIES_KEY
from annuary.operators.kmeans import run_kmeans
from annuary.storage.scratch import materialize


def standardize_series(facts: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return z-scores in ``y<year>`` columns for each non-constant series covering all ``years``."""
    year, value = col("year"), col("value")
    mean, stddev = avg(value), stddev_pop(value)
    z_scores = [
        try_divide(F.max(when(year == pivot_year, value)) - mean, stddev).alias(
            f"y{pivot_year}"
        )
        for pivot_year in years
    ]
    return (
        facts.filter(year.isin(*years))
        .groupBy(SERIES_KEY)
        .agg(*z_scores, (F.min(value) < F.max(value)).alias("varies"))
        .filter("varies")
        .drop("varies")
        .dropna()
    )


def cluster_trajectories(
    facts: DataFrame, years: Sequence[int], n_clusters: int
) -> DataFrame:
    """Return each standardised series' k-means ``cluster_id`` and ``distance`` to its centroid."""
    points = materialize(standardize_series(facts, years))
    features = [f"y{year}" for year in years]
    centroids = _initial_centroids(len(years))[:n_clusters]
    return run_kmeans(points, features, n_clusters, centroids).drop(*features)


def _initial_centroids(n_years: int) -> list[np.ndarray]:
    """Return standardised cosine curves of increasing frequency, each followed by its negation."""
    phase = np.pi * (np.arange(n_years) + 0.5) / n_years
    return [
        sign * 2**0.5 * np.cos(freq * phase)
        for freq in range(1, n_years)
        for sign in (1, -1)
    ]
