"""Deterministic k-means whose result is independent of partitioning.

MLlib samples its initial centroids per partition, so a different file layout produces different
clusters. Here sampling is driven by a hash of each point. Each Lloyd iteration is a single
aggregation over all points that returns a few rows per cluster.
"""

import json
from collections.abc import Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    from_json,
    get,
    lit,
    log,
    pmod,
    sqrt,
    transform,
    xxhash64,
)

# Differences beyond this many decimals are floating-point noise from summation order.
_DECIMALS = 10
_SQUARED_DISTANCE_TOLERANCE = 1e-16


def run_kmeans(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    start: ArrayLike = (),
    tolerance: float = 0.01,
) -> DataFrame:
    """Add a zero-based ``cluster_id`` and each point's ``distance`` to its cluster mean.

    Produces ``k`` non-empty clusters, unless there are fewer distinct points. ``start`` optionally
    provides initial centroids. Iterates until the fraction of points closer to another cluster's
    mean is at most ``tolerance``. ``points_df`` is read on every iteration, so materialize it first.
    """
    if points_df.isEmpty():
        return points_df.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
    centroids = _seed_centroids(
        points_df, feature_cols, np.reshape(start, (-1, len(feature_cols))), k
    )
    means, _ = _lloyd_iteration(points_df, feature_cols, centroids, centroids)
    while True:
        nonempty_means = means[~np.isnan(means[:, 0])]
        next_centroids = _seed_centroids(
            points_df, feature_cols, nonempty_means, k
        ).round(_DECIMALS)
        next_means, reassigned_fraction = _lloyd_iteration(
            points_df, feature_cols, next_centroids, centroids
        )
        if reassigned_fraction <= tolerance and len(nonempty_means) == len(
            means
        ) == len(next_centroids):
            break
        centroids, means = next_centroids, next_means
    sq_distance = get(_squared_distances(feature_cols, means), "cluster_id")
    assigned_df = points_df.withColumn(
        "cluster_id", _nearest_centroid(feature_cols, centroids)
    )
    return assigned_df.withColumn("distance", sqrt(sq_distance))


def _lloyd_iteration(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    centroids: np.ndarray,
    prev_centroids: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return each cluster's mean (NaN if empty) and the fraction of points reassigned."""
    assignments = {
        "now": _nearest_centroid(feature_cols, centroids),
        "was": _nearest_centroid(feature_cols, prev_centroids),
    }
    transitions_df = (
        points_df.withColumns(assignments)
        .groupBy(*assignments)
        .agg(F.count("*"), array([F.sum(name) for name in feature_cols]))
    )
    counts = np.zeros((len(centroids), 1))
    sums = np.zeros(centroids.shape)
    n_reassigned = 0
    for cluster_id, prev_cluster_id, count, feature_sums in sorted(
        transitions_df.collect()
    ):
        counts[cluster_id] += count
        sums[cluster_id] += feature_sums
        n_reassigned += count * (cluster_id != prev_cluster_id)
    return sums / np.where(counts > 0, counts, np.nan), n_reassigned / counts.sum()


def _seed_centroids(
    points_df: DataFrame, feature_cols: Sequence[str], centroids: np.ndarray, k: int
) -> np.ndarray:
    """Sample more centroids, up to ``k`` in total, weighted by squared distance as in k-means++."""
    while len(centroids) < k:
        weight = (
            array_min(_squared_distances(feature_cols, centroids))
            if len(centroids)
            else lit(1.0)
        )
        point_hash = xxhash64(
            lit(len(centroids)), *(F.round(name, 6) for name in feature_cols)
        )
        # Weighted sampling: an exponential key is smallest with probability proportional to its rate.
        sample_key = -log((pmod(point_hash, lit(2**52)) + 0.5) / 2**52) / weight
        candidates_df = points_df.filter(weight > _SQUARED_DISTANCE_TOLERANCE).orderBy(
            sample_key, *feature_cols
        )
        sampled_point = candidates_df.select(*feature_cols).first()
        if sampled_point is None:
            break
        centroids = np.vstack([centroids, sampled_point])
    return centroids


def _nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances(feature_cols, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        diffs = [col(name) - centroid[axis] for axis, name in enumerate(feature_cols)]
        return sum(diff * diff for diff in diffs)

    # Pass the centroids as one array literal so every iteration reuses the same generated code.
    centroids_literal = from_json(
        lit(json.dumps(centroids.tolist())), "array<array<double>>"
    )
    return transform(centroids_literal, squared_distance_to)
