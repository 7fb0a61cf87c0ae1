"""Ordinary least squares from aggregated moments.

Spark aggregates any number of rows into one small matrix, which is then solved on the driver.
Unlike MLlib's solver, this one reports when the data has no unique solution.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

# Features count as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Mapping[str, float]

    def prediction(self) -> Column:
        """Return an expression that computes the predicted value from the feature columns."""
        terms = (
            col(feature) * coefficient for feature, coefficient in self.weights.items()
        )
        return sum(terms, lit(self.intercept))


def fit_least_squares(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    ridge: float = 0.0,
    importance: str | None = None,
) -> LinearModel | None:
    """Fit a linear model with an intercept, or return None if there is no unique solution.

    Makes two passes over the input, which must not contain nulls.

    ``ridge`` is an L2 penalty on the standardised coefficients, which makes the solution unique
    for any non-empty input. ``importance`` names a column of positive sample weights.
    """
    sample_weight = col(importance) if importance else lit(1.0)
    columns = [col(name) for name in (*features, target)]
    column_stats = df.agg(
        array(
            [F.sum(sample_weight * column) / F.sum(sample_weight) for column in columns]
        ),
        array([F.min(column) < F.max(column) for column in columns]),
    )
    means, has_variance = column_stats.first()
    if means[0] is None:
        return None

    centred = [column - mean for column, mean in zip(columns, means)]
    upper_indices = np.triu_indices(len(columns))
    scatter = np.zeros((len(columns), len(columns)))
    cross_products = (
        F.sum(sample_weight * centred[i] * centred[j]) for i, j in zip(*upper_indices)
    )
    scatter[upper_indices] = df.agg(*cross_products).first()
    # Zero out constant columns so that rounding error from centring isn't mistaken for variance.
    scatter = (scatter + np.triu(scatter, 1).T) * np.outer(has_variance, has_variance)

    scale = np.sqrt(np.diag(scatter)[:-1])
    scale[scale == 0] = 1
    correlations = scatter[:-1, :-1] / np.outer(scale, scale) + ridge * np.eye(
        len(features)
    )
    if (
        not np.isfinite(scatter).all()
        or np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE
    ):
        return None
    coefficients = np.linalg.solve(correlations, scatter[:-1, -1] / scale) / scale
    intercept = float(means[-1] - coefficients @ means[:-1])
    return LinearModel(intercept, dict(zip(features, coefficients.tolist())))
