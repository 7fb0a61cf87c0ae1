"""Nowcast the next unpublished year with a single model trained across all series.

The model uses log growth rates, so series in different units are comparable. Its features are a
series' long-run growth, its last three yearly growth rates, and the indicator's cross-country mean
growth in those years, which separates common shocks from country-specific noise. Shock persistence
depends on the indicator's momentum: the autocorrelation of that mean growth to date.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lead,
    least,
    lit,
    log,
    row_number,
    when,
    zeroifnull,
)

from annuary.analytics.series import series_window, drop_null_values
from annuary.functions.parsing import finite_or_null
from annuary.model import SERIES_KEY
from annuary.operators.regression import fit_least_squares
from annuary.storage.scratch import materialize

_LAGS = 3
# Very large yearly changes are mostly unit errors or breaks. A change of this size gets a quarter
# of the weight of a near-zero change, and the weight decays smoothly without ever reaching zero.
_LARGE_CHANGE_THRESHOLD = 0.25
# Prevents noise from dominating the autocorrelation of a near-constant indicator.
_MIN_VARIANCE = 1e-4
_RIDGE = 1e-3


def nowcast(facts: DataFrame, last_year: int, min_values: int = 5) -> DataFrame:
    """Predict the year after ``last_year`` using only data up to and including ``last_year``.

    Covers each series with a positive value in ``last_year`` (its ``baseline``) and at least
    ``min_values`` values to date. ``actual`` is the held-out value, if available.
    """
    non_null_facts = drop_null_values(facts)
    year = col("year")
    examples, features = _build_features(non_null_facts.filter(year <= last_year))
    training = examples.dropna(subset=["next_growth"])
    model = fit_least_squares(
        training, features, "next_growth", _RIDGE, importance="next_trust"
    )
    # Round off floating-point differences caused by Spark's nondeterministic summation order.
    growth = F.round(model.prediction(), 8) if model else lit(0.0)
    predicted = coalesce(finite_or_null(col("value") * exp(growth)), "value")
    actuals = non_null_facts.filter(year == last_year + 1).select(
        *SERIES_KEY, col("value").alias("actual")
    )
    is_eligible = (col("value") > 0) & (col("n_values") >= min_values)
    return (
        examples.filter((year == last_year) & is_eligible)
        .join(actuals, SERIES_KEY, "left")
        .select(
            *SERIES_KEY,
            col("value").alias("baseline"),
            "actual",
            predicted.alias("predicted"),
        )
    )


def _build_features(history: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return point-in-time features for every series and year, and the feature column names."""
    window = series_window()
    log_value = when(col("value") > 0, log("value"))
    log_diff = log_value - F.lag(log_value).over(window)
    is_consecutive = F.lag("year").over(window) + 1 == col("year")
    series_growth = col("own")
    weight = col("trust")
    rates = history.select(
        *SERIES_KEY, "year", "value", when(is_consecutive, log_diff).alias("own")
    )
    rates = rates.withColumn(
        "trust", F.pow(1 + F.pow(series_growth / _LARGE_CHANGE_THRESHOLD, 2), -2)
    )

    def weighted_mean_growth(window_spec: WindowSpec) -> Column:
        """Return the weighted mean growth, shrunk towards zero if the total weight is below 1."""
        total_weight = greatest(F.sum(weight).over(window_spec), lit(1.0))
        return F.sum(weight * series_growth).over(window_spec) / total_weight

    # Each window partition has at most one row per country, as the facts are unique by key.
    shared_growth = weighted_mean_growth(Window.partitionBy("indicator", "year"))

    expanding_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trend_columns = {
        "long_run": zeroifnull(weighted_mean_growth(expanding_window)),
        "n_values": row_number().over(window),
        "next_growth": lead(series_growth).over(window),
        "next_trust": lead(weight).over(window),
    }
    robust_growth = {
        "own": weight * series_growth + (1 - weight) * col("shared"),
        "shared": col("shared"),
    }
    lag_features = {
        f"{prefix}_{lag}": F.lag(growth, lag).over(window)
        for prefix, growth in robust_growth.items()
        for lag in range(_LAGS)
    }
    long_run = col("long_run")

    def autocovariance(lag: int) -> Column:
        return (
            avg(col("shared") * col(f"shared_{lag}")).over(expanding_window)
            - long_run * long_run
        )

    autocorrelation = autocovariance(1) / (
        greatest(autocovariance(0), lit(0)) + _MIN_VARIANCE
    )
    momentum_features = {
        f"carried_{lag}": col("momentum") * (col(f"shared_{lag}") - long_run)
        for lag in range(_LAGS)
    }
    examples = (
        rates.withColumn("shared", shared_growth)
        .withColumns(trend_columns | lag_features)
        .withColumn("momentum", _clamp(zeroifnull(autocorrelation), 1.0))
        .withColumns({name: coalesce(name, long_run) for name in lag_features})
        .drop("own", "shared", "trust")
    )
    return materialize(examples).withColumns(momentum_features), [
        "long_run",
        *lag_features,
        *momentum_features,
    ]


def _clamp(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))
