"""Detect outliers, such as unit errors, by sigma clipping."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    avg,
    collect_list,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from annuary.analytics.series import drop_null_values
from annuary.functions.compare import RELATIVE_TOLERANCE
from annuary.model import KEY, SERIES_KEY


def clip_outliers(facts: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Return the outliers removed by sigma clipping each series until convergence.

    Each iteration removes all values more than ``n_sigma`` sample standard deviations from the
    mean of the remaining values; ``round_no`` is the iteration that removed a value. Each series
    is collected into an array, so the facts are shuffled once regardless of the iteration count.
    Only series with an outlier in the first iteration are processed.
    """
    mean = avg("value")
    max_deviation = greatest(F.max("value") - mean, mean - F.min("value"))
    point = struct("year", "value", lit(None).cast("int").alias("round_no"))
    candidates = (
        drop_null_values(facts)
        .groupBy(SERIES_KEY)
        .agg(
            collect_list(point).alias("points"),
            (max_deviation > stddev_samp("value") * n_sigma).alias("is_suspect"),
        )
        .filter("is_suspect")
    )

    def run_iteration(points: Column, iteration: Column) -> Column:
        should_continue = zeroifnull(array_max(points["round_no"])) == iteration - 1
        return when(should_continue, _clip_once(points, iteration, n_sigma)).otherwise(
            points
        )

    # Every iteration but the last removes a value, so the series length bounds the iteration count.
    iterations = sequence(lit(1), array_size("points"))
    return (
        candidates.select(
            *SERIES_KEY,
            inline(aggregate(iterations, sort_array("points"), run_iteration))
        )
        .dropna(subset=["round_no"])
        .select(*KEY, "value", "round_no")
    )


def _clip_once(points: Column, iteration: Column, n_sigma: float) -> Column:
    """Set ``round_no`` to ``iteration`` on each remaining point beyond the clipping threshold."""
    values = F.filter(points, lambda point: point["round_no"].isNull())["value"]
    size = array_size(values)

    def flag_outliers(mean: Column, threshold: Column) -> Column:
        def flag_point(point: Column) -> Column:
            is_outlier = point["round_no"].isNull() & (
                F.abs(point["value"] - mean) > threshold
            )
            return when(is_outlier, point.withField("round_no", iteration)).otherwise(
                point
            )

        return transform(points, flag_point)

    def clip_around_mean(mean: Column) -> Column:
        sum_squares = _array_sum(transform(values, lambda value: (value - mean) ** 2))
        threshold = (
            sqrt(try_divide(sum_squares, size - 1)) * n_sigma * (1 + RELATIVE_TOLERANCE)
        )
        return _let(threshold, lambda limit: flag_outliers(mean, limit))

    return _let(try_divide(_array_sum(values), size), clip_around_mean)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), func)[0]
