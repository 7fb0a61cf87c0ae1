"""Calibrate one source to another's scale, so gaps can be filled without a level shift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_slope,
    when,
)

from annuary.analytics.series import drop_null_values
from annuary.model import KEY


def estimate_missing_values(
    primary: DataFrame, secondary: DataFrame, min_pairs: int = 10
) -> DataFrame:
    """Return an ``estimate`` for each key that has a value only in ``secondary``.

    For each indicator, primary values are regressed linearly on secondary values over the
    ``n_pairs`` shared keys. Indicators with fewer than ``min_pairs`` pairs, or whose paired
    secondary values are constant, are omitted.
    """
    joined = (
        drop_null_values(secondary)
        .select(*KEY, col("value").alias("x"))
        .join(primary.select(*KEY, col("value").alias("y")), KEY, "left")
    )
    # The regr_* functions ignore unmatched rows, so both uses of the join share its shuffles.
    matched_x = when(isnotnull("y"), col("x"))
    coefficients = (
        joined.groupBy("indicator")
        .agg(
            regr_count("y", "x").alias("n_pairs"),
            regr_avgx("y", "x").alias("mean_x"),
            regr_avgy("y", "x").alias("mean_y"),
            regr_slope("y", "x").alias("slope"),
            (F.min(matched_x) < F.max(matched_x)).alias("varies"),
        )
        .filter((col("n_pairs") >= min_pairs) & col("varies"))
    )
    estimate = col("mean_y") + col("slope") * (col("x") - col("mean_x"))
    return (
        joined.filter(isnull("y"))
        .join(coefficients, "indicator")
        .select(*KEY, col("x").alias("value"), estimate.alias("estimate"), "n_pairs")
    )
