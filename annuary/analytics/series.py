"""Time series calculations, where a series is one country's values for one indicator.

The facts are unique by key, so a series has at most one row per year and its window stays small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    regr_slope,
    sequence,
    struct,
    try_divide,
    when,
)

from annuary.model import KEY, SERIES_KEY


def drop_null_values(facts: DataFrame) -> DataFrame:
    """Drop rows whose ``value`` is null."""
    return facts.dropna(subset=["value"])


def series_window() -> WindowSpec:
    """Return a window partitioned by series key and ordered by year."""
    return Window.partitionBy(SERIES_KEY).orderBy("year")


def compute_changes(facts: DataFrame) -> DataFrame:
    """Compute each value's change from the previous observation and flag source changes."""
    window = series_window()
    previous_value = lag("value").over(window)
    change = col("value") - previous_value
    return drop_null_values(facts).select(
        *KEY,
        "value",
        lag("year").over(window).alias("previous_year"),
        change.alias("abs_change"),
        try_divide(change * 100, F.abs(previous_value)).alias("pct_change"),
        (col("source") != lag("source").over(window)).alias("source_changed"),
    )


def get_latest_values(facts: DataFrame) -> DataFrame:
    """Return each series' latest value and how many years it lags the indicator's latest year."""
    non_null_facts = drop_null_values(facts)
    latest_records = non_null_facts.groupBy(SERIES_KEY).agg(
        F.max(struct("year", "value", "source")).alias("newest"),
        count("*").alias("n_values"),
    )
    max_years = non_null_facts.groupBy("indicator").agg(
        F.max("year").cast("long").alias("freshest")
    )
    years_behind = (col("freshest") - col("newest.year")).alias("years_behind")
    return latest_records.join(max_years, "indicator").select(
        *SERIES_KEY, "newest.*", years_behind, "n_values"
    )


def fill_gaps(facts: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Fill missing years from each series' first observation in the range through ``last_year``.

    ``method`` is ``observed``, ``interpolated`` (linearly between two observations), or
    ``carried`` (forward-filled after the last observation).
    """
    window = series_window()
    year = col("year")
    start_year = col("since")
    end_year = col("until")
    start_value = col("start")
    end_value = col("end")
    intervals = (
        drop_null_values(facts)
        .filter(year.between(first_year, last_year))
        .select(
            *SERIES_KEY,
            year.alias("since"),
            lead("year", default=last_year + 1).over(window).alias("until"),
            col("value").alias("start"),
            lead("value").over(window).alias("end"),
        )
    )
    method = (
        when(year == start_year, "observed")
        .when(end_value.isNull(), "carried")
        .otherwise("interpolated")
    )
    interpolated = start_value + (end_value - start_value) * (
        (year - start_year) / (end_year - start_year)
    )
    value = when((year == start_year) | end_value.isNull(), start_value).otherwise(
        interpolated
    )
    return intervals.withColumn(
        "year", explode(sequence(start_year, end_year - 1))
    ).select(*KEY, value.alias("value"), method.alias("method"))


def forecast_trend(
    facts: DataFrame,
    first_year: int,
    last_year: int,
    years: Sequence[int],
    min_values: int = 5,
) -> DataFrame:
    """Fit a linear trend to each series with enough values in the range, and forecast ``years``."""
    is_constant = F.min("value") == F.max("value")
    coefficients = (
        drop_null_values(facts)
        .filter(col("year").between(first_year, last_year))
        .groupBy(SERIES_KEY)
        .agg(
            count("*").cast("int").alias("n_values"),
            avg("year").alias("mean_year"),
            when(is_constant, F.min("value"))
            .otherwise(avg("value"))
            .alias("mean_value"),
            regr_slope("value", "year").alias("slope"),
        )
        .filter(col("n_values") >= min_values)
    )
    forecast = col("mean_value") + col("slope") * (col("year") - col("mean_year"))
    return coefficients.withColumn("year", explode(lit(list(years)))).select(
        *KEY, forecast.alias("forecast"), "n_values"
    )
