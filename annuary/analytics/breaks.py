"""Detect structural breaks: persistent level shifts caused by a source or methodology change.

Real changes are assumed to be gradual or transient, so a break is a single step that deviates from
the trend on both sides and is not reversed in the neighbouring years. Positive series are
log-transformed, which makes constant percentage growth linear.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    exp,
    get,
    greatest,
    lag,
    least,
    log,
    median,
    reverse,
    shiftright,
    signum,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from annuary.analytics.series import series_window, drop_null_values
from annuary.model import KEY, SERIES_KEY

# Scales a median absolute deviation to the standard deviation of normal noise.
_MAD_TO_SIGMA = 1.4826
# Noise floor as a fraction of the level, since rounded or very smooth series have almost no noise.
_MIN_RELATIVE_NOISE = 0.01


def detect_level_shifts(
    facts: DataFrame,
    min_segment_length: int = 3,
    horizon: int = 5,
    min_score: float = 6.0,
    min_source_change_score: float = 3.0,
) -> DataFrame:
    """Return one row per break with its detrended ``shift``, ``score`` and ``cause``.

    ``score`` is how far the step exceeds the trend on both sides, in units of the series' yearly
    noise. More than a third of the step must persist for ``horizon`` further values each way.

    A step where the source changes is labelled ``source_change`` if it reaches
    ``min_source_change_score``. Any other step needs ``min_score`` and ``min_segment_length``
    values on both sides, and is labelled ``suspected_method_change`` because the data alone cannot
    confirm the cause. ``n_countries_breaking`` is informational only, since a crisis also affects
    many countries. A break is ``provisional`` while the series is too short on either side to
    confirm that it persists.
    """
    source_changed = col("source_before") != col("source_after")
    score = col("score")
    n_before = F.size("earlier") + 1
    n_after = F.size("later") + 1
    has_enough_values = least(n_before, n_after) >= min_segment_length
    cause = when(
        source_changed & (score >= min_source_change_score), "source_change"
    ).when(has_enough_values & (score >= min_score), "suspected_method_change")
    return (
        _score_steps(_build_steps(drop_null_values(facts), horizon))
        .filter(cause.isNotNull())
        .select(
            *KEY,
            "previous_year",
            "value_before",
            "value_after",
            "shift",
            "score",
            "source_before",
            "source_after",
            cause.alias("cause"),
            ((n_before < min_segment_length) | (n_after <= horizon)).alias(
                "provisional"
            ),
        )
        .withColumn(
            "n_countries_breaking",
            count("*").over(Window.partitionBy("indicator", "year")),
        )
    )


def _build_steps(non_null_facts: DataFrame, horizon: int) -> DataFrame:
    """Compute each value-to-value ``step`` with its ``earlier`` and ``later`` steps, nearest first."""
    window, value = series_window(), col("value")
    level = when(col("in_logs"), log(value)).otherwise(value)
    year_gap = col("year").cast("long") - lag("year").over(window)
    rate = (level - lag(level).over(window)) / year_gap
    lag_columns = {
        "previous_year": lag("year").over(window),
        "value_before": lag("value").over(window),
        "source_before": lag("source").over(window),
        "step": struct(rate.alias("rate"), year_gap.alias("years")),
    }
    neighbour_columns = {
        "earlier": reverse(collect_list("step").over(window.rowsBetween(-horizon, -1))),
        "later": collect_list("step").over(window.rowsBetween(1, horizon)),
    }
    return (
        non_null_facts.withColumn(
            "in_logs", F.min(value).over(Window.partitionBy(SERIES_KEY)) > 0
        )
        .withColumns(lag_columns)
        .dropna(subset=["previous_year"])
        .withColumns(neighbour_columns)
        .withColumnsRenamed({"value": "value_after", "source": "source_after"})
    )


def _score_steps(steps: DataFrame) -> DataFrame:
    rate, year_gap, trend, jump = map(col, ("step.rate", "step.years", "trend", "jump"))
    before, after, is_log_scale = map(col, ("value_before", "value_after", "in_logs"))
    scale = when(is_log_scale, 1.0).otherwise(greatest(F.abs(before), F.abs(after)))
    noise = greatest(
        median(F.abs(rate - trend)).over(Window.partitionBy(SERIES_KEY))
        * _MAD_TO_SIGMA,
        scale * _MIN_RELATIVE_NOISE,
    )
    sides = col("earlier"), col("later")
    excess = least(
        *(
            signum(jump) * (rate - _array_median(side["rate"])) * year_gap
            for side in sides
        )
    )
    # Noise accumulates across missing years, so scale it by the square root of the gap.
    score = try_divide(excess, col("noise") * sqrt(year_gap))
    return (
        steps.withColumn(
            "trend", zeroifnull(_array_median(concat("earlier.rate", "later.rate")))
        )
        .withColumns({"jump": (rate - trend) * year_gap, "noise": noise})
        .filter(least(*map(_sustained_shift, sides)) > F.abs(jump) / 3)
        .withColumn("score", score)
        .withColumn(
            "shift", when(is_log_scale, after * (1 - exp(-jump))).otherwise(jump)
        )
    )


def _sustained_shift(side: Column) -> Column:
    """Return the minimum shift that remains while accumulating the detrended steps on one side."""
    trend, jump = col("trend"), col("jump")

    def accumulate_step(acc: Column, step: Column) -> Column:
        remaining = acc["left"] + signum(jump) * (step["rate"] - trend) * step["years"]
        return struct(
            remaining.alias("left"), least(acc["least"], remaining).alias("least")
        )

    initial_state = struct(F.abs(jump).alias("left"), F.abs(jump).alias("least"))
    return aggregate(side, initial_state, accumulate_step)["least"]


def _array_median(values: Column) -> Column:
    ordered = sort_array(values)
    size = F.size(values)
    return (
        get(ordered, shiftright(size - 1, 1)) + get(ordered, shiftright(size, 1))
    ) / 2
