"""Predefined analytical queries over a directory of input tables."""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annuary.analytics import comparisons, series, spending
from annuary.analytics.breaks import detect_level_shifts
from annuary.analytics.calibration import estimate_missing_values
from annuary.analytics.duplicates import group_duplicate_indicators
from annuary.analytics.effects import fit_effects
from annuary.analytics.nowcast import nowcast
from annuary.analytics.outliers import clip_outliers
from annuary.analytics.trajectories import cluster_trajectories
from annuary.model import YEAR_FLOOR
from annuary.operators.frames import union_all
from annuary.operators.reshape import pivot_wide, pivot_years
from annuary.sources import flat
from annuary.sources.inputs import InputReader

LAST_PUBLISHED_YEAR = 2024

# Maps output columns to indicators for the briefing table on health and work incentives.
BRIEFING_COLUMNS = {
    "health_share": "health_expenditure_pct_gdp",
    "life_years": "life_expectancy_total",
    "weight_measured": "obesity_or_overweight_population_measured",
    "weight_reported": "obesity_or_overweight_population_self_reported",
    "tax_low_wage": "ptr_aw67",
    "tax_other": "ptr_other",
}


def wide_custom_columns(
    spark: SparkSession, data_dir: str, columns: Mapping[str, str] = BRIEFING_COLUMNS
) -> DataFrame:
    """Pivot all staging rows to the given columns, taking the maximum where sources overlap."""
    reader = InputReader(spark, data_dir)
    staged = union_all(reader.staging_tables().values())
    return pivot_wide(staged, reader.table("dim_country"), columns)


def year_columns_pivot(
    spark: SparkSession, data_dir: str, first_year: int = 2015
) -> DataFrame:
    """Pivot each series to one row with a column per year, starting at ``first_year``."""
    return pivot_years(
        _read_facts(spark, data_dir), range(first_year, LAST_PUBLISHED_YEAR + 1)
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each value's change from the previous observation and flag source changes."""
    return series.compute_changes(_read_facts(spark, data_dir))


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest value and how far it lags the indicator's latest year."""
    return series.get_latest_values(_read_facts(spark, data_dir))


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps within each series and forward-fill after its last observation."""
    return series.fill_gaps(
        _read_facts(spark, data_dir), YEAR_FLOOR, LAST_PUBLISHED_YEAR
    )


def series_trend_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Extrapolate each series' linear trend over the next ``horizon`` years."""
    years = range(LAST_PUBLISHED_YEAR + 1, LAST_PUBLISHED_YEAR + 1 + horizon)
    return series.forecast_trend(
        _read_facts(spark, data_dir), YEAR_FLOOR, LAST_PUBLISHED_YEAR, years
    )


def outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers, such as unit errors, by sigma clipping at three standard deviations."""
    return clip_outliers(_read_facts(spark, data_dir))


def series_break_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent level shifts in each series, with their size and likely cause."""
    return detect_level_shifts(_read_facts(spark, data_dir))


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries per indicator and year, and add the median value."""
    reader = InputReader(spark, data_dir)
    return comparisons.rank_countries(
        reader.table("mart_long"), reader.table("dim_country")
    )


def subregion_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted indicator means per subregion and across all listed countries."""
    reader = InputReader(spark, data_dir)
    return comparisons.weighted_means(
        reader.table("mart_long"), reader.table("countries")
    )


def self_report_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's under-reporting where both measured and self-reported values exist."""
    return comparisons.reporting_gaps(_read_facts(spark, data_dir))


def medicine_spending_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly medicine spending growth into population and per capita effects."""
    reader = InputReader(spark, data_dir)
    return spending.decompose_growth(
        reader.table("mart_long"), reader.table("dim_country")
    )


def medicine_spending_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's correlation with per capita medicine spending."""
    return spending.compute_correlations(_read_facts(spark, data_dir))


def medicine_spending_model(
    spark: SparkSession, data_dir: str, train_through: int = 2020
) -> DataFrame:
    """Predict per capita medicine spending from income and health, holding out later years."""
    return spending.predict_spending(_read_facts(spark, data_dir), train_through)


def duplicate_indicator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group indicators that share duplicate series, directly or transitively."""
    return group_duplicate_indicators(_read_facts(spark, data_dir))


def country_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each indicator's full grid from country and year fixed effects."""
    return fit_effects(_read_facts(spark, data_dir))


def source_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate values on the sdmx scale for keys that only worldbank reports."""
    reader = InputReader(spark, data_dir)
    estimates = estimate_missing_values(
        reader.table("staging_sdmx"), reader.table("staging_worldbank")
    )
    return estimates.withColumnRenamed("value", "worldbank_value")


def trajectory_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6
) -> DataFrame:
    """Cluster series by their standardised trajectory from 2015 to 2022."""
    return cluster_trajectories(
        _read_facts(spark, data_dir), range(2015, 2023), clusters
    )


def panel_nowcast(
    spark: SparkSession, data_dir: str, last_year: int = 2021
) -> DataFrame:
    """Return predictions for the year after ``last_year`` alongside the held-out actuals."""
    return nowcast(_read_facts(spark, data_dir), last_year)


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputReader(spark, data_dir).table("mart_long")
