"""Compare values across countries and across variants of an indicator."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    max_by,
    rank,
    regexp_replace,
    row_number,
    upper,
    when,
)

from annuary.analytics.series import drop_null_values
from annuary.model import KEY
from annuary.storage.scratch import materialize_lookup


def rank_countries(facts: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Rank countries by descending value per indicator and year, and add the median value.

    Only countries in ``dim_country`` are ranked, so a window partition has at most one row for each.
    """
    country_names = dim_country.select(col("country_name").alias("country"))
    rank_window = Window.partitionBy("indicator", "year").orderBy(desc("value"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median_row = (col("place") * 2 - col("n_countries")).between(0, 2)
    return (
        drop_null_values(facts)
        .join(country_names, "country", "left_semi")
        .select(
            *KEY,
            "value",
            count("*").over(full_window).cast("int").alias("n_countries"),
            rank().over(rank_window).alias("value_rank"),
            row_number().over(rank_window).alias("place"),
        )
        .withColumn(
            "median_value", avg(when(is_median_row, col("value"))).over(full_window)
        )
        .drop("place")
    )


def weighted_means(
    facts: DataFrame, countries: DataFrame, weight: str = "population"
) -> DataFrame:
    """Compute each indicator's weighted mean per subregion and across all listed countries.

    ``weight`` names the indicator that supplies the weights, which is not itself averaged.
    """
    indicator = col("indicator")
    value = col("value")
    regions = countries.select(
        upper("country_name").alias("country"),
        coalesce("subregion", lit("unassigned")).alias("region"),
    )
    weights = materialize_lookup(
        facts.filter((indicator == weight) & (value > 0))
        .select("country", "year", value.alias("weight"))
        .join(regions, "country")
    )
    grouping_sets = [["indicator", "year", "region"], ["indicator", "year"]]
    return (
        drop_null_values(facts)
        .filter(indicator != weight)
        .join(weights, ["country", "year"])
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            count("*").alias("n_countries"),
            F.sum("weight").alias(weight),
            (F.sum(value * col("weight")) / F.sum("weight")).alias("weighted_mean"),
        )
        .select(
            when(isnull("region"), "all").otherwise("subregion").alias("scope"),
            coalesce("region", lit("all")).alias("subregion"),
            "indicator",
            "year",
            "n_countries",
            weight,
            "weighted_mean",
        )
    )


def reporting_gaps(facts: DataFrame) -> DataFrame:
    """Summarise ``<stem>_measured`` minus ``<stem>_self_reported`` per stem and country."""
    indicator = col("indicator")
    value = col("value")
    is_measured = indicator.endswith("_measured")
    stem = regexp_replace(indicator, r"_(measured|self_reported)\z", "")
    gap = F.max(when(is_measured, value)) - F.max(when(~is_measured, value))
    return (
        facts.filter(is_measured | indicator.endswith("_self_reported"))
        .groupBy(stem.alias("stem"), "country", "year")
        .agg(gap.alias("gap"))
        .dropna(subset=["gap"])
        .groupBy("stem", "country")
        .agg(
            count("*").alias("n_years"),
            avg("gap").alias("mean_gap"),
            F.max("year").alias("last_year"),
            max_by("gap", "year").alias("last_gap"),
        )
    )
