"""Medicine spending analyses: growth decomposition, correlations and prediction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    covar_pop,
    exp,
    lag,
    lit,
    log,
    stddev_pop,
    try_divide,
    when,
)

from annuary.analytics.series import drop_null_values
from annuary.operators.regression import fit_least_squares
from annuary.operators.reshape import join_country_codes, pivot_indicators
from annuary.storage.scratch import materialize_lookup, materialize

PER_CAPITA_INDICATOR = "pharma_expenditure_per_capita_usd_ppp"


def decompose_growth(facts: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Compute each country's yearly spending and decompose its change into two additive effects.

    ``population_effect`` is the population change times the previous year's per capita spending.
    ``per_capita_effect`` is the change in per capita spending times the current year's population.
    """
    columns = {
        "people": "population",
        "per_person": PER_CAPITA_INDICATOR,
        "share_of_health": "pharma_expenditure_pct_total",
        "health_share_of_gdp": "health_expenditure_pct_gdp",
    }
    window = Window.partitionBy("country").orderBy("year")

    def lag_one_year(column: Column) -> Column:
        return when(
            lag("year").over(window) + 1 == col("year"), lag(column).over(window)
        )

    population = col("people")
    per_capita = col("per_person")
    effects = (
        _pivot_country_years(facts, columns)
        .dropna(subset=["people", "per_person"])
        .select(
            "country",
            "year",
            (population * per_capita).alias("spending"),
            ((population - lag_one_year(population)) * lag_one_year(per_capita)).alias(
                "population_effect"
            ),
            ((per_capita - lag_one_year(per_capita)) * population).alias(
                "per_capita_effect"
            ),
            (col("share_of_health") * col("health_share_of_gdp") / 100).alias(
                "pct_of_gdp"
            ),
        )
    )
    return join_country_codes(effects, dim_country)


def compute_correlations(
    facts: DataFrame, target: str = PER_CAPITA_INDICATOR, min_pairs: int = 10
) -> DataFrame:
    """Compute each other indicator's Pearson correlation with ``target`` over shared country-years."""
    non_null_facts = drop_null_values(facts)
    indicator = col("indicator")
    targets = non_null_facts.filter(indicator == target).select(
        "country", "year", col("value").alias("y")
    )
    both_vary = (F.min("value") < F.max("value")) & (F.min("y") < F.max("y"))
    # Spark's corr raises in ANSI mode when either column is constant.
    pearson = try_divide(covar_pop("value", "y"), stddev_pop("value") * stddev_pop("y"))
    return (
        non_null_facts.filter(indicator != target)
        .join(materialize_lookup(targets), ["country", "year"])
        .groupBy("indicator")
        .agg(
            count("*").alias("n_pairs"),
            count_distinct("country").alias("n_countries"),
            when(both_vary, pearson).alias("correlation"),
        )
        .filter(col("n_pairs") >= min_pairs)
    )


def predict_spending(facts: DataFrame, train_through: int) -> DataFrame:
    """Return actual per capita spending and its prediction from income and health indicators.

    Log spending is regressed on log income, obesity, diabetes and life expectancy. Years after
    ``train_through`` are held out for scoring. Without a unique fit, ``predicted`` is null.
    """
    columns = {
        "actual": PER_CAPITA_INDICATOR,
        "income": "gdp_per_capita_usd",
        "obesity": "obesity_adults",
        "diabetes": "diabetes_prevalence_20_79",
        "life_years": "life_expectancy_total",
    }
    split = when(col("year") <= train_through, "train").otherwise("test")
    examples = materialize(
        _pivot_country_years(facts, columns)
        .dropna()
        .filter("actual > 0 AND income > 0")
        .withColumns(
            {"split": split, "log_actual": log("actual"), "log_income": log("income")}
        )
    )
    features = ["log_income", "obesity", "diabetes", "life_years"]
    model = fit_least_squares(
        examples.filter("split = 'train'"), features, "log_actual"
    )
    predicted = exp(model.prediction()) if model else lit(None).cast("double")
    return examples.select(
        "country", "year", "split", "actual", predicted.alias("predicted")
    )


def _pivot_country_years(facts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Pivot the required indicators, filtering first to enable predicate pushdown."""
    return pivot_indicators(
        facts.filter(col("indicator").isin(*columns.values())), columns
    )
