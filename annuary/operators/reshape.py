"""Pivot long-format facts to one column per indicator or per year."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from annuary.model import HEADLINE_INDICATORS, SERIES_KEY

HEADLINE_COLUMNS = {name: name for name in HEADLINE_INDICATORS}


def join_country_codes(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Replace ``country`` with ``iso3`` and ``country_name`` by joining on the exact name.

    Unmatched facts are dropped. A name shared by several codes produces one row per code.
    """
    renamed = facts.withColumnRenamed("country", "country_name")
    other_cols = [name for name in facts.columns if name != "country"]
    joined = renamed.join(dimension.select("iso3", "country_name"), "country_name")
    return joined.select("iso3", "country_name", *map(_quoted_col, other_cols))


def pivot_indicators(facts: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per country and year; ``columns`` maps each output column to its indicator.

    Duplicate keys resolve to their maximum value. A country-year that has only unmapped
    indicators still produces a row, with null values.
    """
    indicator = col("indicator")
    value = col("value")
    agg_exprs = [
        F.max(when(indicator == name, value)).alias(alias)
        for alias, name in columns.items()
    ]
    return facts.groupBy("country", "year").agg(*agg_exprs)


def pivot_wide(
    facts: DataFrame,
    dimension: DataFrame,
    columns: Mapping[str, str] = HEADLINE_COLUMNS,
) -> DataFrame:
    """Build the wide table, with one row per ``iso3`` and year.

    Pivoting first lets each task pre-aggregate its facts to at most one row per country-year
    before the shuffle and the dimension join.
    """
    return join_country_codes(pivot_indicators(facts, columns), dimension)


def pivot_years(facts: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot to one row per series, with ``y<year>`` columns and a count of other years' values."""
    year, value = col("year"), col("value")
    return facts.groupBy(SERIES_KEY).agg(
        *(
            F.max(when(year == pivot_year, value)).alias(f"y{pivot_year}")
            for pivot_year in years
        ),
        count(when(~year.isin(*years), value)).alias("n_other_years"),
    )


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
