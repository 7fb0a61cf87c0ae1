"""Normalize observations from any source to the common long schema, with one row per key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit
from pyspark.sql.types import NumericType

from annuary.functions.parsing import (
    country_key,
    finite_or_null,
    parse_number,
    parse_year,
    strip,
    int_or_null,
)
from annuary.model import KEY, OBSERVATIONS_SCHEMA
from annuary.operators.frames import empty_frame, with_columns_no_pushdown


class MissingColumnError(ValueError):
    """Raised when an input is missing a column that its source requires."""


@dataclass(frozen=True)
class SourceRules:
    """Column mapping and null handling rules for one source.

    Attributes:
        headers: For each of country, year, indicator and value, the accepted headers in order
            of preference. Matching is case-sensitive.
        required: Columns that raise an error when missing. If any other column is missing and
            has no default, the input is accepted but produces no rows.
        defaults: Default string values for missing columns.
        keeps_null_values: Whether to keep keys that have no valid value, with a null value.
    """

    headers: Mapping[str, Sequence[str]]
    required: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    keeps_null_values: bool = False


# Each provider's accepted headers for the four canonical columns.
RULES = {
    "who": SourceRules(
        headers={
            "country": ("country", "SpatialDim", "SpatialDimKey"),
            "year": ("year", "TimeDim", "TimeDimKey"),
            "indicator": ("indicator", "Indicator", "IndicatorCode"),
            "value": ("value", "NumericValue", "Value"),
        },
        required=("country", "year"),
        defaults={"indicator": "unknown"},
    ),
    "worldbank": SourceRules(
        headers={name: (name,) for name in OBSERVATIONS_SCHEMA.names}
    ),
    "sdmx": SourceRules(
        headers={
            "country": ("country", "LOCATION"),
            "year": ("year", "TIME_PERIOD"),
            "indicator": ("indicator", "INDICATOR"),
            "value": ("value", "OBS_VALUE"),
        },
        required=OBSERVATIONS_SCHEMA.names,
        keeps_null_values=True,
    ),
}


def normalize(df: DataFrame, rules: SourceRules) -> DataFrame:
    """Select, clean and cast the four canonical columns, drop incomplete rows and average by key.

    All other columns are dropped before averaging, so breakdowns by sex or age, their totals
    and duplicate rows are all weighted equally.
    """
    selected_df = select_by_header(df, rules)
    if len(selected_df.columns) < len(OBSERVATIONS_SCHEMA):
        return empty_frame(df.sparkSession, OBSERVATIONS_SCHEMA)
    non_null_cols = KEY if rules.keeps_null_values else OBSERVATIONS_SCHEMA.names
    return mean_by_key(
        with_columns_no_pushdown(selected_df, typed_columns(selected_df)).dropna(
            subset=non_null_cols
        )
    )


def select_by_header(df: DataFrame, rules: SourceRules) -> DataFrame:
    """Select the first matching header for each column and alias it to the canonical name.

    Headers are resolved once per table: a null value never falls back to another header.
    """
    headers = df.columns
    selected_cols = []
    for name, aliases in rules.headers.items():
        position = next(
            (headers.index(header) for header in aliases if header in headers), None
        )
        if position is not None:
            selected_cols.append(col(f"_{position}").alias(name))
        elif name in rules.defaults:
            selected_cols.append(lit(rules.defaults[name]).alias(name))
        elif name in rules.required:
            raise MissingColumnError(
                f"missing column {name!r}: expected one of {list(aliases)}"
            )
    # Spark resolves names case-insensitively ("value" vs. "Value"), so select by position.
    return df.toDF(*(f"_{position}" for position in range(len(headers)))).select(
        selected_cols
    )


def typed_columns(df: DataFrame) -> dict[str, Column]:
    """Return expressions that clean and cast the canonical columns from string or numeric input."""
    numeric_cols = {
        column.name for column in df.schema if isinstance(column.dataType, NumericType)
    }

    def as_string(name: str) -> Column:
        return col(name).cast("string")

    def as_double(name: str) -> Column:
        return col(name).cast("double")

    return {
        "country": country_key(as_string("country")),
        "year": (
            int_or_null(as_double("year"))
            if "year" in numeric_cols
            else parse_year(as_string("year"))
        ),
        "indicator": strip(as_string("indicator")),
        "value": (
            finite_or_null(as_double("value"))
            if "value" in numeric_cols
            else parse_number(as_string("value"))
        ),
    }


def mean_by_key(
    observations_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the unweighted mean of non-null values, grouped by ``extra_keys`` and ``KEY``."""
    return observations_df.groupBy(*extra_keys, *KEY).agg(avg("value").alias("value"))
