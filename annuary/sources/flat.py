"""Clean and validate flat feeds, which deliver observations as batches of raw text rows.

All transformations are row-level, apart from a join to the country lookup, so they work on both
streaming and batch DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from annuary.functions.parsing import country_key, parse_number, parse_year, strip
from annuary.model import OBSERVATIONS_SCHEMA, YEAR_FLOOR
from annuary.operators.frames import union_tagged, with_columns_no_pushdown
from annuary.operators.normalize import RULES

# Each source's column names for country, year, indicator and value.
SOURCE_COLUMNS = {
    "who": ("spatial_dim", "time_dim", "indicator_code", "numeric_value"),
    "worldbank": ("country", "year", "indicator", "value"),
    "sdmx": ("location_code", "time_period", "indicator", "obs_value"),
}

# The sources that send area codes; the others send country names.
CODED_SOURCES = ("who", "sdmx")

_INGESTION_COLUMNS = ("row_id", "batch_ts", "received_at")
_RAW_COLUMNS = tuple(f"raw_{name}" for name in OBSERVATIONS_SCHEMA.names)


def select_observation_columns(df: DataFrame, source: str) -> DataFrame:
    """Select a source's raw columns and rename them to country, year, indicator and value."""
    return df.select(*SOURCE_COLUMNS[source]).toDF(*OBSERVATIONS_SCHEMA.names)


def union_raw_feeds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the sources' unmodified rows as ``raw_country``, ``raw_year`` and so on."""
    renamed = {
        source: df.select(*_INGESTION_COLUMNS, *SOURCE_COLUMNS[source]).toDF(
            *_INGESTION_COLUMNS, *_RAW_COLUMNS
        )
        for source, df in tables.items()
    }
    return union_tagged(renamed, "source")


def union_feeds_with_clean_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the feeds and add cleaned key columns, without validating or filtering rows."""
    return with_columns_no_pushdown(union_raw_feeds(tables), _cleaned_key_columns())


def validate_rows(
    tables: Mapping[str, DataFrame],
    countries: DataFrame | None,
    year_floor: int = YEAR_FLOOR,
) -> DataFrame:
    """Return every row with its cleaned key and value, and a rejection ``reason`` if invalid.

    Area codes are resolved to country names by exact match against ``countries``. Sources that
    send names need no country list.
    """
    source = col("source")
    raw_country = col("raw_country")
    df = union_raw_feeds(tables)
    cleaned_columns = _cleaned_key_columns()
    if coded_sources := sorted(tables.keys() & set(CODED_SOURCES)):
        if countries is None:
            raise ValueError(
                f"a country list is needed to read the area codes of {coded_sources}"
            )
        country_lookup = countries.select(
            "iso3", country_key(col("country_name")).alias("listed_name")
        )
        df = df.join(country_lookup, raw_country == col("iso3"), "left")
        resolved_country = when(source.isin(*CODED_SOURCES), col("listed_name"))
        cleaned_columns["country"] = resolved_country.otherwise(
            cleaned_columns["country"]
        )
    cleaned_columns["value"] = parse_number(col("raw_value"))
    requires_value = source.isin(
        [name for name in RULES if not RULES[name].keeps_null_values]
    )
    reason = (
        when(raw_country.isNull(), "no_country")
        .when(isnull("country"), "unlisted_code")
        .when(isnull("indicator"), "no_indicator")
        .when(isnull("year"), "bad_year")
        .when(isnull("value") & requires_value, "bad_value")
        .when(col("year") < year_floor, "before_floor")
    )
    cleaned_df = with_columns_no_pushdown(df, cleaned_columns)
    return cleaned_df.select(
        "source",
        *_INGESTION_COLUMNS,
        *_RAW_COLUMNS,
        *cleaned_columns,
        reason.alias("reason"),
    )


def get_valid_rows(
    tables: Mapping[str, DataFrame],
    countries: DataFrame | None,
    year_floor: int = YEAR_FLOOR,
) -> DataFrame:
    """Return the source, batch, key and value of each valid row, including duplicates."""
    valid_df = validate_rows(tables, countries, year_floor).filter("reason IS NULL")
    return valid_df.select("source", "batch_ts", *OBSERVATIONS_SCHEMA.names)


def get_rejected_rows(
    tables: Mapping[str, DataFrame],
    countries: DataFrame | None,
    year_floor: int = YEAR_FLOOR,
) -> DataFrame:
    """Return the invalid rows in raw form, with their ``reason`` and the offending ``raw_text``."""
    reason = col("reason")
    raw_text = (
        when(reason.isin("no_country", "unlisted_code"), col("raw_country"))
        .when(reason.isin("bad_year", "before_floor"), col("raw_year"))
        .when(reason == "bad_value", col("raw_value"))
    )
    rejected_df = validate_rows(tables, countries, year_floor).filter(
        reason.isNotNull()
    )
    return rejected_df.select(
        "source",
        *_INGESTION_COLUMNS,
        *_RAW_COLUMNS,
        "reason",
        raw_text.alias("raw_text"),
    )


def _cleaned_key_columns() -> dict[str, Column]:
    return {
        "country": country_key(col("raw_country")),
        "year": parse_year(col("raw_year")),
        "indicator": strip(col("raw_indicator")),
    }
