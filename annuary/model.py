"""Keys, source names and table schemas shared by every job.

The data is a sparse annual panel with at most one value per country, year and indicator. It
grows with the number of indicators; country and year have low cardinality. In a table unique by
``KEY``, a series therefore has at most one row per year and an indicator one per country-year,
and jobs may rely on that. No such bound holds for payloads, flat rows or the run log.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = ["country", "year", "indicator"]
SERIES_KEY = ["country", "indicator"]
# Key column order for joins and writes. This sort order halves file size and lets a scan for one
# indicator skip most Parquet pages.
STORAGE_KEY = ["indicator", "country", "year"]
WIDE_KEY = ["iso3", "year"]
REQUEST_KEY = ["feed", "indicator", "request_no"]
# Columns that identify the response an observation was read from.
LINEAGE_COLUMNS = ["payload_id", "fetched_at"]

# Sources in refresh load order, and in priority order (most trusted first).
SOURCES = ("who", "worldbank", "sdmx")
SOURCE_PRIORITY = ("sdmx", "worldbank", "who")

# A feed is one response type. The three cube feeds together make up the sdmx source.
CUBE_FEEDS = ("expenditure", "body_weight", "tax_rate")
FEEDS = ("who", "worldbank", *CUBE_FEEDS)

# The stored tables that are unique by ``KEY``.
STAGING_TABLES = tuple(f"staging_{source}" for source in SOURCES)
FACT_TABLES = (*STAGING_TABLES, "mart_long")
# The long mart's table name in reports and databases.
LONG_MART_SQL_NAME = "country_year_indicators"

YEAR_FLOOR = 1990

# The indicators that become columns of the wide table, in column order.
HEADLINE_INDICATORS = (
    "population",
    "life_expectancy_total",
    "diabetes_prevalence_20_79",
    "gdp_per_capita_usd",
    "health_expenditure_pct_gdp",
    "health_expenditure_per_capita_usd",
    "pharma_expenditure_pct_total",
    "pharma_expenditure_per_capita_usd_ppp",
    "hospital_expenditure_pct_total",
    "prevention_expenditure_pct_total",
    "obesity_adults",
    "overweight_adults",
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the base fields followed by the named columns."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def wide_schema(columns: Iterable[str] = HEADLINE_INDICATORS) -> StructType:
    """Return the schema of a country-by-year table with the given value columns."""
    return build_schema(*DIMENSION_SCHEMA, year=INT, **dict.fromkeys(columns, DOUBLE))


def _flat_schema(*text_columns: str) -> StructType:
    source_columns = dict.fromkeys(text_columns, STRING)
    return build_schema(
        row_id=LONG, **source_columns, batch_ts=TIMESTAMP, received_at=TIMESTAMP
    )


OBSERVATIONS_SCHEMA = build_schema(
    country=STRING, year=INT, indicator=STRING, value=DOUBLE
)
STAGING_SCHEMA = build_schema(*OBSERVATIONS_SCHEMA, load_ts=TIMESTAMP)
LONG_MART_SCHEMA = build_schema(*OBSERVATIONS_SCHEMA, source=STRING, load_ts=TIMESTAMP)
DIMENSION_SCHEMA = build_schema(iso3=STRING, country_name=STRING)
COUNTRIES_SCHEMA = build_schema(*DIMENSION_SCHEMA, subregion=STRING)

CATALOG_SCHEMA = build_schema(
    indicator=STRING,
    feed=STRING,
    provider_code=STRING,
    units=ArrayType(STRING),
    categories=ArrayType(STRING),
)

PAYLOADS_SCHEMA = build_schema(
    payload_id=LONG,
    feed=STRING,
    indicator=STRING,
    request_no=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

WHO_ROWS_SCHEMA = _flat_schema(
    "spatial_dim",
    "time_dim",
    "indicator_code",
    "dim1",
    "dim2",
    "numeric_value",
    "value_text",
    "comments",
)
WORLDBANK_ROWS_SCHEMA = _flat_schema("country", "year", "indicator", "value")
SDMX_ROWS_SCHEMA = _flat_schema(
    "location_code", "time_period", "indicator", "obs_value", "obs_status"
)

RUN_LOG_SCHEMA = build_schema(
    id=LONG,
    schedule_id=LONG,
    step=STRING,
    start_ts=TIMESTAMP,
    end_ts=TIMESTAMP,
    status=STRING,
    rows_in=LONG,
    rows_out=LONG,
    error_msg=STRING,
)
