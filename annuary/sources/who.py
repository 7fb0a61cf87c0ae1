"""Decode WHO Global Health Observatory responses: ``{"value": [record, ...]}``."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    forall,
    inline_outer,
    isnull,
    map_contains_key,
    struct,
    transform,
    when,
)

from annuary.functions.parsing import parse_number, parse_year
from annuary.operators.frames import with_columns_no_pushdown
from annuary.sources.areas import build_area_lookup
from annuary.sources.payloads import decode_latest_payloads, parse_bodies

# The provider's primary and fallback names for each observation field.
FIELD_ALIASES = {
    "area": ("SpatialDim", "SpatialDimKey"),
    "year": ("TimeDim", "TimeDimKey"),
    "value": ("NumericValue", "Value"),
}


def decode(payloads: DataFrame) -> DataFrame:
    """Decode each WHO payload into ``broken`` and ``records`` (area, year and value as strings).

    Field names are resolved once per payload: the primary is used if any record has it, even as
    null. A record with no numeric value therefore never falls back to its rounded display text.
    """
    # Records are read as maps because a struct cannot distinguish a missing field from a null one.
    schema = "struct<value: array<map<string, string>>>"
    records = col("content.value")

    def resolve_alias(primary: str, fallback: str) -> Column:
        has_primary = exists(records, lambda record: map_contains_key(record, primary))
        return when(has_primary, primary).otherwise(fallback)

    def extract_fields(record: Column) -> Column:
        return struct(*(record[col(field)].alias(field) for field in FIELD_ALIASES))

    parsed_df = parse_bodies(payloads.filter(col("feed") == "who"), schema)
    return (
        with_columns_no_pushdown(
            parsed_df,
            {field: resolve_alias(*names) for field, names in FIELD_ALIASES.items()},
        )
        .withColumn("records", transform(records, extract_fields))
        .drop("content", *FIELD_ALIASES)
    )


def responses(payloads: DataFrame) -> DataFrame:
    """Decode the latest response to each WHO request."""
    return decode_latest_payloads(payloads.filter(col("feed") == "who"), decode)


def is_missing_required_field() -> Column:
    """Return whether area, year or value is null in every record of a non-empty response."""
    all_null_checks = (forall(col("records")[field], isnull) for field in FIELD_ALIASES)
    return (array_size("records") > 0) & reduce(or_, all_null_checks)


def observations(decoded_df: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one row per record with a listed country, year and numeric value, keeping duplicates."""
    records_df = decoded_df.select("*", inline_outer("records")).drop("records")
    matched_df = records_df.join(build_area_lookup(countries), "area")
    parsed_columns = {
        "year": parse_year(col("year")),
        "value": parse_number(col("value")),
    }
    return with_columns_no_pushdown(matched_df, parsed_columns).dropna(
        subset=list(parsed_columns)
    )
