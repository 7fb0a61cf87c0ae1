"""Build the area lookup and country dimension rows from the country list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper


def build_area_lookup(countries: DataFrame) -> DataFrame:
    """Map ``area`` to ``country``. The ``area`` join key is case- and whitespace-sensitive."""
    return countries.select(
        col("iso3").alias("area"), col("country_name").alias("country")
    )


def build_country_dimension_rows(countries: DataFrame) -> DataFrame:
    """Return country dimension rows: ``iso3`` and the uppercased ``country_name``."""
    return countries.select("iso3", upper("country_name").alias("country_name"))
