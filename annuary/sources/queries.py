"""Predefined queries on the requests, responses and flat feeds in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from annuary.operators.normalize import RULES, normalize
from annuary.sources import cubes, extract, flat, payloads, requests, sdmx
from annuary.sources.inputs import InputReader
from annuary.storage.scratch import materialize


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogue's initial requests and URLs, with every fallback candidate in order."""
    inputs = InputReader(spark, data_dir)
    initial_requests = requests.build_initial_requests(
        inputs.table("indicator_catalog")
    )
    return requests.with_urls(
        initial_requests, inputs.table("countries"), requests.EXAMPLE_ENDPOINTS
    )


def fetch_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests that were never sent or whose latest response is broken."""
    inputs = InputReader(spark, data_dir)
    return requests.build_resume_plan(
        inputs.table("indicator_catalog"), inputs.table("payloads")
    )


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every payload as no response, HTTP error, malformed, empty or valid."""
    return payloads.validate_payloads(InputReader(spark, data_dir).table("payloads"))


def who_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listed countries' observations from the latest WHO responses."""
    return _extract(spark, data_dir, "who", feed="who")


def worldbank_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listed countries' observations from complete World Bank downloads."""
    return _extract(spark, data_dir, "worldbank", feed="worldbank")


def sdmx_expenditure_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each health-expenditure indicator from its first usable candidate cube."""
    return _extract(spark, data_dir, "sdmx", feed="expenditure")


def sdmx_body_weight_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract body-weight cubes, split into measured and self-reported indicators."""
    return _extract(spark, data_dir, "sdmx", feed="body_weight")


def sdmx_tax_rate_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract participation-tax-rate cubes, split into low-wage, total and other indicators."""
    return _extract(spark, data_dir, "sdmx", feed="tax_rate")


def all_sources_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the observations of all five feeds into one table, tagged by source."""
    inputs = InputReader(spark, data_dir)
    return extract.extract_all(inputs.table("payloads"), inputs.table("countries"))


def sdmx_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest cubes into observations, with dimension indexes resolved to codes."""
    return cubes.flatten(
        cubes.read_cubes(InputReader(spark, data_dir).table("payloads"))
    )


def sdmx_dimension_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each cube's area, time and label dimensions, to help detect schema drift."""
    return cubes.describe_layouts(
        cubes.read_cubes(InputReader(spark, data_dir).table("payloads"))
    )


def sdmx_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which candidate supplied each expenditure indicator, and why the others didn't."""
    inputs = InputReader(spark, data_dir)
    candidates = inputs.table("payloads").filter("feed = 'expenditure'")
    cells = materialize(sdmx.decode_cells(candidates, inputs.table("countries")))
    return sdmx.summarize_cube_outcomes(cells).drop("feed")


def extract_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the extraction outcome and row count of each requested indicator."""
    inputs = InputReader(spark, data_dir)
    return extract.summarize_outcomes(
        inputs.table("payloads"),
        inputs.table("countries"),
        inputs.table("indicator_catalog"),
    )


def extract_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests that caused extraction to discard a response, download or cube."""
    inputs = InputReader(spark, data_dir)
    return extract.find_failed_requests(
        inputs.table("payloads"), inputs.table("countries")
    )


def normalize_who(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize flat WHO rows to the long schema, average duplicates and breakdowns, and sort."""
    return _normalize(spark, data_dir, "who").orderBy("indicator", "country", "year")


def normalize_worldbank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize flat World Bank rows to the long schema, drop incomplete rows and average by key."""
    return _normalize(spark, data_dir, "worldbank")


def normalize_sdmx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize flat SDMX rows to the long schema; keys with no valid value get a null value."""
    return _normalize(spark, data_dir, "sdmx")


def _extract(spark: SparkSession, data_dir: str, source: str, feed: str) -> DataFrame:
    inputs = InputReader(spark, data_dir)
    responses = inputs.table("payloads").filter(col("feed") == feed)
    return extract.extract(source, responses, inputs.table("countries"))


def _normalize(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    raw_df = InputReader(spark, data_dir).table(f"{source}_rows")
    return normalize(flat.select_observation_columns(raw_df, source), RULES[source])
