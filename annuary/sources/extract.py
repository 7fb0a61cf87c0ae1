"""Common entry point for all provider decoders, with reports on extraction results and failures."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from annuary.model import (
    FEEDS,
    OBSERVATIONS_SCHEMA,
    LINEAGE_COLUMNS,
    REQUEST_KEY,
    SOURCES,
)
from annuary.operators.frames import union_all, union_tagged
from annuary.session import run_concurrently
from annuary.sources import sdmx, who, worldbank
from annuary.sources.payloads import get_latest_envelopes
from annuary.storage.scratch import ScratchSpace, materialize

_CATALOG_KEY = ["feed", "indicator"]


class _DecodedSource(NamedTuple):
    """A source's latest responses, each appearing at least once, and the rows decoded from them.

    ``n_rows`` is the decoded row count, if it was computed during response validation.
    """

    responses: DataFrame
    rows: DataFrame
    n_rows: int | None = None


def extract(
    source: str,
    payloads: DataFrame,
    countries: DataFrame,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Extract a source's observations for the given countries, with no averaging or year filter.

    An invalid response affects only its own indicator or cube and never fails the job. Pages and
    cubes are validated before use, so they are parsed once, eagerly, into scratch space. Pass
    ``scratch`` to control when that space is released.
    """
    observations_df = _extract_source_with_lineage(
        source, payloads, countries, scratch or ScratchSpace(payloads.sparkSession)
    )
    return observations_df.drop(*LINEAGE_COLUMNS)


def extract_with_count(
    source: str, payloads: DataFrame, countries: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return a source's observations and row count. Later actions do not reparse the responses."""
    if source == "sdmx":
        decoded = _decode(source, payloads, countries, scratch)
        return (
            _resolve_indicator_names(decoded.rows).drop(*LINEAGE_COLUMNS),
            decoded.n_rows,
        )
    observations_df = extract(source, payloads, countries, scratch)
    return (
        scratch.save_counted(observations_df)
        if source == "who"
        else (observations_df, observations_df.count())
    )


def extract_all(payloads: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the union of all sources' observations, tagged with a ``source`` column."""
    return extract_with_lineage(payloads, countries).drop(*LINEAGE_COLUMNS)


def extract_with_lineage(payloads: DataFrame, countries: DataFrame) -> DataFrame:
    """Like :func:`extract_all`, with the ``payload_id`` and ``fetched_at`` of each response."""
    spark = payloads.sparkSession
    extract_source = partial(
        _extract_source_with_lineage,
        payloads=payloads,
        countries=countries,
        scratch=ScratchSpace(spark),
    )
    return union_tagged(run_concurrently(spark, extract_source, SOURCES), "source")


def summarize_outcomes(
    payloads: DataFrame, countries: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Summarize response counts and extraction results per feed and requested indicator."""
    spark = payloads.sparkSession
    decode = partial(
        _decode, payloads=payloads, countries=countries, scratch=ScratchSpace(spark)
    )
    decoded = run_concurrently(spark, decode, SOURCES).values()
    unknown_feeds_df = get_latest_envelopes(payloads.filter(~col("feed").isin(*FEEDS)))
    response_dfs = [unknown_feeds_df, *(source.responses for source in decoded)]
    response_counts_df = (
        union_all(df.select(*REQUEST_KEY, "broken") for df in response_dfs)
        .distinct()
        .groupBy(_CATALOG_KEY)
        .agg(count("*").alias("n_requests"), count_if("broken").alias("n_broken"))
    )
    row_stats_df = (
        union_all(
            source.rows.select(*_CATALOG_KEY, "country", "year") for source in decoded
        )
        .groupBy(_CATALOG_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("country").alias("n_countries"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    count_columns = ("n_requests", "n_broken", "n_rows", "n_countries")
    outcome = (
        when(col("n_requests") == 0, "not_fetched")
        .when(col("n_rows") == 0, "no_rows")
        .otherwise("extracted")
    )
    return (
        catalog.select(*_CATALOG_KEY, lit(True).alias("in_catalog"))
        .join(
            response_counts_df.join(row_stats_df, _CATALOG_KEY, "left"),
            _CATALOG_KEY,
            "full",
        )
        .fillna({"in_catalog": False, **dict.fromkeys(count_columns, 0)})
        .withColumn("outcome", outcome)
    )


def find_failed_requests(payloads: DataFrame, countries: DataFrame) -> DataFrame:
    """Find requests that caused a decoder to discard a response, an indicator or a cube.

    ``cause`` is one of:

    - ``broken_response``: no response, an HTTP error or invalid JSON.
    - ``missing_field``: a WHO response where area, year or value is missing from every record.
    - ``missing_page``: an expected page that was never received.
    - ``missing_page_count``: a page with records but no total page count.
    - ``missing_dimension``: a cube with observations but no area or time dimension.
    - ``faulty_cube``: a cube with an invalid period, value or index.
    """
    broken_cause = when(col("broken"), "broken_response")
    pages_df = materialize(get_latest_envelopes(payloads.filter("feed = 'worldbank'")))
    stop_pages_df = (
        worldbank.find_stop_pages(pages_df)
        .withColumns({"feed": lit("worldbank"), "request_no": col("stop_page")})
        .join(pages_df, REQUEST_KEY, "left")
    )
    state = col("state")
    checks = (
        (
            who.responses(payloads),
            broken_cause.when(who.is_missing_required_field(), "missing_field"),
        ),
        (
            stop_pages_df,
            broken_cause.when(state == "waiting", "missing_page").when(
                state == "failed", "missing_page_count"
            ),
        ),
        (
            sdmx.classify_cubes(sdmx.decode_cells(payloads, countries)),
            broken_cause.when(col("unplaceable"), "missing_dimension").when(
                col("verdict") == "failed", "faulty_cube"
            ),
        ),
    )
    causes_df = union_all(
        df.select(*REQUEST_KEY, cause.alias("cause")) for df, cause in checks
    )
    return causes_df.dropna(subset=["cause"])


def _extract_source_with_lineage(
    source: str, payloads: DataFrame, countries: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    return _resolve_indicator_names(_decode(source, payloads, countries, scratch).rows)


def _resolve_indicator_names(df: DataFrame) -> DataFrame:
    resolved_df = df.withColumn("indicator", concat("indicator", "suffix"))
    return resolved_df.select(*OBSERVATIONS_SCHEMA.names, *LINEAGE_COLUMNS)


def _decode(
    source: str, payloads: DataFrame, countries: DataFrame, scratch: ScratchSpace
) -> _DecodedSource:
    if source == "sdmx":
        cells_df = scratch.save(sdmx.decode_cells(payloads, countries))
        return _DecodedSource(cells_df, *sdmx.extract_observations(cells_df, scratch))
    if source == "worldbank":
        responses_df = scratch.save(worldbank.decode_latest_pages(payloads))
        observations_df = worldbank.observations(responses_df, countries, scratch)
    elif source == "who":
        responses_df = who.responses(payloads)
        observations_df = who.observations(responses_df, countries)
    else:
        raise ValueError(f"unknown source {source!r}: expected one of {list(SOURCES)}")
    return _DecodedSource(responses_df, observations_df.withColumn("suffix", lit("")))
