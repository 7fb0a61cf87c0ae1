"""Assemble paginated World Bank responses: ``[{"pages": n, ...}, [record, ...]]``.

Loading an indicator is all-or-nothing, since a partial download would look like a complete one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    when,
    zeroifnull,
)

from annuary.functions.documents import is_valid, parse_document, extract_path
from annuary.functions.parsing import parse_number, parse_year
from annuary.model import LINEAGE_COLUMNS, REQUEST_KEY
from annuary.operators.frames import with_columns_no_pushdown
from annuary.operators.joins import join_broadcast_or_salted, join_salted
from annuary.sources.areas import build_area_lookup
from annuary.sources.payloads import successful_response_body, decode_latest_payloads
from annuary.storage.scratch import ScratchSpace

_RECORDS_SCHEMA = "array<struct<countryiso3code: string, date: string, value: string>>"


def decode_latest_pages(payloads: DataFrame) -> DataFrame:
    """Decode each request's latest page into ``broken``, ``pages``, ``n_records``, ``records``."""
    decoded_df = decode_latest_payloads(
        payloads.filter(col("feed") == "worldbank"), _decode
    )
    return decoded_df.withColumn("n_records", zeroifnull(array_size("records")))


def find_stop_pages(latest_pages: DataFrame) -> DataFrame:
    """Find each indicator's ``stop_page``, where pagination from page 1 ends, and its ``state``.

    ``state`` is ``waiting`` if that page is missing; ``failed`` if it is broken or has records
    but no page count; and ``complete`` if it is empty or reaches its reported page count.

    To avoid iterating over an indicator's pages in one task, each page emits its own state plus
    placeholders for the next page and page 1. The lowest page with a terminal state is returned.
    """
    page = col("request_no").cast("long")
    state = (
        when(col("broken"), "failed")
        .when(col("n_records") == 0, "complete")
        .when(col("pages").isNull(), "failed")
        .when(page >= col("pages"), "complete")
        .otherwise("continues")
    )
    unknown_state = lit(None)
    page_states = arrays_zip(
        array(page, page + 1, lit(1)).alias("page"),
        array(state, unknown_state, unknown_state).alias("state"),
    )
    return (
        latest_pages.select("indicator", inline(page_states))
        .groupBy("indicator", "page")
        .agg(coalesce(F.max("state"), lit("waiting")).alias("state"))
        .filter("page >= 1 AND state != 'continues'")
        .groupBy("indicator")
        .agg(
            min_by("state", "page").alias("state"),
            F.min("page").cast("int").alias("stop_page"),
        )
    )


def compute_download_states(latest_pages: DataFrame) -> DataFrame:
    """Return each indicator's state, stop page and number of records read up to that point."""
    last_read_page = col("stop_page") - (col("state") != "complete").cast("int")
    records_read = when(
        col("request_no").between(1, last_read_page), col("n_records")
    ).otherwise(0)
    return (
        join_salted(
            latest_pages, find_stop_pages(latest_pages), ["indicator"], "request_no"
        )
        .groupBy("indicator", "state", "stop_page")
        .agg(F.sum(records_read).alias("n_records"))
    )


def observations(
    latest_pages: DataFrame, countries: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per record with a listed country and numeric value, from complete downloads.

    A date that isn't a year gives a null ``year``; normalization drops those rows later. The pages
    are read twice, to check completeness and to explode the records, so materialize them first.
    """
    complete_downloads = scratch.save_sized(
        find_stop_pages(latest_pages).filter("state = 'complete'")
    )
    matched_df = (
        join_broadcast_or_salted(
            latest_pages, *complete_downloads, ["indicator"], spread_by="request_no"
        )
        .filter(col("request_no").between(1, col("stop_page")))
        .select(
            *REQUEST_KEY,
            *LINEAGE_COLUMNS,
            inline("records").alias("area", "year", "value")
        )
        .join(build_area_lookup(countries), "area")
    )
    parsed_columns = {
        "year": parse_year(col("year")),
        "value": parse_number(col("value")),
    }
    return with_columns_no_pushdown(matched_df, parsed_columns).dropna(subset=["value"])


def _decode(payloads: DataFrame) -> DataFrame:
    document = col("document")
    is_valid_json = is_valid(document)
    return (
        payloads.withColumn("document", parse_document(successful_response_body()))
        .withColumns(
            {
                "broken": ~is_valid_json,
                "pages": parse_number(extract_path(document, "[0].pages", "string")),
                "records": when(
                    is_valid_json, extract_path(document, "[1]", _RECORDS_SCHEMA)
                ),
            }
        )
        .drop("body", "document")
    )
