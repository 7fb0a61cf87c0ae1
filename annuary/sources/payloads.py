"""Deduplicate, parse and validate landed provider responses.

Decoders parse a body in the task that scans it, so bodies are never shuffled.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    desc,
    map_values,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from annuary.functions.documents import (
    is_valid,
    parse_document,
    extract_path,
    with_parsed_json,
)
from annuary.functions.parsing import parse_number
from annuary.model import CUBE_FEEDS, REQUEST_KEY
from annuary.operators.frames import with_columns_no_pushdown
from annuary.operators.joins import join_salted
from annuary.storage.scratch import ScratchSpace


def transport_failed() -> Column:
    """Return whether the request got no response or an HTTP error."""
    status = col("http_status")
    return status.isNull() | (status >= 400)


def successful_response_body() -> Column:
    """Return the body, or null if the transport failed, so that error pages are never parsed."""
    return when(~transport_failed(), col("body"))


def keep_latest_payloads(payloads: DataFrame) -> DataFrame:
    """Keep the latest payload per request by ``fetched_at``, then by highest ``payload_id``.

    There is no fallback to an older response if the latest is broken. Spark also applies the limit
    before the shuffle, so a request with many retries or duplicates shuffles one row per task.
    """
    latest_first = Window.partitionBy(REQUEST_KEY).orderBy(
        desc("fetched_at"), desc("payload_id")
    )
    ranked_df = payloads.withColumn("_age", row_number().over(latest_first))
    return ranked_df.filter("_age = 1").drop("_age")


def decode_latest_payloads(
    payloads: DataFrame, decode: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a row-level ``decode`` and deduplicate as :func:`keep_latest_payloads` does.

    Requests with multiple rows are found by scanning only the id columns. If they are few enough
    to broadcast, their superseded rows are dropped before parsing and no decoded data is shuffled.
    """
    if (row_position := _file_row_position(payloads)) is not None:
        request_key = struct(REQUEST_KEY)
        sort_key = struct("fetched_at", "payload_id", row_position)
        attempt_stats = payloads.groupBy(request_key.alias("_request")).agg(
            count("*").alias("_rows"), F.max(sort_key).alias("_newest")
        )
        duplicate_keys, size = ScratchSpace(payloads.sparkSession).save_sized(
            attempt_stats.filter("_rows > 1")
        )
        if size.is_small:
            is_superseded = (request_key == col("_request")) & (
                sort_key < col("_newest")
            )
            decoded_df = decode(
                payloads.join(broadcast(duplicate_keys), is_superseded, "left_anti")
            )
            added_columns = [
                name for name in decoded_df.columns if name not in payloads.columns
            ]
            return with_columns_no_pushdown(
                decoded_df, {name: col(name) for name in added_columns}
            )
    return keep_latest_payloads(decode(payloads))


def parse_bodies(payloads: DataFrame, schema: str) -> DataFrame:
    """Replace ``body`` with ``broken`` and ``content`` (DDL type ``schema``, null if broken).

    A payload is broken if its transport failed or its body isn't valid JSON.
    """
    parsed_df = with_parsed_json(payloads, successful_response_body(), schema)
    return parsed_df.withColumn("broken", ~col("is_json")).drop("body", "is_json")


def parse_envelopes(payloads: DataFrame) -> DataFrame:
    """Replace ``body`` with ``broken``, ``n_records`` and ``pages`` without decoding any record.

    ``n_records`` is null for a broken payload, and 0 if the body has no records at the feed's
    expected JSON path. ``pages`` is the page count reported by a paginated response.
    """
    document, feed = col("_document"), col("feed")
    # Only counts are needed, so elements are read as the cheapest type regardless of content.
    observations = extract_path(
        document, ".data.dataSets[0].observations", "map<string, boolean>"
    )
    records = (
        when(feed == "who", extract_path(document, ".value", "array<boolean>"))
        .when(feed == "worldbank", extract_path(document, "[1]", "array<boolean>"))
        .when(feed.isin(*CUBE_FEEDS), map_values(observations))
    )
    is_valid_json = is_valid(document)
    envelope_columns = {
        "broken": ~is_valid_json,
        "n_records": when(is_valid_json, zeroifnull(array_size(records)).cast("long")),
        "pages": when(
            is_valid_json, parse_number(extract_path(document, "[0].pages", "string"))
        ),
    }
    parsed_df = payloads.withColumn(
        "_document", parse_document(successful_response_body())
    )
    return with_columns_no_pushdown(parsed_df, envelope_columns).drop(
        "body", "_document"
    )


def get_latest_envelopes(payloads: DataFrame) -> DataFrame:
    """Return the latest envelope per request. Request key filters are pushed down to the scan."""
    return keep_latest_payloads(parse_envelopes(payloads))


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Validate every distinct payload, including superseded ones.

    ``verdict`` is ``no_answer``, ``http_error``, ``malformed``, ``empty`` or ``ok``.
    """
    verdict = (
        when(col("http_status").isNull(), "no_answer")
        .when(transport_failed(), "http_error")
        .when(col("broken"), "malformed")
        .when(col("n_records") == 0, "empty")
        .otherwise("ok")
    )
    validated_df = parse_envelopes(payloads).select(
        "payload_id", verdict.alias("verdict"), "n_records"
    )
    attempts = payloads.select("payload_id", *REQUEST_KEY, "fetched_at").distinct()
    latest_ids = keep_latest_payloads(attempts).select(
        *REQUEST_KEY, col("payload_id").alias("current_id")
    )
    return (
        join_salted(attempts, latest_ids, REQUEST_KEY, spread_by="payload_id")
        .withColumn("is_current", col("payload_id") == col("current_id"))
        .select("payload_id", "feed", "is_current")
        .join(validated_df.distinct(), "payload_id")
    )


def _file_row_position(df: DataFrame) -> Column | None:
    """Return a (file hash, row index) tiebreaker, or None unless read directly from Parquet."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    if "row_index" not in df.select(metadata).schema[0].dataType.names:
        return None
    return struct(
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row"),
    )
