"""Monitor provider schema drift, since a renamed field would silently produce an empty extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    explode_outer,
    isnull,
    when,
)

from annuary.functions.documents import is_valid, parse_document, extract_path
from annuary.functions.parsing import parse_number
from annuary.model import REQUEST_KEY
from annuary.sources.payloads import (
    successful_response_body,
    keep_latest_payloads,
    parse_bodies,
)

_RECORDS_SCHEMA = "array<map<string, string>>"


def profile_fields(payloads: DataFrame) -> DataFrame:
    """Count occurrences, nulls and numeric values per feed and top-level record field.

    Covers all records in the latest who and worldbank payloads, skipping malformed ones. Fields
    are aggregated per payload in the task that parses it, so only the counts are shuffled.
    """
    count_exprs = {
        "n_records": count("*"),
        "n_null": count_if(isnull("text")),
        "n_numeric": count(parse_number(col("text"))),
    }
    field_counts = (
        _explode_records(payloads)
        .select("payload_id", explode("record").alias("field_name", "text"))
        .groupBy("payload_id", "field_name")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    # Duplicate payloads inflate the counts, so divide by the number of copies.
    latest_payloads = keep_latest_payloads(
        payloads.groupBy(*REQUEST_KEY, "payload_id", "fetched_at").agg(
            count("*").alias("copies")
        )
    )
    return (
        field_counts.join(latest_payloads, "payload_id")
        .groupBy("feed", "field_name")
        .agg(
            count("*").alias("n_payloads"),
            *(F.expr(f"sum({name} DIV copies)").alias(name) for name in count_exprs),
        )
    )


def _explode_records(payloads: DataFrame) -> DataFrame:
    who_payloads = parse_bodies(
        payloads.filter("feed = 'who'"), f"struct<value: {_RECORDS_SCHEMA}>"
    )
    document = col("document")
    worldbank_payloads = (
        payloads.filter("feed = 'worldbank'")
        .withColumn("document", parse_document(successful_response_body()))
        .withColumn(
            "records",
            when(is_valid(document), extract_path(document, "[1]", _RECORDS_SCHEMA)),
        )
    )
    return who_payloads.select(
        "payload_id", explode_outer("content.value").alias("record")
    ).union(worldbank_payloads.select("payload_id", explode_outer("records")))
