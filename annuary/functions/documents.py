"""Strict JSON parsing that never raises on malformed input.

Spark's parsers stop after the first value, so they accept ``{"a": 1} <html>``. Here each input
is parsed inside a wrapper with an end marker. The marker appears at the expected position only
if the input was exactly one JSON value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

_END_MARKER = "annuary_end_of_document"

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_document(text: Column) -> Column:
    """Parse JSON of any schema into a variant for :func:`is_valid` and :func:`extract_path`."""
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_MARKER}"]')))


def is_valid(document: Column) -> Column:
    """Return whether the entire parsed text was valid JSON."""
    return try_variant_get(document, "$[1]", "string").eqNullSafe(_END_MARKER)


def extract_path(document: Column, path: str, schema: str) -> Column:
    """Extract the value at a path such as ``.data[0]``, with nulls for schema mismatches."""
    return try_variant_get(document, f"$[0]{path}", schema)


def with_parsed_json(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Add ``is_json`` and ``content``, the text parsed as the DDL type ``schema``.

    A field that doesn't match the schema becomes null without affecting other fields. Documents
    that match fully are parsed by ``from_json``, which is about three times as fast as casting a
    variant; only the others are parsed a second time.
    """
    wrapped = concat(lit('{"texts":['), text, lit(f',null],"{_END_MARKER}":true}}'))
    wrapper_schema = f"texts array<{schema}>, {_END_MARKER} boolean, misfit string"
    typed, variant = col("_typed"), col("_loose")
    is_complete = typed[_END_MARKER] & (array_size(typed["texts"]) == 2)
    matches_schema = typed["misfit"].isNull() & is_complete.eqNullSafe(True)
    valid = is_valid(variant)
    content = when(matches_schema, typed["texts"][0]).when(
        valid, extract_path(variant, "", schema)
    )
    return (
        df.withColumn("_typed", from_json(wrapped, wrapper_schema, _STRICT_OPTIONS))
        .withColumn("_loose", when(~matches_schema, parse_document(text)))
        .withColumns({"is_json": matches_schema | valid, "content": content})
        .drop("_typed", "_loose")
    )
