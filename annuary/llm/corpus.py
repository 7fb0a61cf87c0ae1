"""Shared helpers and conventions for operators on document tables."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

BatchFunction = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents`` or ``benchmark`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct("doc_id", xxhash64(sanitized_text()).alias("text_hash"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32; false for a null id."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "record")
    extended_df = df.select("*", struct_col.alias(temp_name))
    fields = extended_df.schema[temp_name].dataType.names
    return extended_df.drop(*fields).select("*", f"{temp_name}.*").drop(temp_name)


def apply_arrow_udf(func: BatchFunction, return_type: str, column: Column) -> Column:
    """Apply a function to the Arrow batches of a column. It must produce one result per row."""
    # Mark as nondeterministic so a filter on the result doesn't evaluate the UDF a second time.
    return arrow_udf(func, return_type).asNondeterministic()(column)
