"""Small helpers for assembling DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

_RANGE_BLOCK_SIZE = 65_536


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns become null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def union_tagged(
    dfs: Mapping[str, DataFrame], tag_col: str, fill_missing: bool = False
) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column with the name of each row's input."""
    tagged_dfs = (df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items())
    return union_all(tagged_dfs, fill_missing)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown so later filters reuse the results.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    parses the same text once per reference. It cannot push such a filter through a generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Repeat each row for every integer in ``[first, last]``. Requires ``first <= last``.

    The range is split into blocks that are repartitioned before being exploded, so even a huge
    range never ends up in a single array or task.
    """
    block_start = col("_block")
    block_starts = sequence(
        first.cast("long"), last.cast("long"), lit(_RANGE_BLOCK_SIZE)
    )
    values = sequence(
        block_start.cast("int"),
        least(block_start + (_RANGE_BLOCK_SIZE - 1), last).cast("int"),
    )
    # Set the partition count explicitly, as AQE would see only a few small rows and coalesce them.
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    blocks_df = df.withColumn("_block", explode(block_starts)).repartition(n_partitions)
    return blocks_df.withColumn(output_col, explode(values)).drop("_block")
