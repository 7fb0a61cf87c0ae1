"""Join helpers for skewed keys.

The library uses no unconditional broadcast hints. Spark broadcasts a side when file statistics
or the measured shuffle size show it to be small, and falls back to a shuffle when it isn't.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

NUM_SALTS = 1024
CROWD_ROWS = 1000
BROADCAST_ROW_LIMIT = 500_000
BROADCAST_BYTE_LIMIT = 64 << 20


class SizeEstimate(NamedTuple):
    """A row count and the estimated in-memory size in bytes."""

    rows: int
    bytes: int

    @property
    def is_small(self) -> bool:
        return self.rows <= BROADCAST_ROW_LIMIT and self.bytes <= BROADCAST_BYTE_LIMIT

    @property
    def join_hint(self) -> str:
        return "broadcast" if self.is_small else "merge"


class SkewStats(NamedTuple):
    """Skewed bucket ids, and the estimated mean rows per subgroup in the remaining buckets."""

    buckets: list[int]
    repeats: float


def join_salted(
    rows: DataFrame,
    summary_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's summary, salting the join key to spread groups across tasks.

    Rows are salted by ``spread_by``, a column that varies within a group. The summary is replicated
    only for the salts that occur, so a small group needs at most one copy per row. ``how`` is
    ``inner`` or ``left``.
    """
    salted_df = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(NUM_SALTS)))
    salted_key = [*on, "_salt"]
    replicated_df = salted_df.select(salted_key).distinct().join(summary_df, list(on))
    return salted_df.join(replicated_df, salted_key, how).drop("_salt")


def join_broadcast_or_salted(
    rows: DataFrame,
    summary_df: DataFrame,
    size: SizeEstimate,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast a small summary to avoid a shuffle; otherwise fall back to :func:`join_salted`."""
    if size.is_small:
        return rows.join(broadcast(summary_df), list(on), how)
    return join_salted(rows, summary_df, on, spread_by, how)


def in_skewed_group(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return a predicate matching every group too large for one task, with few false positives."""
    return _hash_bucket(on).isin(measure_skew(rows, on).buckets)


def measure_skew(
    rows: DataFrame, on: Sequence[str], within: Sequence[str] = ()
) -> SkewStats:
    """Find skewed hash buckets and estimate the mean rows per ``within`` subgroup in the rest.

    Groups are hashed into ``NUM_SALTS`` buckets, which bounds the rows collected to the driver.
    A bucket is skewed if its row count exceeds both twice the mean and ``CROWD_ROWS``.
    """
    bucket_id = _hash_bucket(on).alias("id")
    row_count = count("*")
    subgroup_count = (
        approx_count_distinct(xxhash64(*on, *within), rsd=0.2) if within else row_count
    )
    buckets = (
        rows.groupBy(bucket_id)
        .agg(row_count.alias("size"), subgroup_count.alias("parts"))
        .collect()
    )
    threshold = max(2 * sum(bucket.size for bucket in buckets) / NUM_SALTS, CROWD_ROWS)
    unskewed = [bucket for bucket in buckets if bucket.size <= threshold]
    rows_per_subgroup = sum(bucket.size for bucket in unskewed) / max(
        sum(bucket.parts for bucket in unskewed), 1
    )
    return SkewStats(
        [bucket.id for bucket in buckets if bucket.size > threshold], rows_per_subgroup
    )


def broadcast_if_small(lookup_df: DataFrame, size: SizeEstimate) -> DataFrame:
    """Hint a broadcast join if the upper bound ``size`` is small, otherwise a sort-merge join.

    Use this for inputs whose size Spark cannot estimate: JDBC reports no statistics, and a Parquet
    file of keys compresses so well that millions of rows can fall below the broadcast threshold.
    """
    return lookup_df.hint(size.join_hint)


def size_aggregates(rows: DataFrame) -> list[Column]:
    """Return the aggregate expressions that compute the fields of a :class:`SizeEstimate`."""
    row_bytes = sum(
        _estimate_bytes(rows[index], field.dataType)
        for index, field in enumerate(rows.schema)
    )
    return [count("*").alias("rows"), coalesce(F.sum(row_bytes), lit(0)).alias("bytes")]


def build_range_filter(rows: DataFrame, column: str, n_ranges: int = 16) -> Column:
    """Build a predicate that covers the column's non-null values with a few tight ranges.

    Unlike a join, it is pushed down to the Parquet scan, enabling page skipping on a sorted table.
    """
    values_df = (
        rows.select(column).dropna().distinct().repartitionByRange(n_ranges, column)
    )
    by_partition = values_df.withColumn("_part", spark_partition_id()).groupBy("_part")
    bounds = by_partition.agg(F.min(column), F.max(column)).collect()
    return reduce(
        or_, (col(column).between(low, high) for _, low, high in bounds), lit(False)
    )


def _hash_bucket(on: Sequence[str]) -> Column:
    return pmod(xxhash64(*on), lit(NUM_SALTS))


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            lit(16),
        )
    if isinstance(kind, (StringType, BinaryType, ArrayType, MapType)):
        return coalesce(octet_length(value.cast("string")), lit(0)).cast("long") + 8
    return lit(8)
