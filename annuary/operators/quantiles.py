"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, shiftright, when


def exact_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_bits: int = 20,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the integer column ``value_col`` per group.

    ``percentiles`` maps each output column to a percentage from 1 to 100. Each result is the
    smallest value with at least that percentage of values at or below it. Nulls are ignored.

    A histogram with buckets of ``2 ** bucket_bits`` consecutive integers locates each percentile,
    and only the distinct values in its bucket are then sorted. Both windows are bounded by the
    range of the values, regardless of the group's row count.
    """
    value_counts = (
        df.dropna(subset=[value_col])
        .groupBy(group_col, value_col)
        .agg(count("*").alias("n"))
        .withColumn("band", shiftright(value_col, bucket_bits))
    )
    running_window = Window.partitionBy(group_col).orderBy("band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_below = col("below")
    n = col("n")
    threshold = col("percent") * col("total")
    target_buckets = (
        value_counts.groupBy(group_col, "band")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "below": F.sum("n").over(running_window) - n,
                "total": F.sum("n").over(group_window),
            }
        )
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .filter((n_below * 100 < threshold) & ((n_below + n) * 100 >= threshold))
        .drop("n")
    )
    bucket_window = Window.partitionBy(group_col, "band", "percent").orderBy(value_col)
    candidates = (
        value_counts.join(target_buckets, [group_col, "band"])
        .withColumn("at_or_below", n_below + F.sum("n").over(bucket_window))
        .filter(col("at_or_below") * 100 >= threshold)
    )
    return candidates.groupBy(group_col).agg(
        *(
            F.min(when(col("percent") == percent, col(value_col))).alias(name)
            for name, percent in percentiles.items()
        )
    )
