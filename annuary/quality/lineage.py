"""Trace the lineage of loaded values back to provider responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, try_divide, when

from annuary.model import KEY, STORAGE_KEY, YEAR_FLOOR
from annuary.operators.frames import with_columns_no_pushdown
from annuary.operators.joins import in_skewed_group, join_salted
from annuary.operators.normalize import typed_columns
from annuary.operators.priority import source_to_rank
from annuary.storage.scratch import materialize


def build_lineage(observations: DataFrame, year_floor: int = YEAR_FLOOR) -> DataFrame:
    """Return one row per key and payload from the output of ``extract_with_lineage``.

    ``n_records`` and ``payload_value`` are the payload's record count and mean value for the key.
    ``used`` flags payloads from the key's highest-priority source, and ``mart_value`` is the mean
    over all their records, which is the value that a load stores.

    A window processes all of a key's payloads in one task. Since a key may appear on any number
    of pages, skewed keys use a salted join instead.
    """
    typed = with_columns_no_pushdown(observations, typed_columns(observations))
    payload_stats = materialize(
        typed.filter(col("year") >= year_floor)
        .dropna(subset=KEY)
        .groupBy(*KEY, "payload_id", "source", "fetched_at")
        .agg(
            count("*").alias("n_records"),
            count("value").alias("n_values"),
            F.sum("value").alias("total"),
        )
    )
    is_skewed = in_skewed_group(payload_stats, KEY)
    non_skewed = _resolve_mart_values_unsalted(payload_stats.filter(~is_skewed))
    return non_skewed.unionByName(
        _resolve_mart_values_salted(payload_stats.filter(is_skewed))
    ).select(
        *KEY,
        "payload_id",
        "source",
        "fetched_at",
        "n_records",
        try_divide("total", "n_values").alias("payload_value"),
        (source_to_rank(col("source")) == col("best_rank")).alias("used"),
        "mart_value",
    )


def _resolve_mart_values_unsalted(payload_stats: DataFrame) -> DataFrame:
    """Add each key's ``best_rank`` and ``mart_value`` using a window, in a single shuffle."""
    rank = source_to_rank(col("source"))
    key_window = Window.partitionBy(STORAGE_KEY)
    total, n_values = (
        F.sum(when(rank == col("best_rank"), col(name))).over(key_window)
        for name in ("total", "n_values")
    )
    ranked = payload_stats.withColumn("best_rank", F.min(rank).over(key_window))
    return ranked.withColumn("mart_value", try_divide(total, n_values))


def _resolve_mart_values_salted(payload_stats: DataFrame) -> DataFrame:
    """Add each key's ``best_rank`` and ``mart_value`` using a salted join.

    Takes several shuffles, but none of them sends all of a key's rows to one task.
    """
    mart_values = (
        payload_stats.groupBy(*KEY, source_to_rank(col("source")).alias("rank"))
        .agg(try_divide(F.sum("total"), F.sum("n_values")).alias("mean"))
        .groupBy(KEY)
        .agg(
            F.min("rank").alias("best_rank"), min_by("mean", "rank").alias("mart_value")
        )
    )
    return join_salted(payload_stats, mart_values, KEY, spread_by="payload_id")
