"""Exact deduplication that avoids skew by excluding heavy hitters from the shuffle on digest.

A Misra-Gries summary identifies candidate heavy hitters. An exact count verifies them and selects
the canonical document for each. This small table is broadcast, so their duplicates are resolved
map-side. Only the remaining, infrequent digests are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    lit,
    lower,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    unhex,
    when,
    xxhash64,
)

from annuary.llm.corpus import unique_column_name, sanitized_text
from annuary.storage.scratch import ScratchSpace, materialize

COUNTERS = 512
_SLICES_PER_PARTITION = 8
_MERGE_GROUPS = 64

# Match every run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"


def find_exact_duplicates(docs: DataFrame, num_counters: int = COUNTERS) -> DataFrame:
    """Map each document to the smallest ``doc_id`` in its duplicate group.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space; null is treated as empty. At most ``num_counters`` digests are broadcast, and this limit
    does not affect the result.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input
    row. Identical rows all count toward ``group_size`` and get the same result. A null ``doc_id``
    sorts last. Other columns are ignored.
    """
    digests, row_count = ScratchSpace(docs.sparkSession).save_counted(
        _compute_digests(docs)
    )
    heavy_hitters = broadcast(_find_heavy_hitters(digests, row_count, num_counters))
    infrequent = digests.join(heavy_hitters, "digest", "left_anti")
    annotated = digests.join(heavy_hitters, "digest").unionByName(
        infrequent.join(_aggregate_duplicate_groups(infrequent), "digest")
    )
    return annotated.select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, num_counters: int = COUNTERS) -> DataFrame:
    """Keep exactly one row, with all columns, per group found by :func:`find_exact_duplicates`.

    If several rows share the group's smallest ``doc_id``, only one of them is kept.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        heavy_hitters = _find_heavy_hitters(
            *scratch.save_counted(_compute_digests(docs)), num_counters
        )
    digest_col, keep_id_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "keep_id", "place")
    )
    canonical_ids = broadcast(
        heavy_hitters.select("digest", "keep_id").toDF(digest_col, keep_id_col)
    )
    remaining = (
        docs.withColumn(digest_col, _text_digest())
        .join(canonical_ids, digest_col, "left")
        .filter(col(keep_id_col).isNull() | (col("doc_id") == col(keep_id_col)))
    )
    window = Window.partitionBy(digest_col).orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    )
    ranked = remaining.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) == 1).drop(digest_col, keep_id_col, rank_col)


def misra_gries(values: DataFrame, num_counters: int) -> DataFrame:
    """Summarize a single-column DataFrame in at most ``num_counters`` rows of ``value`` and ``count``.

    Counts are never overestimated, and are underestimated by at most rows / (num_counters + 1), so
    every value more frequent than that is included. Hash buckets of each partition are summarized
    independently and merged in two stages, which preserves the error bound (Agarwal et al.,
    "Mergeable Summaries", 2012).
    """
    summary = values.toDF("value").withColumn("count", lit(1))
    num_buckets = lit(_SLICES_PER_PARTITION)
    bucket_id = spark_partition_id() * num_buckets + pmod(
        xxhash64("value"), num_buckets
    )
    for group_key in (bucket_id, col("group") % _MERGE_GROUPS, col("group") * 0):
        summary = _merge_summaries(summary.withColumn("group", group_key), num_counters)
    return summary.select("value", "count")


def _merge_summaries(summaries: DataFrame, num_counters: int) -> DataFrame:
    """Sum each group's counts by value, subtract the (num_counters + 1)-th largest, and keep positives."""
    window = Window.partitionBy("group")
    counts = summaries.groupBy("group", "value").agg(F.sum("count").alias("count"))
    ranked = counts.withColumn(
        "place", row_number().over(window.orderBy(desc("count")))
    )
    decrement = F.max(
        when(col("place") > num_counters, col("count")).otherwise(0)
    ).over(window)
    top_counts = ranked.filter(col("place") <= num_counters + 1)
    return top_counts.withColumn("count", col("count") - decrement).filter(
        col("count") > 0
    )


def _find_heavy_hitters(
    digests: DataFrame, row_count: int, num_counters: int
) -> DataFrame:
    candidates = (
        misra_gries(digests.select("digest"), num_counters)
        .select("value")
        .toDF("digest")
    )
    exact_counts = _aggregate_duplicate_groups(
        digests.join(broadcast(candidates), "digest", "left_semi")
    )
    return materialize(
        exact_counts.filter(col("group_size") > row_count // (num_counters + 1))
    )


def _aggregate_duplicate_groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _text_digest().alias("digest"))


def _text_digest() -> Column:
    return unhex(
        sha2(regexp_replace(sanitized_text(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )
