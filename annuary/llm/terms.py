"""Compute corpus term frequencies and sum per-term values for each document.

A term is any unit that a splitter extracts from a text, such as a word or a byte with its
context. Term tables grow with the corpus and therefore stay distributed.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from annuary.llm.arrays import get_offsets, to_list_array, slice_batches, segment_sums
from annuary.llm.corpus import apply_arrow_udf, document_key, sanitized_text
from annuary.storage.scratch import materialize

Splitter = Callable[[pa.Array], pa.ListArray]

MAX_BROADCAST_TERMS = 500_000
_SLICE_BYTES = 2 << 20


def count_terms(
    docs: DataFrame, train_filter: Column, splitter: Splitter, term_type: str
) -> DataFrame:
    """Count each ``term`` in the training documents (``learned``) and in all documents (``seen``).

    Arrow batches are pre-aggregated map-side, so each term is shuffled at most once per task.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            slice_counts = []
            for is_train in (False, True):
                selected_texts = batch["text"].filter(
                    pc.equal(batch["learns"], is_train)
                )
                for texts in slice_batches([selected_texts], _SLICE_BYTES):
                    terms, counts = pc.value_counts(splitter(texts).flatten()).flatten()
                    train_counts = pc.multiply(counts, int(is_train))
                    slice_counts.append(
                        pa.table(
                            {"term": terms, "learned": train_counts, "seen": counts}
                        )
                    )
            by_term = pa.concat_tables(slice_counts).group_by("term", use_threads=False)
            totals = by_term.aggregate([("learned", "sum"), ("seen", "sum")])
            yield from totals.select(["term", "learned_sum", "seen_sum"]).to_batches(
                65_536
            )

    flagged_df = docs.select(
        sanitized_text().alias("text"), train_filter.eqNullSafe(True).alias("learns")
    )
    counts_df = flagged_df.mapInArrow(
        count_batches, f"term {term_type}, learned_sum long, seen_sum long"
    )
    return counts_df.groupBy("term").agg(
        F.sum("learned_sum").alias("learned"), F.sum("seen_sum").alias("seen")
    )


def sum_over_terms(
    docs: DataFrame,
    splitter: Splitter,
    terms_df: DataFrame,
    value_cols: Sequence[str],
    max_broadcast: int,
) -> DataFrame:
    """Return ``doc_key``, ``n_terms`` and the sum of each term value for every row of ``docs``.

    ``terms_df`` must have a row for every term in the documents, with ``seen`` and the double
    columns in ``value_cols``. Up to ``max_broadcast`` of the most frequent terms are broadcast
    and looked up map-side. The rest are joined, and are too rare to skew that join.
    Texts are never shuffled, and the result doesn't depend on ``max_broadcast``.
    """
    frequent_terms = (
        _most_frequent_terms(terms_df, max_broadcast)
        .select("term", *value_cols)
        .toArrow()
    )
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(
        frequent_terms.combine_chunks()
    )

    def look_up_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = broadcast_terms.value
        padded_values = [np.append(lookup[name].to_numpy(), 0.0) for name in value_cols]
        for texts in slice_batches(batches, _SLICE_BYTES):
            term_lists = splitter(texts)
            terms, offsets = term_lists.flatten(), get_offsets(term_lists)
            indices = (
                pc.index_in(terms, value_set=lookup["term"])
                .fill_null(len(lookup))
                .to_numpy()
            )
            unmatched = np.flatnonzero(indices == len(lookup))
            rare_terms = to_list_array(
                terms.take(unmatched), np.searchsorted(unmatched, offsets)
            )
            sums = [
                segment_sums(column.take(indices), offsets) for column in padded_values
            ]
            yield pa.StructArray.from_arrays(
                [np.diff(offsets), rare_terms, *sums], ["n_terms", "rare", *value_cols]
            )

    term_type = terms_df.schema["term"].dataType.simpleString()
    fields = [
        "n_terms long",
        f"rare array<{term_type}>",
        *(f"{name} double" for name in value_cols),
    ]
    looked_up_df = docs.select(
        document_key().alias("doc_key"),
        apply_arrow_udf(look_up_terms, ", ".join(fields), sanitized_text()).alias(
            "found"
        ),
    )
    partial_sums_df = materialize(
        looked_up_df.select(
            monotonically_increasing_id().alias("row"), "doc_key", "found.*"
        )
    )
    rare_sums_df = (
        partial_sums_df.select("row", explode("rare").alias("term"))
        .join(terms_df, "term")
        .groupBy("row")
        .agg(struct(*(F.sum(name).alias(name) for name in value_cols)).alias("rest"))
    )
    totals = [
        (col(name) + coalesce(f"rest.{name}", lit(0.0))).alias(name)
        for name in value_cols
    ]
    return partial_sums_df.join(rare_sums_df, "row", "left").select(
        "doc_key", "n_terms", *totals
    )


def _most_frequent_terms(terms_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` top terms, using a histogram of at most 64 buckets to avoid a sort."""
    frequency_bucket = floor(log2("seen"))
    histogram = sorted(
        terms_df.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    cumulative_counts = np.cumsum([count for _, count in histogram])
    top_buckets = [
        bucket
        for (bucket, _), total in zip(histogram, cumulative_counts)
        if total <= limit
    ]
    return terms_df.filter(frequency_bucket.isin(top_buckets))
