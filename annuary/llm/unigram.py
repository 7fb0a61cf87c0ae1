"""A smoothed unigram language model, used as the baseline for context tree scores."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from annuary.llm.arrays import get_offsets, to_list_array, split_lowercase_words
from annuary.llm.terms import MAX_BROADCAST_TERMS, count_terms, sum_over_terms
from annuary.storage.scratch import materialize

_LONGEST_SPELLED_WORD = 64


def score_by_unigram_model(
    docs: DataFrame, train_filter: Column, max_broadcast: int = MAX_BROADCAST_TERMS
) -> DataFrame:
    """Score every document with a unigram model trained on the rows matching ``train_filter``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Given N
    training tokens and vocabulary size V, count c has probability (c + 0.5) / (N + 0.5 * (V + 1)).

    Returns ``doc_key``, ``n_tokens``, ``n_known`` (tokens with c > 0), ``train_tokens`` (N) and
    ``base_score``, the log10 probability. Every input row, including duplicates, is counted and
    produces one output row. A null text is treated as empty and has only the end token. With no
    training data, all scores are 0. Other columns are ignored.
    """
    counts_df = materialize(count_terms(docs, train_filter, _tokens, "string"))
    train_count = col("learned")
    total, vocab_size = counts_df.agg(
        coalesce(F.sum(train_count), lit(0)), count_if(train_count > 0)
    ).first()
    terms_df = counts_df.withColumns(
        {
            "known": (train_count > 0).cast("double"),
            "base_score": log10((train_count + 0.5) / (total + 0.5 * (vocab_size + 1))),
        }
    )
    return sum_over_terms(
        docs, _tokens, terms_df, ["known", "base_score"], max_broadcast
    ).select(
        "doc_key",
        col("n_terms").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(total).cast("long").alias("train_tokens"),
        "base_score",
    )


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Split texts into words, replacing long ones with a space plus SHA-256 to bound term size."""
    word_lists = split_lowercase_words(texts, with_end=True)
    words = word_lists.flatten()
    is_long = pc.greater(pc.binary_length(words), _LONGEST_SPELLED_WORD)
    if not is_long.true_count:
        return word_lists
    long_words = words.filter(is_long).to_pylist()
    digests = pa.array([f" {sha256(word.encode()).hexdigest()}" for word in long_words])
    return to_list_array(
        pc.replace_with_mask(words, is_long, digests), get_offsets(word_lists)
    )
