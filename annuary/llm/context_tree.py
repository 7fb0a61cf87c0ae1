"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, each made at one of 255 ``node``s, encoded as
a leading 1 followed by the bit prefix. Every node has a tree over the preceding bytes, its
``context``. Each context holds a Krichevsky-Trofimov (KT) estimate of the next bit, and the tree
mixes the estimates of all depths, weighted by their likelihood on the training text.

The trees are stored as one table per depth. Weights are aggregated bottom-up and predictions are
joined top-down. A context has at most 256 children, so neither step has skewed keys.
"""

import math
from functools import partial, reduce
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    log2,
    map_from_entries,
    shiftright,
    struct,
    when,
)

from annuary.llm.arrays import (
    get_offsets,
    get_data_buffer,
    to_list_array,
    split_lowercase_words,
)
from annuary.llm.terms import MAX_BROADCAST_TERMS, count_terms, sum_over_terms
from annuary.storage.scratch import ScratchSpace, materialize

# UTF-8 never uses this byte. It marks the end of each text and left-pads the initial context.
BOUNDARY = 0xFF
MAX_DEPTH = 6


def score_by_context_tree(
    docs: DataFrame,
    train_filter: Column,
    depth: int = 4,
    *,
    as_words: bool = False,
    max_broadcast: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Score every document with a byte-level model trained on rows matching ``train_filter``.

    Contexts span up to ``depth`` bytes. ``as_words`` first lowercases A-Z and joins the words
    with single spaces. The model is not updated during scoring, so row order doesn't matter.

    Returns ``doc_id``, ``doc_key``, ``n_bytes`` (including the end marker), ``score`` (the log10
    probability) and ``bits_per_byte`` (the code length). Each input row, including duplicates, is
    counted separately and produces one output row. Null text is treated as empty and has only
    the end marker. Without training data, each byte costs eight bits. Other columns are ignored.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 1 and {MAX_DEPTH}")
    tokenize = partial(_pack_byte_contexts, depth=depth, as_words=as_words)
    with ScratchSpace(docs.sparkSession) as scratch:
        counts = scratch.save(count_terms(docs, train_filter, tokenize, "long"))
        mixtures = _mix_probabilities(_compute_context_weights(counts, depth, scratch))
        code_lengths = materialize(_code_lengths(counts, mixtures, depth))
    return sum_over_terms(docs, tokenize, code_lengths, ["bits"], max_broadcast).select(
        "doc_key.doc_id",
        "doc_key",
        col("n_terms").alias("n_bytes"),
        (-col("bits") * math.log10(2)).alias("score"),
        (col("bits") / col("n_terms")).alias("bits_per_byte"),
    )


def _pack_byte_contexts(texts: pa.Array, depth: int, as_words: bool) -> pa.ListArray:
    """Pack each byte and the ``depth`` bytes before it into one big-endian integer."""
    if as_words:
        texts = pc.binary_join(split_lowercase_words(texts), " ")
    text_offsets = get_offsets(texts)
    term_offsets = text_offsets + np.arange(len(text_offsets))
    padded = np.insert(
        get_data_buffer(texts), np.append(np.zeros(7, int), text_offsets[1:]), BOUNDARY
    )
    terms = np.ndarray(term_offsets[-1], ">i8", padded, strides=1).astype(np.int64)
    for position in range(depth):
        indices_to_pad = (term_offsets[:-1] + position)[
            np.diff(term_offsets) > position
        ]
        terms[indices_to_pad] |= -1 << 8 * (position + 1)
    terms &= 256 ** (depth + 1) - 1
    return to_list_array(terms, term_offsets)


def _compute_context_weights(
    counts: DataFrame, depth: int, scratch: ScratchSpace
) -> list[DataFrame]:
    """Return the internal levels, root first, with the ``weight`` of each context's KT estimate."""
    terms_df = counts.withColumn(
        "parent", _truncate_context(shiftright("term", 8), depth - 1)
    )
    leaves = (
        _explode_bits(terms_df.repartition("parent"))
        .groupBy("parent", "context", "node")
        .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
    )
    children = leaves.withColumn("weighted", _kt_log_likelihood())
    levels = []
    log_kt = col("own")
    log_children = col("deeper")
    log_mean = (
        greatest(log_kt, log_children)
        + log1p(exp(-F.abs(log_kt - log_children)))
        - math.log(2)
    )
    for length in reversed(range(depth)):
        aggregated_df = children.groupBy(col("parent").alias("context"), "node").agg(
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("weighted").alias("deeper"),
        )
        level = scratch.save(aggregated_df.withColumn("own", _kt_log_likelihood()))
        levels.insert(
            0, level.withColumn("weight", 1 / (1 + exp(log_children - log_kt)))
        )
        parent = _truncate_context(col("context"), max(length - 1, 0))
        children = level.withColumns({"weighted": log_mean, "parent": parent})
    return levels


def _mix_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute the internal levels' weighted P(1) (``mixed``) and the remaining weight (``rest``).

    The result has one row per node and ``parent``, a context of the deepest internal level.
    """
    parents = levels[0].withColumns({"mixed": lit(0.0), "rest": lit(1.0)})
    kt_prob = _kt_probability(col("zeros"), col("ones"))
    mixture_columns = [
        col("context").alias("parent"),
        "node",
        (col("mixed") + col("rest") * col("weight") * kt_prob).alias("mixed"),
        (col("rest") * (1 - col("weight"))).alias("rest"),
    ]
    for length, level in enumerate(levels[1:]):
        children = level.withColumn("parent", _truncate_context(col("context"), length))
        parents = children.join(parents.select(mixture_columns), ["parent", "node"])
    return parents.select(mixture_columns)


def _code_lengths(counts: DataFrame, mixtures: DataFrame, depth: int) -> DataFrame:
    """Compute each term's code length in ``bits``. Terms are shuffled once, before the explode."""
    by_node = map_from_entries(collect_list(struct("node", struct("mixed", "rest"))))
    parents = (
        mixtures.repartition("parent").groupBy("parent").agg(by_node.alias("above"))
    )
    terms_df = counts.withColumn(
        "parent", _truncate_context(shiftright("term", 8), depth - 1)
    )
    decisions = _explode_bits(terms_df.join(parents.hint("merge"), "parent"))
    leaf_window = Window.partitionBy("parent", "context", "node")
    kt_prob = _kt_probability(
        F.sum("zeros").over(leaf_window), F.sum("ones").over(leaf_window)
    )
    prob_one = col("above.mixed") + col("above.rest") * kt_prob
    return (
        decisions.withColumn("above", col("above")[col("node")])
        .withColumn("one", prob_one)
        .groupBy("parent", "term", "seen")
        .agg(F.sum(-log2(when(col("is_one"), col("one")).otherwise(1 - col("one")))))
        .toDF("parent", "term", "seen", "bits")
        .drop("parent")
    )


def _explode_bits(counts: DataFrame) -> DataFrame:
    """Explode each term into eight rows, with its training count in ``zeros`` or ``ones``."""
    prefixed_byte = col("term").bitwiseAND(255).cast("int") + 256
    paths = array(*(shiftright(prefixed_byte, shift) for shift in range(8)))
    bit = col("path").bitwiseAND(1)
    return counts.withColumn("path", explode(paths)).withColumns(
        {
            "context": shiftright("term", 8),
            "node": shiftright("path", 1),
            "is_one": bit == 1,
            "zeros": col("learned") * (1 - bit),
            "ones": col("learned") * bit,
        }
    )


def _truncate_context(context: Column, length: int) -> Column:
    return context.bitwiseAND(256**length - 1)


def _kt_probability(zeros: Column, ones: Column) -> Column:
    return (ones + 0.5) / (zeros + ones + 1.0)


def _kt_log_likelihood() -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of a context's bits."""
    zeros, ones = col("zeros"), col("ones")
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series at ``x + 8``, accurate to nine decimals."""
    z = x + 8.0
    correction = (1 / 12 - (1 / 360 - 1 / 1260 / (z * z)) / (z * z)) / z
    rising_factorial = reduce(mul, (x + float(i) for i in range(8)))
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + correction
        - log(rising_factorial)
    )
