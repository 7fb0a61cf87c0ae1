"""Tests for context-tree and unigram scores against reference implementations."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from annuary.llm.context_tree import score_by_context_tree
from annuary.llm.unigram import score_by_unigram_model
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_text(n, 30)) for n in range(10, 20)),
    (21, "X" * 300),
    (22, "x" * 300),
]


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 2 == 0


def split_words(text):
    return re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())


class ReferenceContextTree:
    """Reference implementation of context-tree weighting (CTW).

    A bit's probability is the ratio of the root's weighted probabilities with and without it.
    """

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = Counter()
        self.children = defaultdict(set)
        for ngram, count in Counter(
            ngram for text in texts for ngram in self.grams(text)
        ).items():
            for node, bit in self.decisions(ngram[-1]):
                for start in range(depth + 1):
                    self.counts[node, ngram[start:-1], bit] += count
                for start in range(depth):
                    self.children[node, ngram[start + 1 : -1]].add(ngram[start:-1])
        self.weighted = cache(self._weighted)

    def grams(self, text):
        padded = b"\xff" * self.depth + text + b"\xff"
        return [
            padded[start : start + self.depth + 1] for start in range(len(text) + 1)
        ]

    def decisions(self, byte):
        bits = f"{byte:08b}"
        return [(bits[:index], bits[index]) for index in range(8)]

    def _weighted(self, node, context, history=None, bit=None):
        """Return the weighted log probability of the bits observed in ``context``.

        ``bit`` counts as an extra observation if ``context`` is a suffix of ``history``.
        """
        if history is not None and not history.endswith(context):
            return self.weighted(node, context)
        zeros, ones = (
            self.counts[node, context, value] + (value == bit) for value in "01"
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if len(context) == self.depth:
            return log_kt
        children = self.children[node, context] | (
            {history[-len(context) - 1 :]} if history else set()
        )
        children_log_prob = sum(
            self.weighted(node, child, history, bit) for child in children
        )
        return np.logaddexp(log_kt, children_log_prob) - math.log(2)

    def log10(self, text):
        return sum(
            count
            * (self.weighted(node, b"", ngram[:-1], bit) - self.weighted(node, b""))
            for ngram, count in Counter(self.grams(text)).items()
            for node, bit in self.decisions(ngram[-1])
        ) / math.log(10)


@pytest.mark.parametrize(
    ("depth", "as_words", "max_broadcast"), [(1, False, 0), (4, True, 200)]
)
def test_context_tree_scores_match_reference(spark, depth, as_words, max_broadcast):
    rows = [
        (n, b" ".join(split_words(t)) if as_words else (t or "").encode())
        for n, t in ROWS
    ]
    tree = ReferenceContextTree(
        [text for doc_id, text in rows if is_training_doc(doc_id)], depth
    )
    scored_rows = score_by_context_tree(
        make_documents_df(spark, ROWS),
        col("doc_id") % 2 == 0,
        depth,
        as_words=as_words,
        max_broadcast=max_broadcast,
    ).collect()
    expected = {(doc_id, len(text) + 1): tree.log10(text) for doc_id, text in rows}
    assert len(scored_rows) == len(ROWS)
    for row in scored_rows:
        assert row.score == pytest.approx(expected[row.doc_id, row.n_bytes], rel=1e-6)
        assert row.bits_per_byte * row.n_bytes == pytest.approx(
            -row.score * math.log2(10)
        )


@pytest.mark.parametrize("max_broadcast", [20, 10**6])
def test_unigram_scores_match_reference_regardless_of_broadcast_limit(
    spark, max_broadcast
):
    tokenized_docs = [(doc_id, [*split_words(text), None]) for doc_id, text in ROWS]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]
    docs_df = make_documents_df(spark, ROWS)
    scored_df = score_by_unigram_model(docs_df, col("doc_id") % 2 == 0, max_broadcast)
    assert_rows(scored_df.withColumn("doc_key", col("doc_key.doc_id")), expected)


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS[:4])
    tree_scores_df = score_by_context_tree(docs_df, lit(False), depth=1)
    assert_rows(tree_scores_df.select("bits_per_byte"), [(8.0,)] * 4)
    assert_rows(
        score_by_unigram_model(docs_df, lit(False)).select("base_score"), [(0.0,)] * 4
    )
