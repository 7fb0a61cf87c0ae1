"""Tests for exact deduplication and the Misra-Gries heavy hitters summary."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest

from annuary.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_rows, make_df, collect_sorted_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, "copied" + " \n"[n % 2] * (n % 3 + 1) + "often") for n in range(20, 50)),
]


def expected_duplicate_groups():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        yield text, ids, min((x for x in ids if x is not None), default=None)


@pytest.mark.parametrize("counters", [1, 512])
def test_keeps_min_id_whether_or_not_text_is_a_heavy_hitter(spark, counters):
    expected = [
        (doc_id, min_id, len(ids), doc_id == min_id, sha256(text.encode()).hexdigest())
        for text, ids, min_id in expected_duplicate_groups()
        for doc_id in ids
    ]
    assert_rows(
        find_exact_duplicates(make_documents_df(spark, ROWS), counters), expected
    )


@pytest.mark.parametrize("counters", [1, 512])
def test_keeps_one_complete_row_per_duplicate_group(spark, counters):
    docs = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs, counters)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.drop("text"),
        [
            (min_id, *["mine"] * len(CONFLICTING_COLUMNS))
            for *_, min_id in expected_duplicate_groups()
        ],
    )


def test_misra_gries_bounds_hold_across_many_partitions(spark):
    rng, counters = Random(1), 7
    values = [int(rng.paretovariate(0.6)) for _ in range(5000)]
    df = make_df(spark, zip(values), "value long").repartition(70)
    summary = Counter(dict(collect_sorted_rows(misra_gries(df, counters))))
    exact_counts = Counter(values)
    assert 0 < len(summary) <= counters
    for value, count in exact_counts.items():
        assert count - len(values) / (counters + 1) <= summary[value] <= count
