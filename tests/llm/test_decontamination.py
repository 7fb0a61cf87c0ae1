"""Tests for benchmark decontamination, using synthetic items and misspelled variants."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from annuary.llm import qgrams
from annuary.llm.arrays import offsets_from_sizes
from annuary.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from annuary.llm.qgrams import PassageIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    substring_edit_distance,
    add_typos,
    generate_text,
)
from tests.support import assert_rows, make_df, collect_sorted_rows

QUESTION = "Which river flows through the capital of Ruritania, and où est-ce"
STORY = generate_text("story", 80, "de")
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, STORY),
    (None, STORY),
    (3, None),
    (4, "Two words"),
]
CONTAMINATED_ROWS = [
    (10, f"😀 Quiz: {QUESTION}?"),
    (10, f"😀 Quiz: {QUESTION}?"),
    (11, QUESTION.upper().replace(" ", " \n")),
    (12, QUESTION.replace("river", "rivr").replace("capital", "kapitall")),
    (4, f"{generate_text(1, 20_000)} {STORY[100:270]} {generate_text(2, 10)}"),
]
CLEAN_ROWS = [
    *EDGE_CASE_ROWS,
    (20, QUESTION[:35]),
    (21, QUESTION[35:]),
    (22, generate_text("other", 80, "de")),
]


@pytest.fixture(scope="module")
def items(spark):
    return make_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


def codes(text):
    return np.array(list(map(ord, text)), np.uint32)


@pytest.mark.parametrize(("q", "error_rate"), [(3, 0.2), (5, 0.15), (8, 0.1), (8, 0.0)])
def test_qgram_filter_has_no_false_negatives(q, error_rate, monkeypatch):
    monkeypatch.setattr(qgrams, "SLICE_SIZE", 500)
    rng = Random(q)
    passages = [
        *(generate_text(n, 12)[: rng.randint(q, 50)] for n in range(6)),
        "ab" * 15,
    ]
    texts = [
        generate_text(n, n % 4)
        + add_typos(rng.choice(passages), n % 8, rng)
        + generate_text(-n, n % 3)
        for n in range(120)
    ]
    texts += ["", "ab" * 100]
    index = PassageIndex(list(map(codes, passages)), error_rate, q)
    joined_text, min_edits = "".join(texts), {}
    matches = index.search(
        codes(joined_text), offsets_from_sizes(list(map(len, texts)))
    )
    for text, passage, start, end, edits in zip(*matches):
        assert (
            substring_edit_distance(passages[passage], joined_text[start:end]) <= edits
        )
        min_edits[text, passage] = min(edits, min_edits.get((text, passage), edits))
    assert min_edits == {
        (t, p): edits
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
        if (edits := substring_edit_distance(passage, text)) <= index.budgets[p]
    }


@pytest.mark.parametrize("passages_per_block", [5, 1000])
def test_detects_fuzzy_and_partial_matches(spark, items, passages_per_block):
    matches_df = find_contamination(
        make_documents_df(spark, CONTAMINATED_ROWS + CLEAN_ROWS),
        items,
        ContaminationRule(),
        passages_per_block,
    )
    assert_rows(
        matches_df.select("doc_id", "item_id", "edits"),
        [(10, 1, 0), (11, 1, 0), (12, 1, 3), (4, 2, 0), (4, None, 0)],
    )
    assert_rows(
        matches_df.filter("doc_id = 10").select("start", "end"),
        [(8, 8 + len(QUESTION))],
    )


def test_detects_minimum_length_matches_at_every_offset(spark):
    words = re.findall(r"\w+", STORY)
    unspaced = "".join(re.findall(r"\w+", generate_text("unspaced", 60)))
    quotations = [(1, " ".join(words[n : n + 13])) for n in range(len(words) - 12)]
    quotations += [(2, unspaced[n : n + 100]) for n in range(len(unspaced) - 99)]
    rows = [
        (n, f"{generate_text(n, 5)} {text} {generate_text(-n, 5)}")
        for n, (_, text) in enumerate(quotations)
    ]
    rows += [(-n, " ".join(words[n : n + 6])) for n in range(1, len(words))]
    benchmark = make_df(spark, [(1, STORY), (2, unspaced)], "item_id long, text string")
    assert_rows(
        find_contamination(make_documents_df(spark, rows), benchmark).select(
            "doc_id", "item_id", "edits"
        ),
        [(n, item_id, 0) for n, (item_id, _) in enumerate(quotations)],
    )


@pytest.mark.parametrize(("q", "error_rate"), [(3, 0.2), (5, 0.15), (8, 0.1), (8, 0.0)])
def test_sliding_window_search_matches_brute_force_alignment(
    q, error_rate, monkeypatch
):
    monkeypatch.setattr(qgrams, "SLICE_SIZE", 80)
    monkeypatch.setattr(qgrams, "_WINDOWS_AT_ONCE", 7)
    monkeypatch.setattr(qgrams, "_BANDS_AT_ONCE", 50)
    rng = Random(q)
    rule = ContaminationRule(error_rate, 30, 10, q, passage_words=4)
    items = [
        generate_text(1, 20)[:55],
        generate_text(2, 20)[:40],
        generate_text(3, 20)[:25],
        "ab" * 18,
    ]
    excerpts = [
        rng.choice(items)[rng.randrange(15) :][: rng.randint(15, 40)] for _ in range(50)
    ]
    texts = [
        generate_text(n, n % 3) + add_typos(excerpt, n % 5, rng)
        for n, excerpt in enumerate(excerpts)
    ]
    expected = {}
    for (t, text), (i, item) in product(enumerate(texts), enumerate(items)):
        for start, length in zip(*rule.passages_of(codes(item))):
            edits = substring_edit_distance(item[start : start + length], text)
            if edits <= min(int(error_rate * length), length // q - 1):
                expected[t, i] = min(edits, expected.get((t, i), edits))
    index = PassageIndex(list(map(codes, items)), error_rate, q, rule.passages_of)
    matches = index.search(
        codes("".join(texts)), offsets_from_sizes(list(map(len, texts)))
    )
    assert (
        expected
        and dict(zip(zip(matches.text, matches.item), matches.edits)) == expected
    )


def test_keeps_clean_rows_that_share_an_id_with_a_contaminated_row(spark, items):
    clean_df = drop_contaminated(
        make_documents_df(spark, CONTAMINATED_ROWS + CLEAN_ROWS), items
    )
    assert_rows(clean_df, collect_sorted_rows(make_documents_df(spark, CLEAN_ROWS)))


def test_empty_benchmark_removes_no_rows(spark, items):
    assert drop_contaminated(
        make_documents_df(spark, CONTAMINATED_ROWS), items.limit(0)
    ).count() == len(CONTAMINATED_ROWS)


def test_rejects_rule_that_violates_qgram_lemma_bound():
    with pytest.raises(ValueError, match="lemma"):
        ContaminationRule(error_rate=0.2)
