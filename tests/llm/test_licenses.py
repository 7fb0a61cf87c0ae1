"""Tests for license scanning. The misspelled notices are synthetic test data."""

import re
from random import Random

import pytest

from annuary.llm.licenses import Notice, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    substring_edit_distance,
    add_typos,
    generate_text,
)

PHRASES = {
    "cc-by": b"cc by",
    "gpl": b"general public license",
    "reserved": b"all rights reserved",
}


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def test_finds_all_exact_phrase_matches_across_word_separators(spark):
    rng = Random(1)
    parts = [
        "CC",
        "by",
        "acc",
        "byé",
        "General Public",
        "LICENSE",
        "all rights",
        "reserved",
        "😀",
    ]
    delimited_parts = [
        part + separator for part in parts for separator in (" ", "-", "_", " \n")
    ]
    rows = [(n, "".join(rng.choices(delimited_parts, k=80))) for n in range(100, 140)]
    scanned_rows = scan_licenses(
        make_documents_df(spark, [*rows, *EDGE_CASE_ROWS, (99, "cc by " * 3000)])
    ).collect()
    assert len(scanned_rows) == len(rows) + len(EDGE_CASE_ROWS) + 1
    for row in scanned_rows:
        words = split_words(row.text)
        expected = [
            (index, label)
            for index in range(len(words))
            for label, phrase in PHRASES.items()
            if words[index : index + len(phrase.split())] == phrase.split()
        ]
        exact_matches = [notice for notice in row.notices if notice.exact]
        assert row.n_words == len(words)
        assert [(notice.word, notice.label) for notice in exact_matches] == expected
        for notice in exact_matches:
            assert (
                split_words(row.text[notice.start : notice.end])
                == PHRASES[notice.label].split()
            )


def test_seed_filter_keeps_all_notices_within_max_edit_distance(spark):
    rng = Random(2)
    phrase = "licensed under the made up terms"
    rows = [
        (n, f"{generate_text(n, n % 3)} {add_typos(phrase, n % 7, rng)} end")
        for n in range(300)
    ]
    scanned_rows = scan_licenses(
        make_documents_df(spark, rows), [Notice("made-up", phrase)]
    ).collect()
    for row in scanned_rows:
        edits = substring_edit_distance(
            phrase.encode(), b" ".join(split_words(row.text))
        )
        assert [notice.edits for notice in row.notices] == [edits] * (
            edits <= 3
        ), row.text


def test_span_offsets_refer_to_original_text(spark):
    text = "…😀  (Released   UNDER the\nM1T License!) and ALL RIGHTS RESERVD."
    row = scan_licenses(make_documents_df(spark, [(1, text)])).first()
    assert [
        (notice.label, text[notice.start : notice.end], notice.edits)
        for notice in row.notices
    ] == [
        ("mit", "UNDER the\nM1T License", 1),
        ("reserved", "ALL RIGHTS RESERVD", 1),
    ]


def test_rejects_notice_without_words(spark):
    with pytest.raises(ValueError, match="word"):
        scan_licenses(make_documents_df(spark, []), [Notice("blank", "--")])
