"""Detect license notices using fuzzy matching that tolerates typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so every match contains at least one seed
exactly. An Aho-Corasick automaton finds all seeds in one pass, and the expensive fuzzy match runs
only on the text around them.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from string import ascii_letters, digits
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from annuary.llm.arrays import slice_batches
from annuary.llm.corpus import apply_arrow_udf, sanitized_text, with_struct_fields


class Notice(NamedTuple):
    """A phrase that identifies a license. ``exact`` requires a whole-word match with no edits."""

    label: str
    wording: str
    exact: bool = False


NOTICES = (
    Notice("cc-by", "CC BY", exact=True),
    Notice("gpl", "General Public License", exact=True),
    Notice("reserved", "All rights reserved", exact=True),
    Notice("agpl", "GNU Affero General Public License"),
    Notice("apache", "Licensed under the Apache License"),
    Notice("apache", "Apache License, Version 2.0"),
    Notice("bsd", "Redistribution and use in source and binary forms"),
    Notice("cc-by", "Creative Commons Attribution"),
    Notice("cc-by", "Licensed under CC BY"),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Attribution-NonCommercial"),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nd", "Attribution-NoDerivatives"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Attribution-ShareAlike"),
    Notice("cc0", "CC0 1.0 Universal"),
    Notice("gfdl", "GNU Free Documentation License"),
    Notice("gpl", "GNU General Public License"),
    Notice("lgpl", "GNU Lesser General Public License"),
    Notice("mit", "under the MIT License"),
    Notice("mit", "Permission is hereby granted, free of charge"),
    Notice("mpl", "Mozilla Public License"),
    Notice("public-domain", "released into the public domain"),
    Notice("reserved", "All rights reserved"),
    Notice("reserved", "Alle Rechte vorbehalten"),
    Notice("reserved", "Todos los derechos reservados"),
    Notice("reserved", "Tous droits réservés"),
)

_FINDINGS_SCHEMA = (
    "n_words long, notices array<struct<start int, end int, label string, exact boolean,"
    " word long, edits int, similarity double>>"
)

# Lowercase A-Z and map every non-alphanumeric ASCII character to a space.
_NORMALIZATION_TABLE = bytes(
    (
        ord(chr(byte).lower() if chr(byte) in ascii_letters + digits else " ")
        if byte < 128
        else byte
    )
    for byte in range(256)
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, error_rate: float = 0.11
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of all license notice matches.

    Texts and notices are tokenized into words and rejoined with spaces before matching. Words are
    delimited by ASCII punctuation, space and control characters, and A-Z is lowercased. A notice
    that is not ``exact`` allows ``error_rate`` edits per character, rounded down. If that rounds to
    zero, it also requires a whole-word match.

    Each match has ``start`` and ``end`` (code point offsets in the original text, end exclusive),
    ``label``, ``exact``, ``word`` (the zero-based index of its first word), ``edits`` and
    ``similarity`` (0 to 1); matches are sorted by these fields. Each row is scanned independently
    and in full; a null or empty text has no words and no notices. Existing columns are preserved
    unless they share a name with an output column.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below 0.5")
    if not notices or not all(_split_words(notice.wording) for notice in notices):
        raise ValueError("at least one notice is needed, and each must have a word")
    arrow_type = to_arrow_type(StructType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _NoticeSearch(notices, error_rate)
        for texts in slice_batches(batches):
            yield pa.array(
                [scanner.scan(text) for text in texts.to_pylist()], arrow_type
            )

    return with_struct_fields(
        docs, apply_arrow_udf(scan_batches, _FINDINGS_SCHEMA, sanitized_text())
    )


class _Matcher:
    """Generates seeds and verifies candidate matches for a single notice."""

    def __init__(self, notice: Notice, error_rate: float):
        self.notice = notice
        self.wording = b" ".join(_split_words(notice.wording)).decode()
        self.budget = 0 if notice.exact else int(error_rate * len(self.wording))
        self._pattern = regex.compile(
            f"(?b)(?:{regex.escape(self.wording)}){{e<={self.budget}}}"
        )

    def seeds(self) -> list[tuple[str, int]]:
        """Return each seed and its end offset in the normalized notice."""
        offsets = [
            len(self.wording) * i // (self.budget + 1) for i in range(self.budget + 2)
        ]
        return [(self.wording[start:end], end) for start, end in pairwise(offsets)]

    def verify(
        self, text: str, candidate_starts: set[int]
    ) -> list[tuple[int, int, int]]:
        """Return (start, end, edits) for matches near the candidates, resolving overlaps by fewest edits."""
        matches = []
        for start in sorted(candidate_starts):
            window = (
                max(start - self.budget, 0),
                start + len(self.wording) + self.budget,
            )
            match = self._pattern.search(text, *window)
            if match and (self.budget or _is_whole_words(text, *match.span())):
                hit = (*match.span(), sum(match.fuzzy_counts))
                if not matches or hit[0] >= matches[-1][1]:
                    matches.append(hit)
                elif hit[2] < matches[-1][2]:
                    matches[-1] = hit
        return matches


class _NoticeSearch:
    def __init__(self, notices: Sequence[Notice], error_rate: float):
        self._seeds = ahocorasick.Automaton()
        for matcher in (_Matcher(notice, error_rate) for notice in notices):
            for seed, end in matcher.seeds():
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (matcher, end)])
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        words = _split_words(text)
        normalized = b" ".join(words).decode()
        candidates = defaultdict(set)
        for end_index, seed_entries in self._seeds.iter(normalized):
            for matcher, seed_end in seed_entries:
                candidates[matcher].add(end_index + 1 - seed_end)
        matches = [
            (matcher, *match)
            for matcher, starts in candidates.items()
            for match in matcher.verify(normalized, starts)
        ]
        return len(words), (
            sorted(_map_to_original_offsets(matches, text)) if matches else []
        )


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _is_whole_words(text: str, start: int, end: int) -> bool:
    return (start == 0 or text[start - 1] == " ") and (
        end == len(text) or text[end] == " "
    )


def _map_to_original_offsets(
    matches: list[tuple[_Matcher, int, int, int]], original_text: str
) -> Iterator[tuple]:
    """Map match offsets in the normalized text back to offsets in the original text."""
    translated = original_text.encode().translate(_NORMALIZATION_TABLE).decode()
    in_word = np.frombuffer(translated.encode("utf-32-le"), np.uint32) != ord(" ")
    source_indices = np.flatnonzero(in_word | np.append(False, in_word[:-1]))
    word_indices = np.cumsum(~in_word[source_indices])
    for matcher, start, end, edits in matches:
        label, _, exact = matcher.notice
        span = int(source_indices[start]), int(source_indices[end - 1]) + 1
        yield *span, label, exact, int(word_indices[start]), edits, 1 - edits / len(
            matcher.wording
        )
