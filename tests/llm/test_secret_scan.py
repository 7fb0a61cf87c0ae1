"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import math
import re
from collections import Counter
from itertools import pairwise
from random import Random
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, lit

from annuary.llm.randomness import ENCODINGS, fdr_threshold, run_randomness_tests
from annuary.llm.secret_scan import scan_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import make_df

PATTERNS = {
    "assign": (
        r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}

NON_SECRET_STRINGS = [
    "internationalizations",
    "getElementsByTagNameNS",
    "AbstractSingletonProxyFactoryBean",
    "/usr/local/share/applications/editor",
    "MAXIMUM_NUMBER_OF_CONNECTIONS",
    "state-of-the-art-results-2024",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "a1a1a1a1a1a1a1a1a1a1a1a1",
    "-" * 40,
    "12345678901234567890123",
    *(
        generate_text(n, 12, lang).replace(" ", "")
        for n in range(100)
        for lang in ("en", "de")
    ),
]


def test_pattern_spans_match_python_regex_search(spark):
    rng = Random(1)
    parts = [
        *(
            "PassWord",
            "token",
            "api_key",
            "APIKEY",
            "toKen",
            "=",
            ": ",
            " = '",
            '"',
            " ",
            "\n",
        ),
        *(
            "AKIA",
            "MADEUP234567",
            "0123456789abcdef",
            "f" * 15,
            "short",
            "😀é",
            "secret=",
        ),
    ]
    rows = [(n, "".join(rng.choices(parts, k=60))) for n in range(100, 250)]
    rows += [*EDGE_CASE_ROWS, (99, "😀 token=madeup12; " * 5000)]
    docs_df = make_documents_df(spark, rows)
    scanned_df = scan_secrets(docs_df)
    assert sorted(scanned_df.columns) == sorted(docs_df.columns)
    scanned_rows = scanned_df.collect()
    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        expected = sorted(
            (match.start(1), pattern_index, kind, match.end(1))
            for pattern_index, (kind, (pattern, min_length)) in enumerate(
                PATTERNS.items()
            )
            for match in re.finditer(pattern, row.text or "")
            if len(match[1]) >= min_length
        )
        spans = [secret[:3] for secret in row.secrets if secret.kind != "random"]
        assert spans == [(kind, start, end) for start, _, kind, end in expected]


def test_detects_random_tokens_without_false_positives(spark):
    rng = Random(2)
    tokens = [
        (encoding, "".join(rng.choices(alphabet, k=length)))
        for encoding, alphabet, _ in ENCODINGS
        for length in (32, 40, 64, 3000) * 5
    ]
    texts = [
        f"é see {token}, then"
        for token in (*(token for _, token in tokens), *NON_SECRET_STRINGS)
    ]
    scanned_rows = sorted(
        scan_secrets(make_documents_df(spark, enumerate(texts))).collect()
    )
    detections = [
        [secret for secret in row.secrets if secret.kind == "random"]
        for row in scanned_rows
    ]
    assert not any(detections[len(tokens) :])
    assert sum(map(len, detections)) >= 0.95 * len(tokens)
    for (encoding, token), secrets in zip(tokens, detections):
        for secret in secrets:
            assert (secret.start, secret.end) == (6, 6 + len(token))
            assert secret.encoding == encoding or len(token) < 3000


def test_randomness_p_values_match_reference(spark):
    token = "9f3a07c1e44b2d86a5f0713ce9b8d2465c0a1f7e"
    values = [int(symbol, 16) for symbol in token]
    normal = NormalDist()

    def two_sided_p_value(products):
        return 2 * normal.cdf(-abs(sum(products)) / math.sqrt(len(token) - 1))

    def chi_squared_p_value(observed, expected):
        half_statistic = sum((o - e) ** 2 / e for o, e in zip(observed, expected)) / 2
        shape = (len(observed) - 1) / 2
        terms = (
            half_statistic ** (shape + n) / math.gamma(shape + n + 1) for n in range(80)
        )
        return 1 - math.exp(-half_statistic) * sum(terms)

    class_counts = [
        sum(map(token.count, symbols)) for symbols in ("ae", "bcdf", "0123456789")
    ]
    expected = [
        chi_squared_p_value(
            [Counter(values)[value] for value in range(16)], [2.5] * 16
        ),
        chi_squared_p_value(class_counts, [5, 10, 25]),
        two_sided_p_value(1 if (a < 8) == (b < 8) else -1 for a, b in pairwise(values)),
        two_sided_p_value((a - 7.5) * (b - 7.5) / 21.25 for a, b in pairwise(values)),
    ]
    encoding, *log_p_values = (
        spark.range(1).select(run_randomness_tests(lit(token))).first()[0]
    )
    assert encoding == "hex"
    assert [math.exp(log_p) for log_p in log_p_values] == pytest.approx(
        expected, abs=0.015
    )


def test_fdr_threshold_uses_step_up_procedure_and_tightens_with_more_candidates(spark):
    p_value_families = [[0.04], [0.04, 0.9], [0.045, 0.04], [0.001, 0.5, 0.03, 0.9], []]
    p_values_df = make_df(spark, zip(p_value_families), "p array<double>")
    thresholds = p_values_df.select(fdr_threshold(col("p"), 0.05)).collect()
    assert [row[0] for row in thresholds] == [0.04, None, 0.045, 0.001, None]
