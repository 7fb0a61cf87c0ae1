"""Statistical randomness tests for tokens, implemented as column expressions.

A generated key consists of independent, uniformly distributed symbols. Words, paths and identifiers
do not, and the longer they are, the more clearly they fail these tests.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_remove,
    cbrt,
    coalesce,
    exp,
    lit,
    log,
    log1p,
    position,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from annuary.llm.expressions import let, total

# (name, alphabet in value order, token regex); the first matching entry is used. Single-case
# encodings require both digits and letters, otherwise every word and number would match.
ENCODINGS = (
    ("hex", digits + "abcdef", r"(?=.*\d)(?=.*\D)[0-9a-f]+"),
    ("hex", digits + "ABCDEF", r"(?=.*\d)(?=.*\D)[0-9A-F]+"),
    ("base32", ascii_uppercase + "234567", r"(?=.*\d)(?=.*\D)[A-Z2-7]+"),
    ("base36", digits + ascii_lowercase, r"(?=.*\d)(?=.*\D)[0-9a-z]+"),
    ("base36", digits + ascii_uppercase, r"(?=.*\d)(?=.*\D)[0-9A-Z]+"),
    ("base62", ascii_uppercase + ascii_lowercase + digits, r"[0-9A-Za-z]+"),
    ("base64", ascii_uppercase + ascii_lowercase + digits + "+/", r"[0-9A-Za-z+/]+"),
    ("base64url", ascii_uppercase + ascii_lowercase + digits + "-_", r"[\w-]+"),
)

# Character classes whose frequencies in ordinary text differ sharply from those in random tokens.
_SYMBOL_CLASSES = ("[aeiou]", "[b-df-hj-np-tv-z]", "[A-Z]", "[^A-Za-z]")

_TESTS = ("uniformity", "class_uniformity", "runs", "serial_correlation")

# Contribution of each character of ordinary text to Fisher's statistic. This is a low-end estimate
# for long words, identifiers and paths.
_EVIDENCE_PER_CHARACTER = 1.0


def run_randomness_tests(token: Column) -> Column:
    """Return the inferred ``encoding`` and each test's log p-value, or null if no encoding matches.

    The tests are chi-squared ``uniformity`` over symbols, ``class_uniformity`` over character
    classes (which has power on short tokens), ``runs`` above and below the alphabet's midpoint, and
    ``serial_correlation`` of adjacent symbols.
    """

    def run_tests(encoding: Column, values: Column) -> Column:
        size = F.length(encoding["symbols"]).cast("double")
        results = (
            _uniformity_test(values, size),
            _class_uniformity_test(token, encoding["symbols"]),
            _runs_test(values, size),
            _serial_correlation_test(values, size),
        )
        fields = (result.alias(name) for name, result in zip(_TESTS, results))
        return struct(encoding["name"].alias("encoding"), *fields)

    def decode_and_test(encoding: Column) -> Column:
        values = transform(
            split(token, ""), lambda symbol: position(symbol, encoding["symbols"]) - 1
        )
        return when(
            encoding.isNotNull(),
            let(values, lambda decoded: run_tests(encoding, decoded)),
        )

    return let(_infer_encoding(token), decode_and_test)


def combined_p_value(test_results: Column, length: Column) -> Column:
    """Return the probability that ordinary text of this length looks at least as random.

    The tests are combined with Fisher's method. For a random token, the statistic is approximately
    chi-squared. For ordinary text, it is modelled as non-central chi-squared, with non-centrality
    proportional to the length and an approximately normal square root. A short token is therefore
    classified as random only if it passes the tests by a wide margin.
    """
    fisher_statistic = -2 * sum(test_results[name] for name in _TESTS)
    expected = 2 * len(_TESTS) + _EVIDENCE_PER_CHARACTER * length
    return exp(_log_normal_tail(sqrt(expected) - sqrt(F.abs(fisher_statistic))))


def fdr_threshold(p_values: Column, rate: float) -> Column:
    """Return the largest significant p-value under Benjamini-Hochberg, or null if there is none."""

    def find_threshold(sorted_p_values: Column) -> Column:
        step = rate / F.size(sorted_p_values)
        return array_max(F.filter(sorted_p_values, lambda p, i: p <= step * (i + 1)))

    return let(sort_array(p_values), find_threshold)


def _infer_encoding(token: Column) -> Column:
    candidates = (
        when(
            token.rlike(f"^{pattern}$"),
            struct(lit(name).alias("name"), lit(alphabet).alias("symbols")),
        )
        for name, alphabet, pattern in ENCODINGS
    )
    return coalesce(*candidates)


def _uniformity_test(values: Column, size: Column) -> Column:
    length = F.size(values)
    squared_counts = transform(
        array_distinct(values),
        lambda value: F.pow(length - F.size(array_remove(values, value)), 2),
    )
    return _log_chi_squared_tail(
        total(squared_counts) * size / length - length, size - 1
    )


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    def frequency(text: Column, pattern: str) -> Column:
        return 1 - F.length(regexp_replace(text, f"{pattern}+", "")) / F.length(text)

    def log_p_value(ratios: Column) -> Column:
        return _log_chi_squared_tail(
            (total(ratios) - 1) * F.length(token), F.size(ratios) - 1
        )

    ratios = (
        try_divide(F.pow(frequency(token, pattern), 2), frequency(alphabet, pattern))
        for pattern in _SYMBOL_CLASSES
    )
    return let(array_compact(array(*ratios)), log_p_value)


def _runs_test(values: Column, size: Column) -> Column:
    """Test the null hypothesis that each successive symbol starts a run with probability 1/2."""
    signs = transform(values, lambda value: when(value * 2 < size, -1.0).otherwise(1.0))
    return _log_two_sided_p_value(let(signs, _autocorrelation_z_score))


def _serial_correlation_test(values: Column, size: Column) -> Column:
    mean = (size - 1) / 2
    stddev = sqrt((size * size - 1) / 12)
    standardized = transform(values, lambda value: (value - mean) / stddev)
    return _log_two_sided_p_value(let(standardized, _autocorrelation_z_score))


def _autocorrelation_z_score(values: Column) -> Column:
    """Return the lag-1 autocorrelation z-score for values with mean 0 and variance 1."""
    num_pairs = F.size(values) - 1
    products = transform(
        F.slice(values, 2, num_pairs), lambda value, i: value * values[i]
    )
    return try_divide(total(products), sqrt(num_pairs))


def _log_two_sided_p_value(z: Column) -> Column:
    return math.log(2) + _log_normal_tail(F.abs(z))


def _log_chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared log survival function with the Wilson-Hilferty transformation."""
    variance = 2 / (9.0 * dof)
    return _log_normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _log_normal_tail(z_score: Column) -> Column:
    """Approximate the normal log survival function with the Borjesson-Sundberg formula.

    The relative error in the tail probability is below 0.3% for any z-score.
    """

    def log_survival(z: Column) -> Column:
        scale = (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51)) * math.sqrt(2 * math.pi)
        log_tail = -z * z / 2 - log(scale)
        return let(
            log_tail, lambda log_p: when(z >= 0, log_p).otherwise(log1p(-exp(log_p)))
        )

    return let(z_score, log_survival)
