"""Find credentials by their form and by their randomness, in one pass of built-in functions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from annuary.llm.corpus import sanitized_text
from annuary.llm.expressions import let, prefix_sums
from annuary.llm.randomness import combined_p_value, fdr_threshold, run_randomness_tests


class SecretRule(NamedTuple):
    """The secret is the pattern's ``group``, which must end the match, if it is long enough."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"


def scan_secrets(
    docs: DataFrame,
    rules: tuple[SecretRule, ...] = RULES,
    false_discovery_rate: float = 0.05,
    min_length: int = 20,
) -> DataFrame:
    """Add ``secrets``, an array of all that each text gives away.

    Its fields are ``kind``, ``start``, ``end``, ``encoding``, ``p_value`` and ``match_start``.

    Each rule gives its leftmost non-overlapping matches. Besides, every run of ``min_length`` or
    more letters, digits and ``+/_-`` takes the randomness battery. Those too random for ordinary
    text are of kind ``random``, with false discoveries controlled among the runs of one document.
    Only they have an encoding and a p-value.

    ``start`` and ``end`` cover the secret itself. The whole match, such as ``token=...``, runs from
    ``match_start`` to ``end``. Spans count code points and exclude their end. They are ordered by
    start, then as the rules are, with ``random`` last. Every row is scanned whole and on its own;
    a null or empty text has no secrets. Other columns stay, but one called ``secrets`` is replaced.
    """

    def find(text: Column) -> Column:
        found = [_detect_by_rule(text, rule, order) for order, rule in enumerate(rules)]
        found.append(
            _detect_by_randomness(text, false_discovery_rate, min_length, len(rules))
        )
        return transform(sort_array(concat(*found)), lambda entry: entry["secret"])

    # As a generator's output, the array is computed once however often it is mentioned.
    secrets = explode(array(let(sanitized_text(), find)))
    return docs.drop("secrets").select("*", secrets.alias("secrets"))


def _detect_by_rule(text: Column, rule: SecretRule, order: int) -> Column:
    matches = _find_matches(text, rule.pattern, rule.group)
    long_enough = F.filter(
        matches, lambda match: length(match["value"]) >= rule.min_length
    )
    return transform(
        long_enough,
        lambda match: _build_finding(match, order, rule.kind, lit(None), lit(None)),
    )


def _detect_by_randomness(
    text: Column, rate: float, min_length: int, order: int
) -> Column:
    def judge(match: Column) -> Column:
        def entry(battery: Column) -> Column:
            chance = combined_p_value(battery, length(match["value"]))
            return _build_finding(
                match,
                order,
                RANDOM_KIND,
                battery["encoding"],
                coalesce(chance, lit(1.0)),
            )

        return let(run_randomness_tests(match["value"]), entry)

    def discoveries(entries: Column) -> Column:
        return let(
            fdr_threshold(entries["secret"]["p_value"], rate),
            lambda most: F.filter(
                entries, lambda entry: entry["secret"]["p_value"] <= most
            ),
        )

    candidates = _find_matches(text, rf"(?<![\w+/-])[\w+/-]{{{min_length},}}+", 0)
    return let(transform(candidates, judge), discoveries)


def _build_finding(
    match: Column, order: int, kind: str, encoding: Column, p_value: Column
) -> Column:
    """A secret behind the two fields that it is sorted by."""
    start = (match["end"] - length(match["value"])).alias("start")
    secret = struct(
        lit(kind).alias("kind"),
        start,
        match["end"].alias("end"),
        encoding.cast("string").alias("encoding"),
        p_value.cast("double").alias("p_value"),
        match["start"].alias("match_start"),
    )
    return struct(start, lit(order).alias("order"), secret.alias("secret"))


def _find_matches(text: Column, pattern: str, group: int) -> Column:
    """Each match's ``value``, ``start`` and ``end``, found by adding up matches and gaps."""

    def describe(match: Column, end: Column) -> Column:
        value = regexp_extract(match, pattern, group) if group else match
        start = end - length(match)
        return struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def locate(found: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(found))
        strides = zip_with(gaps, found, lambda gap, match: length(gap) + length(match))
        located = zip_with(found, prefix_sums(strides), describe)
        return when(size(found) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate)
