"""Small synthetic corpora for tests."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = {
    "de": ["sch", "ung", "keit", "ver", "ein", "ü", "ß", "zu", "der", "lich"],
    "en": ["the", "ing", "wh", "ea", "and", "ly", "of", "ed", "th", "ow"],
    "ru": ["ст", "но", "ая", "при", "ов", "ка", "ли", "то"],
}

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "digest",
        "keep_id",
        "place",
        "plan",
        "record",
        "verdict",
        "doc_key",
        "leads",
        "score",
    ),
    *(
        "secrets",
        "notices",
        "token_ids",
        "decoded_text",
        "fingerprint",
        "shard",
        "term",
        "Row",
    ),
)


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


# Nulls, empty and very long texts, duplicate rows, a duplicate ID, and special characters.
EDGE_CASE_ROWS = [
    (0, None),
    (1, ""),
    (2, " \t\r\n\x0b\x0c "),
    (3, "One"),
    (4, "Two  WORDS\n"),
    (4, "Two  WORDS\n"),
    (4, "another text under the same id"),
    (-5, "Two WORDS "),
    (None, "a text without an id"),
    (None, None),
    (6, "İstanbul ÉCOLE ΟΔΟΣ Kelvin é no break  wide\x85\x1c\x00 𝒜😀 漢字"),
    (7, "it's  they'll 12,345.6 <|endoftext|> a.b,c!\n\n\tend?! " + "x" * 300),
    (2**40, generate_text("long", 30_000)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns to test name collisions."""
    docs = make_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def substring_edit_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def add_typos(text: str, n_edits: int, rng: Random) -> str:
    """Apply ``n_edits`` random character substitutions, insertions or deletions to the text."""
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        replacement, n_removed = rng.choice([("q", 1), ("q", 0), ("", 1)])
        text = text[:position] + replacement + text[position + n_removed :]
    return text
