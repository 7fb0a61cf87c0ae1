"""Detect and remove documents that contain exact or approximate matches of benchmark text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from annuary.llm.arrays import (
    SLICE_SIZE,
    offsets_from_sizes,
    get_offsets,
    chunk_by_size,
)
from annuary.llm.corpus import (
    apply_arrow_udf,
    document_key,
    unique_column_name,
    sanitized_text,
)
from annuary.llm.qgrams import PassageIndex
from annuary.operators.frames import union_all
from annuary.storage.scratch import ScratchSpace, materialize_lookup, materialize

_OCCURRENCES_SCHEMA = (
    "doc_id long, text_hash long, wording_id long, start long, end long, edits long"
)
_SPACE = ord(" ")

# Characters beyond the first two Unicode planes have no case and are not word separators.
_FOLDED_CODE_POINTS = 0x20000


@dataclass(frozen=True)
class ContaminationRule:
    """Matching criteria for benchmark contamination.

    Texts are normalized by lowercasing and collapsing each run of non-alphanumeric characters to
    one space. An item's passages are all sliding windows of ``passage_length`` normalized
    characters, plus all windows of ``passage_words`` words that are shorter than that, so an
    overlap of either length is detected at any offset. An item shorter than ``passage_length`` is
    itself a passage, and anything under ``min_length`` is too short to indicate contamination.

    A document is contaminated by an item if it contains one of its passages with at most
    ``error_rate`` edits per character, and fewer than one edit per ``q`` characters.
    """

    error_rate: float = 0.1
    passage_length: int = 100
    min_length: int = 24
    q: int = 8
    passage_words: int = 13

    def __post_init__(self):
        if not 1 <= self.q <= self.min_length <= self.passage_length:
            raise ValueError("expected 1 <= q <= min_length <= passage_length")
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError(
                "the q-gram lemma needs an error_rate from 0 to below 1 / q"
            )
        if self.passage_words < 1:
            raise ValueError("expected 1 <= passage_words")

    def passages_of(self, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and lengths of all passages in a normalized item's code points."""
        length = min(self.passage_length, len(item))
        starts = np.arange(len(item) - length + 1)
        word_offsets = np.r_[0, np.flatnonzero(item == _SPACE) + 1, len(item) + 1]
        ngram_starts = word_offsets[: -self.passage_words]
        ngram_lengths = word_offsets[self.passage_words :] - 1 - ngram_starts
        is_valid = (ngram_lengths >= self.min_length) & (ngram_lengths < length)
        lengths = np.append(np.full(len(starts), length), ngram_lengths[is_valid])
        return np.append(starts, ngram_starts[is_valid]), lengths


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    passages_per_block: int = 20_000,
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark`` (``item_id``, ``text``).

    The output columns are ``doc_id``, ``doc_key``, ``item_id``, ``edits`` (the minimum edit distance
    of any passage), and ``start`` and ``end``, the code point offsets spanning all matched passages
    (end exclusive).

    Distinct items are broadcast unsplit, in blocks holding about as much text as
    ``passages_per_block`` full-length passages. Each block requires a full scan of the document
    texts, which are never shuffled. Null and empty texts on either side never match.

    Duplicate rows count once, and null IDs are treated like any other ID. Other columns are ignored.
    """
    normalization_table = _build_normalization_table()
    texts = docs.select(
        col("doc_id").cast("long"),
        document_key()["text_hash"].alias("text_hash"),
        sanitized_text().alias("text"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        normalized_items = scratch.save(
            _normalize_benchmark(benchmark, rule, normalization_table)
        )
        distinct_patterns = normalized_items.select("wording").distinct()
        patterns = scratch.save(
            distinct_patterns.withColumn("wording_id", monotonically_increasing_id())
        )
        total_chars = patterns.agg(F.sum(F.length("wording"))).first()[0] or 0
        num_blocks = total_chars // (passages_per_block * rule.passage_length) + 1
        block_id = pmod(xxhash64("wording"), lit(num_blocks))
        matches = union_all(
            scratch.save(
                _search_block(
                    texts,
                    patterns.filter(block_id == i).toArrow(),
                    rule,
                    normalization_table,
                )
            )
            for i in range(num_blocks)
        )
        item_lookup = materialize_lookup(
            normalized_items.join(patterns, "wording").select("wording_id", "item_id")
        )
        return materialize(
            matches.join(item_lookup, "wording_id")
            .groupBy(
                "doc_id", struct("doc_id", "text_hash").alias("doc_key"), "item_id"
            )
            .agg(
                F.min("edits").alias("edits"),
                F.min("start").alias("start"),
                F.max("end").alias("end"),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    join_key = unique_column_name(docs, "doc_key")
    contaminated = (
        find_contamination(docs, benchmark, rule)
        .select(col("doc_key").alias(join_key))
        .distinct()
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(materialize_lookup(contaminated), join_key, "left_anti")
        .drop(join_key)
    )


def _normalize_benchmark(
    benchmark: DataFrame, rule: ContaminationRule, normalization_table: np.ndarray
) -> DataFrame:
    """Return distinct pairs of ``item_id`` and normalized text (``wording``) that meet ``min_length``."""

    def normalize_item(item: str) -> str:
        return (
            _normalize_texts([item], normalization_table)[0]
            .tobytes()
            .decode("utf-32-le")
            .strip(" ")
        )

    def normalize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for items in batches:
            normalized = map(normalize_item, items.to_pylist())
            filtered = [
                [text] if len(text) >= rule.min_length else [] for text in normalized
            ]
            yield pa.array(filtered, pa.list_(pa.string()))

    arrays_df = benchmark.select(
        "item_id",
        apply_arrow_udf(normalize_batches, "array<string>", sanitized_text()).alias(
            "all"
        ),
    )
    return arrays_df.select("item_id", explode("all").alias("wording")).distinct()


def _search_block(
    texts: DataFrame,
    block: pa.Table,
    rule: ContaminationRule,
    normalization_table: np.ndarray,
) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [
            _code_points(pattern)
            for pattern in broadcast_block.value["wording"].to_pylist()
        ]
        index = PassageIndex(items, rule.error_rate, rule.q, rule.passages_of)
        pattern_ids = broadcast_block.value["wording_id"].to_numpy()
        for batch in batches:
            for chunk in (
                batch[rows]
                for rows in chunk_by_size(get_offsets(batch["text"]), SLICE_SIZE)
            ):
                code_points, source_indices, text_offsets = _normalize_texts(
                    chunk["text"].to_pylist(), normalization_table
                )
                matches = index.search(
                    code_points, np.searchsorted(source_indices, text_offsets)
                )
                columns = {
                    "doc_id": chunk["doc_id"].take(matches.text),
                    "text_hash": chunk["text_hash"].take(matches.text),
                    "wording_id": pattern_ids[matches.item],
                    "start": source_indices[matches.start] - text_offsets[matches.text],
                    "end": source_indices[matches.end - 1]
                    + 1
                    - text_offsets[matches.text],
                    "edits": matches.edits,
                }
                yield pa.record_batch(columns)

    return texts.mapInArrow(search_batches, _OCCURRENCES_SCHEMA).filter(
        lit(len(block) > 0)
    )


def _normalize_texts(
    texts: list[str], normalization_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized code points, their source indices, and the offsets of each text.

    Indices and offsets refer to the concatenated input texts.
    """
    original = _code_points("".join(texts))
    code_points = np.where(
        original < len(normalization_table),
        normalization_table.take(original, mode="clip"),
        original,
    )
    text_offsets = offsets_from_sizes([len(text) for text in texts])
    follows_word = np.append(False, code_points != _SPACE)
    follows_word[text_offsets] = False
    source_indices = np.flatnonzero((code_points != _SPACE) | follows_word[:-1])
    return code_points[source_indices], source_indices, text_offsets


def _build_normalization_table() -> np.ndarray:
    characters = map(chr, range(_FOLDED_CODE_POINTS))
    return _code_points(
        "".join(char.lower()[0] if char.isalnum() else " " for char in characters)
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
