"""Language identification using a byte-level recurrent network."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from annuary.llm.arrays import (
    offsets_from_sizes,
    get_offsets,
    get_data_buffer,
    slice_batches,
    concat_ranges,
)
from annuary.llm.corpus import (
    apply_arrow_udf,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from annuary.llm.gru import PADDING, Network, predict_label_probabilities, train

UNDETERMINED = "und"

_EXCERPT_CHARACTERS = 512
_TRAINING_WINDOW = 64
_INFERENCE_WINDOW = 128
_WINDOWS_AT_ONCE = 1024
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_shares map<string, float>"


class LanguageModel(NamedTuple):
    """A network and its languages in label order. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: Network | None


def fit_language_model(
    labeled_docs: DataFrame,
    max_examples: int = 4096,
    hidden_size: int = 8,
    steps: int = 200,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping rows with no label or no letters.

    Training uses at most ``max_examples`` distinct 512-character excerpts, with an equal quota per
    language. Sampling is hash-based, so the model does not depend on row order. Increase
    ``hidden_size`` and ``steps`` for more than a few languages.
    """
    sample = _sample_excerpts(labeled_docs, max_examples).toArrow()
    if not len(sample):
        return LanguageModel((), None)
    sample = sample.sort_by([("lang", "ascending"), ("excerpt", "ascending")])
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    tokens, text_indices = _windows(
        sample["excerpt"].combine_chunks(), _TRAINING_WINDOW
    )
    return LanguageModel(
        tuple(languages), train(tokens, labels[text_indices], hidden_size, steps)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``lang_shares``, based only on ``text``.

    The network processes the full text in 128-byte windows. A document's probabilities are
    averaged over its bytes, and ties are broken alphabetically. ``lang_shares`` holds the fraction
    of bytes assigned to each language, which helps detect multilingual documents.

    Null texts and texts without letters get ``und`` with score 0 and empty ``lang_shares``, as does
    every text if the model has no languages. Each row is classified independently, including
    duplicates. Existing columns are preserved unless they share a name with an output column.
    """
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows where :func:`identify_languages` finds a language scoring at least ``min_score``.

    Rows are returned unchanged. The default threshold keeps even an equal mix of two known languages.
    """
    pred_col = unique_column_name(docs, "verdict")
    is_confident = (col(pred_col)["lang_pred"] != UNDETERMINED) & (
        col(pred_col)["score"] >= min_score
    )
    return (
        docs.withColumn(pred_col, _predict_language(model))
        .filter(is_confident)
        .drop(pred_col)
    )


def _sample_excerpts(labeled_docs: DataFrame, max_examples: int) -> DataFrame:
    docs = labeled_docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    docs = docs.filter(col("lang").isNotNull() & _has_letter(col("text")))
    text_hash = xxhash64("text")
    lang_counts = (
        docs.groupBy("lang")
        .agg(approx_count_distinct(text_hash))
        .take(max_examples + 1)
    )
    if len(lang_counts) > max_examples:
        raise ValueError("max_examples must be at least the number of languages")
    quota = max_examples // max(len(lang_counts), 1)
    # Downsample to about twice the quota first, so ranking stays cheap regardless of input size.
    rate_entries = [
        lit(value) for lang, count in lang_counts for value in (lang, 2 * quota / count)
    ]
    sample_rate = create_map(*rate_entries).cast("map<string, double>")[col("lang")]
    max_start = greatest(length("text") - _EXCERPT_CHARACTERS + 1, lit(1))
    excerpt = substring(
        "text", pmod(text_hash, max_start).cast("int") + 1, _EXCERPT_CHARACTERS
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("excerpt")))
    return (
        docs.filter(pmod(text_hash, lit(2**48)) < sample_rate * 2**48)
        .select("lang", excerpt.alias("excerpt"))
        .distinct()
        .withColumn("place", rank)
        .filter(col("place") <= quota)
    )


def _predict_language(model: LanguageModel) -> Column:
    if model.network is None:
        return struct(lit(UNDETERMINED), lit(0.0), create_map()).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
    label_names = pa.array([*model.languages, UNDETERMINED])

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            probs, shares = _pool_predictions(model, texts)
            pred_labels = np.where(
                probs.any(axis=1), probs.argmax(axis=1), len(model.languages)
            )
            lang_shares = pa.MapArray.from_arrays(
                offsets_from_sizes(np.count_nonzero(shares, axis=1)),
                label_names.take(np.nonzero(shares)[1]),
                shares[shares > 0].astype(np.float32),
            )
            columns = [
                label_names.take(pred_labels),
                probs.max(axis=1).clip(0, 1),
                lang_shares,
            ]
            yield pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "lang_shares"]
            )

    text = sanitized_text()
    return apply_arrow_udf(
        predict_batches, _PREDICTION_SCHEMA, when(_has_letter(text), text).otherwise("")
    )


def _pool_predictions(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """For each text, return each language's mean probability and fraction of bytes where it ranks first."""
    tokens, text_indices = _windows(texts, _INFERENCE_WINDOW)
    totals = np.zeros((2, len(texts), len(model.languages)))
    for start in range(0, len(text_indices), _WINDOWS_AT_ONCE):
        batch_slice = slice(start, start + _WINDOWS_AT_ONCE)
        batch = np.ascontiguousarray(tokens[:, batch_slice])
        probs = predict_label_probabilities(model.network, batch)
        is_byte = (batch != PADDING)[:, None]
        is_top_label = probs == probs.max(axis=1, keepdims=True)
        np.add.at(totals[0], text_indices[batch_slice], (probs * is_byte).sum(axis=0).T)
        np.add.at(
            totals[1], text_indices[batch_slice], (is_top_label & is_byte).sum(axis=0).T
        )
    return totals / np.maximum(np.diff(get_offsets(texts)), 1)[:, None]


def _windows(texts: pa.Array, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into byte windows, padding the last; return the windows and their text indices."""
    sizes = np.diff(get_offsets(texts))
    window_counts = -(-sizes // window_size)
    tokens = np.full(window_counts.sum() * window_size, PADDING, np.int16)
    tokens[
        concat_ranges(offsets_from_sizes(window_counts)[:-1] * window_size, sizes)
    ] = get_data_buffer(texts)
    return tokens.reshape(-1, window_size).T, np.repeat(
        np.arange(len(texts)), window_counts
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
