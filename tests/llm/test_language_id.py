"""Tests for the GRU and the language identification built on it."""

import numpy as np
import pytest

from annuary.llm import gru
from annuary.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, make_df

LABELLED = [(generate_text(n, 25, lang), lang) for n in range(60) for lang in SYLLABLES]
UNUSABLE = [(None, "xx"), ("123 !", "xx"), (generate_text("unlabelled", 25), None)]


@pytest.fixture(scope="module")
def model(spark):
    labelled_df = make_df(spark, LABELLED + UNUSABLE, "text string, lang string")
    return fit_language_model(labelled_df, steps=80)


def test_backpropagation_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(
        *(param.astype(float) for param in gru.init_network(3, 2, rng))
    )
    symbols = np.array([[1, 2], [2, 0], [0, gru.PADDING], [1, gru.PADDING]])
    labels = np.array([1, 0])

    def compute_loss():
        probs = gru.predict_label_probabilities(network, symbols)[:, labels, [0, 1]]
        return -np.log(probs[symbols != gru.PADDING]).mean()

    for weights, gradients in zip(
        network, gru.compute_gradients(network, symbols, labels)
    ):
        for index in np.ndindex(*np.minimum(weights.shape, 4)):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_padding_does_not_affect_predictions():
    network = gru.init_network(4, 3, np.random.default_rng(2))
    symbols = np.array([[5], [6], [7], [gru.PADDING], [gru.PADDING]])
    padded_probs = gru.predict_label_probabilities(network, symbols)
    assert padded_probs[:3] == pytest.approx(
        gru.predict_label_probabilities(network, symbols[:3])
    )


@pytest.mark.parametrize("labels", [5, 20])
def test_probabilities_are_independent_of_batching(labels):
    rng = np.random.default_rng(3)
    network = gru.init_network(8, labels, rng)
    symbols = rng.integers(0, 256, (32, 100))
    full_batch_probs = gru.predict_label_probabilities(network, symbols)
    split_probs = [
        gru.predict_label_probabilities(network, batch)
        for batch in np.hsplit(symbols, [1, 8, 41])
    ]
    np.testing.assert_array_equal(np.concatenate(split_probs, axis=2), full_batch_probs)


def test_identifies_language_of_held_out_texts(spark, model):
    languages = list(SYLLABLES) * 40
    rows = [
        (n, generate_text(f"held out {n}", 8, lang)) for n, lang in enumerate(languages)
    ]
    predictions = sorted(
        identify_languages(make_documents_df(spark, rows), model).collect()
    )
    assert model.languages == ("de", "en", "ru")
    assert (
        np.mean([row.lang_pred == lang for row, lang in zip(predictions, languages)])
        >= 0.98
    )


def test_mixed_language_shares_cover_the_full_text(spark, model):
    en_text = generate_text(1, 3000, "en")
    de_text = generate_text(2, 6000, "de")
    row = identify_languages(
        make_documents_df(spark, [(1, f"{en_text} {de_text}")]), model
    ).first()
    de_share = len(de_text.encode()) / len(f"{en_text} {de_text}".encode())
    assert row.lang_pred == "de"
    assert row.score == pytest.approx(de_share, abs=0.05)
    assert row.lang_shares["en"] == pytest.approx(1 - de_share, abs=0.05)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (8, "12 34 😀!")])
    predictions = identify_languages(docs_df, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (0 < row.score <= 1) == has_letter
    rows_with_letters = [
        row for row in docs_df.collect() if any(map(str.isalpha, row.text or ""))
    ]
    assert_rows(
        filter_by_language_score(docs_df, model, min_score=0), rows_with_letters
    )
    high_score_rows = [
        (row.doc_id, row.text) for row in predictions if row.score >= 0.9
    ]
    assert 0 < len(high_score_rows) < len(rows_with_letters)
    assert_rows(
        filter_by_language_score(docs_df, model, min_score=0.9).select(
            "doc_id", "text"
        ),
        high_score_rows,
    )


def test_training_sample_is_bounded_and_ignores_row_order_and_duplicates(
    spark, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        "annuary.llm.language_id.train",
        lambda symbols, *_: samples.append(symbols.tolist()),
    )
    truncated_rows = [(text[:20], lang) for text, lang in LABELLED]
    for rows in (truncated_rows, truncated_rows[::-1] + truncated_rows[:1] * 500):
        fit_language_model(
            make_df(spark, rows, "text string, lang string"), max_examples=12
        )
    assert samples[0] == samples[1]
    assert 6 <= len(samples[0][0]) <= 12


def test_all_texts_are_undetermined_without_usable_training_data(spark):
    model = fit_language_model(make_df(spark, UNUSABLE, "text string, lang string"))
    predictions_df = identify_languages(make_documents_df(spark, EDGE_CASE_ROWS), model)
    assert_rows(
        predictions_df.select("lang_pred", "score"),
        [("und", 0.0)] * len(EDGE_CASE_ROWS),
    )
