"""Tests for language identification, evaluated by accuracy on held-out texts."""

from collections import Counter

import numpy as np
import pytest

from blocktime.errors import JobSetupError
from blocktime.llm import language_id, queries
from blocktime.llm.language_id import (
    UNDETERMINED,
    PairwiseClassifier,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.builders import collect_records, values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    get_query_plan,
    generate_text,
)

# Synthetic languages labelled with real language codes. Related languages differ by only two syllables.
NORDIC = ("sk", "je", "ø", "kk", "det", "av", "å")
IBERIAN = ("ci", "os", "la", "que", "ar", "do", "es")
LANGUAGES = {
    "en": SYLLABLES,
    "da": (*NORDIC, "gt", "ej"),
    "no": (*NORDIC, "kt", "ei"),
    "es": (*IBERIAN, "ón", "ll"),
    "pt": (*IBERIAN, "ão", "lh"),
    "unlisted": ("да", "не", "ко", "ст"),
}


def generate_labelled_rows(rows_per_language: int, first_seed: int) -> list[tuple]:
    samples = (
        (seed, lang)
        for lang in LANGUAGES
        for seed in range(first_seed, first_seed + rows_per_language)
    )
    return [
        (doc_id, generate_text(40, seed, LANGUAGES[lang]), lang)
        for doc_id, (seed, lang) in enumerate(samples)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "fi"),
        (None, "12 + 3", "fi"),
        (None, "no label", None),
    ]
    duplicate_rows = generate_labelled_rows(1, first_seed=0)[1:2] * 500
    return fit_language_model(
        documents(
            spark,
            generate_labelled_rows(40, first_seed=0) + invalid_rows + duplicate_rows,
        ),
        texts_per_side=30,
    )


def test_accuracy_on_held_out_corpus_documents(spark, corpus_dir):
    predictions_df = queries.document_languages(spark, corpus_dir).join(
        queries.read_documents(spark, corpus_dir), "doc_id"
    )
    rows = collect_records(predictions_df.drop("text"))
    held_out_correct = [
        row["lang_pred"] == row["lang"] for row in rows if row["held_out"]
    ]
    assert (
        len(rows) == 1000
        and 150 < len(held_out_correct) < 250
        and np.mean(held_out_correct) >= 0.99
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_model_classifies_by_family_then_language(model):
    assert {
        family: classifier.options for family, classifier in model.within.items()
    } == {
        "germanic": ["da", "en", "no"],
        "romance": ["es", "pt"],
        "only unlisted": ["unlisted"],
    }
    assert (
        model.family.weights.shape[1] == model.within["germanic"].weights.shape[1] == 3
    )


def test_distinguishes_related_languages_without_shuffle(spark, model, capsys):
    predictions_df = identify_languages(
        documents(spark, generate_labelled_rows(50, first_seed=1000)), model
    )
    assert (
        np.mean(
            [
                label == predicted
                for label, predicted in values(predictions_df, "lang", "lang_pred")
            ]
        )
        >= 0.99
    )
    assert "hashpartitioning" not in get_query_plan(predictions_df, capsys)


def test_prediction_uses_full_text_regardless_of_chunk_size(model, monkeypatch):
    text = generate_text(500, 0, LANGUAGES["pt"]) + LONG_TEXT
    baseline = model.predict(text)
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 1001)
    assert baseline[0] == "en" and model.predict(text) == (
        baseline[0],
        pytest.approx(baseline[1]),
    )


def test_classifier_picks_first_label_on_tie():
    assert PairwiseClassifier(["a", "b"], np.zeros((1, 1))).decide(
        np.array([0]), np.array([1.0])
    ) == ("a", 0.5)


def test_preserves_rows_and_columns_of_edge_case_documents(odd_docs, model):
    predictions_df = identify_languages(odd_docs, model)
    assert Counter(values(predictions_df, "doc_id", "text")) == Counter(EDGE_CASE_ROWS)
    undetermined = values(
        predictions_df.filter(predictions_df.lang_pred == UNDETERMINED),
        "doc_id",
        "score",
        "prediction",
    )
    assert Counter(undetermined) == Counter(
        (doc_id, 0.0, "my prediction") for doc_id in (1, 2, 3, None)
    )


def test_filter_drops_only_texts_with_no_known_language(spark, model):
    rows = [
        (1, generate_text(30, 7), "xx"),
        (2, generate_text(30, 8), None),
        (3, None),
        (4, "1234 !!"),
        (5, "東京は日本の首都です" * 9),
    ]
    assert sorted(
        values(filter_by_language(documents(spark, rows), model), "doc_id", "lang")
    ) == [(1, "xx"), (2, "en")]


def test_model_fitted_without_labels_predicts_undetermined(odd_docs, no_docs, model):
    empty_model = fit_language_model(odd_docs)
    assert (
        empty_model.predict("words")
        == fit_language_model(no_docs).predict("words")
        == (UNDETERMINED, 0.0)
    )
    assert filter_by_language(odd_docs, empty_model).count() == len(EDGE_CASE_ROWS) - 4
    assert identify_languages(no_docs, model).isEmpty()


def test_learns_every_label(spark):
    # One synthetic language per listed code, each with its own six-character alphabet.
    codes = [
        code for family_codes in language_id.FAMILIES.values() for code in family_codes
    ]
    alphabets = {
        code: [chr(0x4E00 + 6 * i + offset) for offset in range(6)]
        for i, code in enumerate(codes)
    }
    rows = [
        (seed, generate_text(60, seed, alphabets[code]), code)
        for code in codes
        for seed in range(3)
    ]
    fitted_model = fit_language_model(documents(spark, rows))
    assert sum(
        fitted_model.predict(generate_text(60, 9, alphabets[code]))[0] == code
        for code in codes
    ) == len(codes)


def test_rejects_more_labels_than_max_languages(spark):
    rows = [
        (1, "some words", "rare"),
        *((2, generate_text(9, seed), "common") for seed in range(3)),
    ]
    with pytest.raises(JobSetupError, match="2 languages"):
        fit_language_model(documents(spark, rows), max_languages=1)
