"""Tests for language identification: held-out accuracy and parity with reference implementations."""

import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flagfall.llm import queries
from flagfall.llm.ftrl import Ftrl, fit_temperature, softmax
from flagfall.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    filter_by_language_confidence,
    load_language_model,
    predict_language,
    save_language_model,
)
from flagfall.llm.ngrams import FEATURE_BITS, SparseRows, count_ngrams
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns

# Synthetic languages; "aa" and "bb" share half of their syllables.
SYLLABLES = {
    "aa": "ka lo mi ra tu ne",
    "bb": "ka lo mi sch ung ei",
    "cc": "да ко ми ло ру не",
}


@pytest.fixture(scope="module")
def model(spark):
    langs = [*["aa"] * 200, *["bb"] * 30, *["cc"] * 8]
    texts = [generate_text(n, 40, SYLLABLES[lang]) for n, lang in enumerate(langs)]
    texts, langs = [*texts, *[texts[0]] * 100, None, "123", "none"], [
        *langs,
        *["aa"] * 100,
    ]
    docs = make_documents_df(spark, texts, langs=[*langs, "dd", "dd", None])
    config = TrainingConfig(documents_per_language=40, examples_per_shard=80)
    return fit_language_model(with_conflicting_columns(docs, "label", "draw"), config)


def test_ngram_counts_match_reference():
    texts = ["Abab, ABÉ 12 ab", "", "?!", "中"]
    rows, has_letter = count_ngrams(pa.array(texts))
    assert has_letter.tolist() == [True, False, False, True]
    for text, start, end in zip(texts, rows.bounds, rows.bounds[1:]):
        normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        counts = Counter(
            ngram for n in "1234" for ngram in re.findall(f"(?=(.{{{n}}}))", normalized)
        )
        assert sorted(rows.values[start:end]) == sorted(counts.values())


@pytest.mark.parametrize(
    "texts",
    [
        [""],
        ["a"],
        ["", "", "a", "?", "Ab", "Ab", " - ", "中文 😀 Ünï, ünï", "abcde", ""],
    ],
)
def test_ngrams_do_not_cross_document_boundaries(texts):
    def hash_ngram(ngram):
        hashed = 1
        for character in ngram:
            hashed = (hashed ^ ord(character)) * 0x9E3779B1 % 2**32
        return hashed >> (32 - FEATURE_BITS)

    rows, _ = count_ngrams(pa.array(texts))
    assert len(rows.bounds) == len(texts) + 1 and rows.bounds[-1] == len(rows.features)
    for text, start, end in zip(texts, rows.bounds, rows.bounds[1:]):
        normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        ngrams = (
            ngram for n in "1234" for ngram in re.findall(f"(?=(.{{{n}}}))", normalized)
        )
        actual = list(zip(rows.features[start:end], rows.values[start:end]))
        assert actual == sorted(Counter(map(hash_ngram, ngrams)).items())


def test_ngram_counting_has_bounded_peak_memory():
    texts = pa.array([generate_text(1, 50_000, SYLLABLES["aa"])])
    tracemalloc.start()
    try:
        count_ngrams(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # One copy of the n-grams takes 16 bytes per character.
    assert peak < 48 * texts.nbytes


def test_l1_penalty_zeroes_uninformative_features():
    labels = np.arange(400) % 2
    features = np.column_stack([labels, np.full(400, 2)]).ravel()
    learner, state = Ftrl(l1=1.0), np.zeros((2, 3, 2))
    learner.learn(
        state, SparseRows(np.arange(0, 801, 2), features, np.ones(800)), labels
    )
    weights = learner.weights(state)
    assert weights[0, 0] > 1 and weights[1, 1] > 1 and not weights[2].any()


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(scale=2, size=(5000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_classifies_unseen_and_edge_case_documents_using_full_text(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    cases = [
        (generate_text(n, 15, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 10, 900)
    ]
    cases += [
        (
            generate_text(1, 2000, SYLLABLES["aa"])
            + generate_text(2, 200_000, SYLLABLES["cc"]),
            "cc",
        )
    ]
    cases += [(text, "und") for text in (None, None, "", " \n", "12 + 3 = ?", "😀́")]
    texts, langs = zip(*cases)
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, langs=langs), "score", "language", "row"
    )

    rows = predict_language(docs, model).collect()
    assert len(rows) == len(cases) and all(row.lang_pred == row.lang for row in rows)
    assert all(
        row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1 for row in rows
    )
    filtered_df = filter_by_language_confidence(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 31


def test_score_is_independent_of_other_texts_in_batch(spark, model):
    texts = [
        generate_text(n, 3000, syllables)
        for n, syllables in enumerate([*SYLLABLES.values()] * 4)
    ]
    texts += [None, "", "?", "ka", texts[0]]
    docs = make_documents_df(spark, texts)
    rows = predict_language(docs.union(docs).coalesce(1), model).collect()
    assert Counter(row.text for row in rows) == Counter(texts * 2)
    for row in rows:
        [expected] = model.predict(pa.array([row.text or ""])).to_pylist()
        assert (row.lang_pred, row.score) == (expected["lang_pred"], expected["score"])


@pytest.mark.parametrize("learned", [["aa"], ["aa", "cc"]])
def test_filters_unknown_languages_even_with_few_training_languages(spark, learned):
    # Two more synthetic languages: one uses the same letters as "aa", the other a different script.
    unknown_syllables = ["ok ul im ar et an", "κα λο μι ρα τυ νε"]
    unknown_texts = [
        generate_text(n, 60, syllables)
        for n, syllables in enumerate(unknown_syllables * 10)
    ]
    langs = learned * 60
    train_texts = [
        generate_text(n, 60, SYLLABLES[lang]) for n, lang in enumerate(langs)
    ]
    # A mislabelled document must not make the model accept an unknown language.
    train_texts[0] = generate_text(700, 5000, unknown_syllables[0])
    known_texts = [
        generate_text(n, 60, SYLLABLES[lang])
        for n, lang in enumerate(learned * 10, 500)
    ]
    known_texts += [
        f"{known_texts[0]} {known_texts[1]}",
        f"{known_texts[0]}\nAll rights reserved, 2020.",
    ]

    model = fit_language_model(make_documents_df(spark, train_texts, langs=langs))
    filtered_df = filter_by_language_confidence(
        make_documents_df(spark, [*train_texts[1:], *known_texts, *unknown_texts]),
        model,
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        [*train_texts[1:], *known_texts]
    )


def test_model_without_labels_predicts_und_and_keeps_texts_with_letters(spark):
    docs = make_documents_df(spark, ["words", "123", None])
    model = fit_language_model(docs)
    assert {row[-2:] for row in predict_language(docs, model).collect()} == {
        ("und", 0.0)
    }
    assert [
        row.text for row in filter_by_language_confidence(docs, model).collect()
    ] == ["words"]
    assert predict_language(docs.limit(0), model).collect() == []


def test_held_out_predictions_are_accurate_and_calibrated(spark, typical_dir):
    labels = dict(
        queries.read_table(spark, typical_dir).select("doc_id", "lang").collect()
    )
    rows = queries.predicted_languages(spark, typical_dir).collect()
    assert {(r.doc_id, r.held_out) for r in rows} == {
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in labels
    }
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert accuracy >= 0.99
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_language_model(spark, model, str(tmp_path / "model"))
    loaded = load_language_model(spark, str(tmp_path / "model"))
    texts = pa.array(
        ["", *(generate_text(500, 3, syllables) for syllables in SYLLABLES.values())]
    )
    assert loaded.languages == model.languages
    assert loaded.predict(texts).to_pylist() == model.predict(texts).to_pylist()
    assert np.array_equal(loaded.profiles, model.profiles)
    assert np.array_equal(loaded.usual_coverage, model.usual_coverage)
