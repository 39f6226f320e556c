"""Tests for language identification on synthetic languages with mostly overlapping alphabets."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skyripple.llm.language_id import ActiveCells, FtrlOptimizer, fit_language_model
from skyripple.llm.rows import uniform
from skyripple.session import MAX_BROADCAST_ROWS
from tests.builders import collect_dicts
from tests.llm.builders import (
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)

LANGUAGES = {
    "aa": ("bdgklmn", "aaeio"),
    "bb": ("bdgklmr", "aeiié"),
    "cc": ("dgklmnж", "aeoou"),
}


def make_corpus(first_id, count, n_words):
    def get_language(n):
        return ["aa", "aa", "aa", "bb", "cc"][n % 5]

    texts = [
        random_text(n, n_words(n), *LANGUAGES[get_language(n)])
        for n in range(first_id, first_id + count)
    ]
    return make_document_rows(texts, first_id, lang=get_language)


@pytest.fixture(scope="module")
def model(spark):
    rows = make_corpus(0, 3000, lambda n: 1 + n % 23) + [
        r | {"lang": "aa"} for r in edge_case_documents()[:6]
    ]
    rows += edge_case_documents()[7:8] + rows[:5]
    return fit_language_model(
        with_conflicting_columns(make_documents_df(spark, rows)),
        600,
        FtrlOptimizer(shard_examples=500),
    )


def test_predicts_language_of_unseen_texts(spark, model):
    predictions = collect_dicts(
        model.predict(make_documents_df(spark, make_corpus(5000, 300, lambda _: 30)))
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in predictions]) >= 0.99


def test_scores_are_calibrated_on_short_texts(spark, model):
    rows = [
        row
        for row in make_corpus(6000, 2500, lambda n: 1 + n % 23)
        if row["doc_id"] % 5 >= 2
    ]
    predictions = collect_dicts(model.predict(make_documents_df(spark, rows)))
    accuracy = np.mean([row["lang_pred"] == row["lang"] for row in predictions])
    assert 0.8 < accuracy < 0.99
    assert np.mean([row["lang_score"] for row in predictions]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_prediction_uses_full_text_and_ignores_other_columns(spark, model):
    text = f"{random_text(1, 300, *LANGUAGES['bb'])} {random_text(2, 30_000, *LANGUAGES['cc'])}"
    rows = make_document_rows(
        [text, "ab", text], lang=["aa", "bb", None].__getitem__, source=str
    )
    first, _, last = collect_dicts(
        model.predict(make_documents_df(spark, rows).coalesce(1)), "doc_id"
    )
    assert (first["lang_pred"], first["lang_score"]) == ("cc", last["lang_score"])


def test_texts_without_letters_are_undetermined(spark, model):
    rows = make_document_rows(["12 ?! 😀", "中"]) + edge_case_documents()
    predictions = collect_dicts(
        model.predict(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            (row["lang_pred"] in LANGUAGES)
            == has_letter
            == (0 < row["lang_score"] <= 1)
        )
        assert has_letter or (row["lang_pred"], row["lang_score"]) == ("und", 0)


def test_l1_penalty_keeps_uninformative_weights_at_zero():
    ftrl = FtrlOptimizer(l1=1.0)
    state = np.zeros((2, 6))
    for n in range(200):
        indices = np.arange(6).reshape(3, 2)[[n % 2, 2]].ravel()
        ftrl.learn(state, ActiveCells(indices, indices % 2, np.ones(4)), n % 2, 2)
    assert np.sign(ftrl.weights(state)).reshape(3, 2).tolist() == [
        [1, -1],
        [-1, 1],
        [0, 0],
    ]


@pytest.mark.parametrize(("lang", "expected"), [(None, ("und", 0)), ("aa", ("aa", 1))])
def test_fit_handles_zero_or_one_language(spark, lang, expected):
    docs = make_documents_df(spark, make_document_rows(["some words"])).withColumn(
        "lang", lit(lang).cast("string")
    )
    predictions = fit_language_model(docs, ftrl=FtrlOptimizer(epochs=1)).predict(docs)
    assert sorted_tuples(predictions, "lang_pred", "lang_score") == [expected]


@pytest.mark.parametrize("unseen_cells", [False, True])
def test_probabilities_match_reference_model_without_feature_hashing(
    spark, unseen_cells
):
    docs = make_documents_df(spark, make_corpus(0, 12, lambda _: 3))
    examples = collect_dicts(docs.withColumn("turn", uniform("doc_id", seed=2)), "turn")
    grad_sums, squared_grad_sums = (defaultdict(lambda: np.zeros(3)) for _ in range(2))

    def count_ngrams(text):
        padded = f" {text} "
        return Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )

    def compute_tfidf(text):
        idf = {
            ngram: 1 + np.log(13 / (1 + doc_freq[ngram]))
            for ngram in count_ngrams(text)
        }
        values = {
            ngram: (1 + np.log(n)) * idf[ngram]
            for ngram, n in count_ngrams(text).items()
        }
        return {
            ngram: value / np.linalg.norm([*values.values()])
            for ngram, value in values.items()
        }

    def compute_weights(ngram):
        thresholded = np.sign(grad_sums[ngram]) * np.maximum(
            abs(grad_sums[ngram]) - 0.02, 0
        )
        mask = [unseen_cells or (ngram, lang) in seen for lang in LANGUAGES]
        return -thresholded * mask / (0.05 + np.sqrt(squared_grad_sums[ngram]) + 0.01)

    def predict_proba(text):
        exp_logits = np.exp(
            sum(
                value * compute_weights(ngram)
                for ngram, value in compute_tfidf(text).items()
            )
        )
        return exp_logits / exp_logits.sum()

    doc_freq = Counter(ngram for row in examples for ngram in count_ngrams(row["text"]))
    seen = {
        (ngram, row["lang"]) for row in examples for ngram in count_ngrams(row["text"])
    }
    for row in examples * 2:
        errors = predict_proba(row["text"]) - [
            lang == row["lang"] for lang in LANGUAGES
        ]
        for ngram, value in compute_tfidf(row["text"]).items():
            new_squared_sum = squared_grad_sums[ngram] + (value * errors) ** 2
            grad_sums[ngram] += value * errors - (
                np.sqrt(new_squared_sum) - np.sqrt(squared_grad_sums[ngram])
            ) * compute_weights(ngram)
            squared_grad_sums[ngram] = new_squared_sum

    model = fit_language_model(
        docs, ftrl=FtrlOptimizer(epochs=2), unseen_cells=unseen_cells
    )
    for row in collect_dicts(model.predict(docs)):
        max_prob, language = max(zip(predict_proba(row["text"]), LANGUAGES))
        assert (row["lang_pred"], row["lang_score"]) == (
            language,
            pytest.approx(max_prob, abs=1e-4),
        )


def test_tie_resolves_to_first_language_on_very_long_text(spark, model):
    empty_model = replace(model, weights=model.weights.limit(0))
    predictions = empty_model.predict(
        make_documents_df(spark, make_document_rows(["ab " * 10**6]))
    )
    assert sorted_tuples(predictions, "lang_pred", "lang_score") == [
        ("aa", pytest.approx(1 / 3))
    ]


@pytest.mark.parametrize("most", [0, 100])
def test_predictions_are_unchanged_when_weights_exceed_broadcast_limit(
    spark, model, set_limit, most
):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, make_corpus(7000, 60, lambda n: 1 + n % 5) + edge_case_documents()
        )
    )
    columns = "doc_id", "text", "lang_pred", "lang_score"
    expected = sorted_tuples(model.predict(docs), *columns)
    assert model.weights.count() > 2 * most
    set_limit(MAX_BROADCAST_ROWS, most)
    predictions = model.predict(docs)
    assert set(predictions.columns) == {*docs.columns, "lang_score"}
    assert sorted_tuples(predictions, *columns) == [
        (*row[:3], pytest.approx(row[3])) for row in expected
    ]


def test_weights_stay_sparse_with_two_hundred_languages(spark):
    def make_text(n):
        letters = random.Random(n % 200).sample(
            [chr(code) for code in range(0x4E00, 0x5000)], 9
        )
        return random_text(n, 15, letters[:6], letters[6:])

    rows = make_document_rows(map(make_text, range(2400)), lang=lambda n: f"l{n % 200}")
    model = fit_language_model(
        make_documents_df(spark, rows[:2000]),
        ftrl=FtrlOptimizer(epochs=2, shard_examples=500),
    )
    predictions = collect_dicts(model.predict(make_documents_df(spark, rows[2000:])))
    assert np.mean([row["lang_pred"] == row["lang"] for row in predictions]) >= 0.99
    assert (
        model.weights.count() < 2 * model.weights.select("feature").distinct().count()
    )
