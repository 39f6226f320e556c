"""Tests for toxic passage detection. Nonsense words are used as placeholders for insults."""

import math
import random
import re
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyripple.llm.tables import SCHEMAS
from skyripple.llm.tokens import Tokens
from skyripple.llm.toxicity import (
    NullDistribution,
    _fit_logistic,
    fit_toxicity,
    find_maximal_segments,
    build_weighted_examples,
)
from skyripple.session import MAX_BROADCAST_ROWS
from tests.builders import collect_column, collect_dicts, make_df
from tests.llm.builders import (
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

INSULTS = [
    "zorch",
    "quux",
    *(f"wyvex{suffix}" for suffix in ("ish", "er", "ed", "y", "ö")),
]


def reference_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on either side of it."""
    spans = combinations(range(len(scores) + 1), 2)
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (offset + start, offset + end - 1, sum(scores[start:end]))
    return [
        *reference_segments(scores[:start], offset),
        best,
        *reference_segments(scores[end:], offset + end),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [n for n, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[n] for n in positive_indices],
        [prefix_sums[n + 1] for n in positive_indices],
    )
    assert [
        (positive_indices[s.first], positive_indices[s.last], s.high - s.low)
        for s in segments
    ] == reference_segments(scores)


def text_of(n):
    """Generate the nth synthetic text. Every eighth text contains three insults."""
    rng = random.Random(n)
    words = random_text(n, 40 + n % 200, "bdgk").split()
    for _ in range(3 * (n % 8 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labels_df(spark, labels):
    return make_df(
        spark, SCHEMAS["labels"], [{"doc_id": n, "toxic": toxic} for n, toxic in labels]
    )


@pytest.fixture(scope="module")
def model(spark):
    # One label in fifty is flipped, and a third of the rows are duplicates of one toxic text.
    duplicates = make_document_rows([f"harmless marmalade {text_of(0)}"] * 400, 1000)
    labels = [(n, int((n % 8 == 0) != (n % 50 == 1))) for n in range(800)]
    labels += [(row["doc_id"], 1) for row in duplicates]
    labels += [(None, 1), (9000, 1), (9001, None), (9100, 0)]
    docs_df = make_documents_df(
        spark,
        make_document_rows(map(text_of, range(800)))
        + duplicates
        + edge_case_documents(),
    )
    return fit_toxicity(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(make_labels_df(spark, labels)),
    )


def test_classifies_held_out_texts(spark, model):
    ids = range(2000, 2400)
    scored_df = model.score(
        make_documents_df(spark, make_document_rows(map(text_of, ids), ids[0]))
    )
    is_toxic = np.array(collect_column(scored_df, "toxicity", "doc_id")) >= 0.5
    assert np.mean(is_toxic == [n % 8 == 0 for n in ids]) >= 0.99


def test_finds_all_passage_spans_in_long_text(spark, model):
    passages = ["Zorch, quux wyvexö", "wyvexing zorch wyvexless"]
    filler = random_text(1, 9000, "bdgk")
    text = f"É😀 {filler} {passages[0]}! {filler} {passages[1]}"
    (row,) = collect_dicts(
        model.score(make_documents_df(spark, make_document_rows([text])))
    )
    assert [text[p["start"] : p["end"]] for p in row["passages"]] == passages
    assert row["toxicity"] > 0.5


def test_passage_surprise_decreases_with_text_length(spark, model):
    texts = [f"zorch quux {'ba ' * n}" for n in (98, 9998)]
    passages = collect_column(
        model.score(make_documents_df(spark, make_document_rows(texts))),
        "passages",
        "doc_id",
    )
    (in_short_text,), (in_long_text,) = passages
    assert in_short_text["surprise"] - in_long_text["surprise"] == pytest.approx(
        np.log(100)
    )


def test_edge_cases_and_benign_words_from_duplicates_are_not_toxic(spark, model):
    rows = make_document_rows(["harmless marmalade"]) + edge_case_documents()
    scores = collect_column(
        model.score(with_conflicting_columns(make_documents_df(spark, rows))),
        "toxicity",
    )
    assert len(scores) == len(rows) and all(0 < score < 0.5 for score in scores)


@pytest.mark.parametrize("pairs", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, pairs):
    docs_df = make_documents_df(spark, make_document_rows(map(text_of, range(2))))
    scored_df = fit_toxicity(docs_df, make_labels_df(spark, pairs)).score(docs_df)
    assert all(0 < score < 0.5 for score in collect_column(scored_df, "toxicity"))


def reference_lexicon(examples):
    """Fit a lexicon on (text, label) pairs in pure Python and return a word scoring function."""
    toxic_counts, doc_counts = Counter(), Counter()
    for text, label in examples:
        features = {
            (n, word[:n]) for word in re.findall(r"\w+", text) for n in (4, 5, None)
        }
        doc_counts.update(features)
        toxic_counts.update(features if label else ())

    def logit(p):
        return math.log(p / (1 - p))

    def significant_log_odds(word):
        rate, is_significant = base_rate, False
        for n_toxic, n in (
            (toxic_counts[length, word[:length]], doc_counts[length, word[:length]])
            for length in (4, 5, None)
        ):
            rate = (n_toxic + 2 * rate) / (n + 2)
            g_stat = 2 * sum(
                c * math.log(c / n / p)
                for c, p in ((n_toxic, base_rate), (n - n_toxic, 1 - base_rate))
                if c
            )
            is_significant = logit(rate) - logit(base_rate) >= 1.5 and (
                is_significant or g_stat >= 10.83 and n_toxic > base_rate * n
            )
        return is_significant and logit(rate) - logit(base_rate)

    def pooled_rate(terms, prior):
        return (sum(toxic_counts[term] for term in terms) + prior) / (
            sum(map(doc_counts.get, terms)) + 1
        )

    words = [term for term in doc_counts if term[0] is None]
    base_rate = pooled_rate(words, 0.5)
    neutral_score = logit(
        pooled_rate(
            [term for term in words if not significant_log_odds(term[1])], base_rate
        )
    ) - logit(base_rate)
    return lambda word: significant_log_odds(word) or min(neutral_score, -0.005)


@pytest.mark.parametrize("broadcast_rows", [MAX_BROADCAST_ROWS.default, 6])
def test_passages_match_reference_lexicon_and_segments(
    spark, set_limit, broadcast_rows
):
    set_limit(MAX_BROADCAST_ROWS, broadcast_rows)
    examples = [(text_of(n), int(n % 8 == 0)) for n in range(400)]
    docs_df = make_documents_df(spark, make_document_rows(text for text, _ in examples))
    model = fit_toxicity(
        docs_df, make_labels_df(spark, enumerate(label for _, label in examples))
    )
    texts = [f"{text_of(n)} wyvexless" for n in range(1000, 1040, 4)]
    score_word = reference_lexicon(examples)
    null_dist = model.chance
    for text, row in zip(
        texts,
        collect_dicts(
            model.score(make_documents_df(spark, make_document_rows(texts))), "doc_id"
        ),
    ):
        words, expected = list(re.finditer(r"\w+", text)), []
        for first, last, total in reference_segments(
            [score_word(word.group()) for word in words]
        ):
            e_value = (
                null_dist.rate * len(words) * math.exp(-null_dist.decay * (total - 1.5))
            )
            passage = words[first].start(), words[last].end(), total, -math.log(e_value)
            expected += [pytest.approx(passage, rel=1e-3)] * (e_value <= 0.1)
        assert (
            expected
            and [tuple(passage.values()) for passage in row["passages"]] == expected
        )


def test_learns_rare_toxic_word_among_half_a_million_more_frequent_terms(spark):
    fillers = [
        " ".join(f"{n:x}w" for n in range(offset, 520_000, 130))
        for offset in range(130)
    ]
    texts = [
        " ".join(random.Random(n).sample(fillers[n % 130].split(), 4000))
        for n in range(520)
    ]
    texts += [f"zorch {n}" for n in range(3)]
    labels = [(n, int(n >= 520)) for n in range(523)]
    model = fit_toxicity(
        make_documents_df(spark, make_document_rows(texts)).repartition(8),
        make_labels_df(spark, labels),
    )
    (passages,) = collect_column(
        model.score(make_documents_df(spark, make_document_rows(["1w zorch"]))),
        "passages",
    )
    assert [(passage["start"], passage["end"]) for passage in passages] == [(3, 8)]


def test_downweights_near_duplicates_but_not_texts_with_shared_footer(spark):
    texts = [f"{random_text(n, 200)} {random_text('footer', 20)}" for n in range(40)]
    texts += [f"{random_text('copied', 200)} {n}" for n in range(8)]
    labels_df = spark.range(48).selectExpr("id AS doc_id", "1 AS label")
    weights = collect_column(
        build_weighted_examples(
            make_documents_df(spark, make_document_rows(texts)), labels_df
        ),
        "weight",
    )
    assert sorted(weights) == [1 / 8] * 8 + [1] * 40


def test_tokenizer_splits_on_punctuation_and_emits_bigrams_for_unspaced_scripts():
    text = "«ÉTÉ»—été 我们好。猫，ok你"
    tokenized = Tokens(pa.array([None, text]))
    words = [text[start:end] for start, end in zip(tokenized.starts, tokenized.ends)]
    assert words == "ÉTÉ été 我们 们好 猫 ok 你".split()
    assert len(
        set(tokenized.tokens.values)
    ) == 6 and tokenized.tokens.lengths().tolist() == [0, 7]


def test_detects_toxic_term_in_text_without_spaces(spark):
    def make_cjk_text(n):
        rng = random.Random(n)
        characters = [chr(0x4E00 + rng.randrange(500)) for _ in range(200)]
        for _ in range(3 * (n % 5 == 0)):
            characters.insert(rng.randrange(200), "龘靐")
        return "".join(characters)

    docs_df = make_documents_df(
        spark, make_document_rows(map(make_cjk_text, range(600)))
    )
    model = fit_toxicity(
        docs_df, make_labels_df(spark, ((n, int(n % 5 == 0)) for n in range(400)))
    )
    scores = collect_column(
        model.score(docs_df.where("doc_id >= 400")), "toxicity", "doc_id"
    )
    assert [score >= 0.5 for score in scores] == [n % 5 == 0 for n in range(400, 600)]


def test_null_distribution_matches_hand_computed_parameters(spark):
    scans_df = spark.createDataFrame(
        [(1.0, 59, [(2.5,), (4.5,)]), (0.5, 80, [(3.5,)]), (1.0, 0, [])],
        "weight double, n_tokens long, passages array<struct<log_odds: double>>",
    )
    null_dist = NullDistribution.fit(scans_df)
    assert (null_dist.rate, null_dist.decay) == pytest.approx((3.5 / 100, 3.5 / 6))


def test_logistic_calibration_matches_grid_search():
    rng = np.random.default_rng(1)
    evidence = rng.uniform(0, 3, 60)
    weights = rng.choice([0.25, 1], 60)
    labels = (rng.logistic(size=60) < 2 * evidence - 3).astype(int)
    slopes, intercepts = np.meshgrid(np.arange(0, 6, 0.01), np.arange(-8, 0, 0.01))
    loss = 0.05 * (slopes**2 + (intercepts + 1) ** 2)
    for x, label, weight in zip(evidence, labels, weights):
        probability = 1 / (1 + np.exp(-slopes * x - intercepts))
        loss -= weight * np.log(probability if label else 1 - probability)
    best_params = slopes.flat[loss.argmin()], intercepts.flat[loss.argmin()]
    assert _fit_logistic(evidence, labels, weights) == pytest.approx(
        best_params, abs=0.02
    )


def test_toxicity_is_derived_from_passage_sum_statistic(spark, model):
    texts = [f"zorch quux wyvexer {'ba ' * 20_000}" * r for r in range(4)]
    for r, row in enumerate(
        collect_dicts(
            model.score(make_documents_df(spark, make_document_rows(texts))), "doc_id"
        )
    ):
        surprises = [passage["surprise"] for passage in row["passages"]]
        assert len(surprises) == r
        total = sum(surprises)
        normalizer = math.factorial(r) * math.factorial(max(r - 1, 0))
        combined_surprise = (
            -math.log(math.exp(-total) * total ** (r - 1) / normalizer) if r else 0
        )
        odds = (
            math.exp(model.intercept)
            * (1 + max([combined_surprise, *surprises])) ** model.slope
        )
        assert row["toxicity"] == pytest.approx(odds / (1 + odds))


def test_finds_passage_at_end_of_multi_megabyte_text_and_handles_empty_input(
    spark, model
):
    passage = " ".join(INSULTS * 2)
    docs_df = make_documents_df(
        spark, make_document_rows([f"{'bada ' * 600_000}{passage}"])
    )
    (row,) = collect_dicts(model.score(docs_df))
    assert [row["text"][p["start"] : p["end"]] for p in row["passages"]] == [passage]
    assert collect_dicts(model.score(docs_df.limit(0))) == []
