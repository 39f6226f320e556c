"""Tests for language model scores against reference implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from skyripple.llm.context_tree import END, START, score_code_length
from skyripple.llm.unigram import score_unigrams
from skyripple.session import MAX_BROADCAST_ROWS
from tests.builders import collect_column, collect_dicts
from tests.llm.builders import (
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    random_text,
    split_on_whitespace,
    with_conflicting_columns,
)


def iter_bit_contexts(text, depth):
    """Yield (earlier bits of the current byte, preceding bytes in reverse, bit) for each bit of the text."""
    data = START * depth + (text or "").encode().lower() + END
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], bits[n]) for n in range(8)
        )


def weighted_log_probability(events, level, depth):
    """Return the context-tree weighted log2 probability of (context, bit) pairs, using sequential KT estimates."""
    bit_counts = Counter()
    kt_log_prob = 0.0
    children = defaultdict(list)
    for n, (context, bit) in enumerate(events):
        kt_log_prob += math.log2((bit_counts[bit] + 0.5) / (n + 1))
        bit_counts[bit] += 1
        children[context[level : level + 1]].append((context, bit))
    if level == depth:
        return kt_log_prob
    children_log_prob = sum(
        weighted_log_probability(child_events, level + 1, depth)
        for child_events in children.values()
    )
    return np.logaddexp2(kt_log_prob, children_log_prob) - 1


def code_length(text, training_texts, depth):
    trees = defaultdict(list)
    for node, context, bit in (
        event
        for training_text in training_texts
        for event in iter_bit_contexts(training_text, depth)
    ):
        trees[node].append((context, bit))
    return sum(
        weighted_log_probability(trees[node], 0, depth)
        - weighted_log_probability([*trees[node], (context, bit)], 0, depth)
        for node, context, bit in iter_bit_contexts(text, depth)
    )


@pytest.mark.parametrize(("depth", "broadcast_rows"), [(2, 1000), (4, 10), (6, 0)])
def test_code_lengths_match_reference_context_tree_weighting(
    spark, set_limit, depth, broadcast_rows
):
    set_limit(MAX_BROADCAST_ROWS, broadcast_rows)
    training_texts = ["abracadabra Abracadabra", "banana bandana\n", "é", "", None]
    rows = make_document_rows(training_texts) + make_document_rows(
        ["abrana", "ZEBRA 😀", "", None], 10
    )
    rows += [rows[1], *make_document_rows(["cadabra"], doc_id=None)]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    actual = collect_dicts(score_code_length(docs, col("doc_id") < 10, depth))
    assert len(actual) == len(rows)
    for row in actual:
        expected_bits = code_length(
            row["text"], [*training_texts, training_texts[1]], depth
        )
        assert row["code_bits"] == pytest.approx(expected_bits, rel=1e-9)
        assert row["bits_per_byte"] == pytest.approx(
            expected_bits / (len((row["text"] or "").encode()) + 1)
        )
        assert row["log10_probability"] == pytest.approx(-expected_bits * math.log10(2))


def test_bits_per_byte_is_near_entropy_for_unseen_text_and_much_higher_for_noise(spark):
    texts = [random_text(n, 500) for n in range(101)] + [
        random_text(0, 500)[::-1].replace("a", "#")
    ]
    scored = score_code_length(
        make_documents_df(spark, make_document_rows(texts)), col("doc_id") < 100
    )
    *_, unseen, noise = collect_column(scored, "bits_per_byte", "doc_id")
    entropy = (1 + 2.5 * math.log2(60)) / 6
    assert entropy < unseen < 1.1 * entropy and noise > 2 * entropy


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = score_code_length(
        make_documents_df(spark, edge_case_documents()), lit(False)
    )
    assert collect_column(scored, "bits_per_byte") == pytest.approx(
        [8] * len(edge_case_documents())
    )


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 100])
def test_unigram_scores_match_reference_counts(spark, set_limit, broadcast_rows):
    set_limit(MAX_BROADCAST_ROWS, broadcast_rows)
    rows = (
        make_document_rows([f"The {random_text(n, n)} the" for n in range(60)])
        + edge_case_documents()
    )
    actual = collect_dicts(
        score_unigrams(
            with_conflicting_columns(make_documents_df(spark, rows)),
            col("doc_id") % 2 == 0,
        )
    )
    training_rows = [
        row for row in rows if row["doc_id"] is not None and row["doc_id"] % 2 == 0
    ]
    counts = Counter(
        token
        for row in training_rows
        for token in [*split_on_whitespace(row["text"]), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert len(actual) == len(rows)
    for row in actual:
        token_counts = [
            counts[token] for token in [*split_on_whitespace(row["text"]), None]
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["train_tokens"] == counts.total()
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts)
        )
