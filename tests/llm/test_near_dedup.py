"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyripple.llm.lsh_forest import ForestConfig
from skyripple.llm.near_dedup import choose_cheapest_index, find_near_duplicates
from skyripple.llm.prefix_filter import PrefixIndex
from skyripple.llm.shingles import ShingleSimilarity
from skyripple.session import MAX_BROADCAST_ROWS
from tests.builders import make_df
from tests.llm.builders import (
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    random_text,
    split_on_whitespace,
    sorted_tuples,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text):
    words = split_on_whitespace(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(rows):
    shingle_sets = [
        (row["doc_id"], shingles(row["text"]))
        for row in rows
        if row["doc_id"] is not None
    ]
    pairs = combinations(shingle_sets, 2)
    return {
        (a, b) for (a, x), (b, y) in pairs if x and 100 * len(x & y) >= 75 * len(x | y)
    }


def brute_force_near_dedup(rows):
    components = {row["doc_id"]: {row["doc_id"]} for row in rows}
    for a, b in brute_force_similar_pairs(rows):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    for row in rows:
        component_id = min(components[row["doc_id"]])
        dedup_fields = {
            "component_id": component_id,
            "kept": component_id == row["doc_id"],
        }
        yield row | dedup_fields | {"n_shingles": len(shingles(row["text"]))}


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], [random_text(rng.random(), 1)]])
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a cluster of near-duplicates around the similarity threshold, plus many texts sharing one passage."""
    cluster = [
        apply_random_edits(random_text("cloud", 100), n % 7, n) for n in range(300)
    ]
    shared_passage_texts = [
        f"{random_text('passage', 70)} {random_text(n, 5 + n % 60)}" for n in range(200)
    ]
    texts = (
        cluster
        + shared_passage_texts
        + [
            apply_random_edits(text, 1, 1)
            for text in cluster[6::21] + shared_passage_texts[50:60]
        ]
    )
    random.Random(3).shuffle(texts)
    return make_document_rows(texts)


def test_handles_threshold_boundary_transitive_matches_short_texts_and_edge_cases(
    spark,
):
    words, other_words, chain = (random_text(seed, 200).split() for seed in range(3))
    at_threshold = [words[:104], words[:79]]
    just_below = [other_words[:104], other_words[:78]]
    texts = [
        *at_threshold,
        *just_below,
        *(chain[n : n + 100] for n in (40, 20, 0, 10, 30)),
    ]
    texts = [
        *map(" ".join, texts),
        "a B c",
        "A  b\nC",
        "a b c d",
        "é",
        "É",
        "",
        "",
        None,
    ]
    rows = (
        make_document_rows(texts)
        + make_document_rows([texts[0]], doc_id=None)
        + edge_case_documents()
    )
    actual = sorted_tuples(
        find_near_duplicates(with_conflicting_columns(make_documents_df(spark, rows))),
        *RESULT_COLUMNS,
    )
    assert actual == sorted_tuples(list(brute_force_near_dedup(rows)), *RESULT_COLUMNS)
    component_ids = {doc_id: component for doc_id, _, component, _ in actual}
    assert [component_ids[n] for n in range(17)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
        4,
        9,
        9,
        *range(11, 17),
    ]


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 50])
def test_dense_clusters_match_brute_force(spark, set_limit, broadcast_rows):
    set_limit(MAX_BROADCAST_ROWS, broadcast_rows)
    rows = make_near_duplicate_corpus()
    actual = find_near_duplicates(make_documents_df(spark, rows))
    assert sorted_tuples(actual, *RESULT_COLUMNS) == sorted_tuples(
        list(brute_force_near_dedup(rows)), *RESULT_COLUMNS
    )


def test_prefix_index_has_full_recall_and_few_false_positives(spark):
    rows = make_near_duplicate_corpus()
    index = PrefixIndex(
        make_documents_df(spark, rows).select("doc_id", "text"), ShingleSimilarity()
    )
    empty_components = make_df(spark, "node long, component long", [])
    candidates = set(
        sorted_tuples(index.stray_pairs(empty_components), "left", "right")
    )
    similar_pairs = brute_force_similar_pairs(rows)
    assert similar_pairs <= candidates
    assert len(candidates) < 1.5 * len(similar_pairs)


def make_template_pages(count):
    """Return 100-word pages that differ only in ten slots (ten possible values each), and their slot values."""
    words = random_text("template", 100).split()
    slot_values = np.random.default_rng(0).integers(10, size=(count, 10))
    slot_values[1:400:2, 2:] = slot_values[:400:2, 2:]
    pages = (
        [
            f"slot{n // 10}is{page_values[n // 10]}" if n % 10 == 4 else word
            for n, word in enumerate(words)
        ]
        for page_values in slot_values
    )
    return make_document_rows(map(" ".join, pages)), slot_values


def test_index_selection_avoids_quadratic_comparisons_on_template_pages(spark):
    empty_components = make_df(spark, "node long, component long", [])
    comparisons = {}
    for count in (2000, 8000):
        rows, slot_values = make_template_pages(count)
        docs = make_documents_df(spark, rows).select("doc_id", "text").repartition(8)
        exact_index = PrefixIndex(docs, ShingleSimilarity())
        chosen_index = choose_cheapest_index(
            exact_index, docs, empty_components, ShingleSimilarity(), ForestConfig()
        )
        comparisons[count] = exact_index.meetings(
            empty_components
        ), chosen_index.meetings(empty_components)
    assert comparisons[8000][0] > 15 * comparisons[2000][0]
    assert comparisons[8000][1] < 4 * comparisons[2000][1] < comparisons[2000][0]

    # Pages match if they differ in at most two slots, which is just above the similarity threshold.
    first_matches = [
        int(((slot_values != page_values).sum(axis=1) <= 2).argmax())
        for page_values in slot_values
    ]
    component_ids = dict(
        sorted_tuples(find_near_duplicates(docs), "doc_id", "component_id")
    )
    assert all(
        component_ids[n] == component_ids[match_id]
        for n, match_id in enumerate(first_matches)
    )
    assert sum(match_id < n for n, match_id in enumerate(first_matches)) >= 200


def test_lsh_label_collision_rate_matches_theoretical_probability():
    forest = ForestConfig()
    similarity = ShingleSimilarity()
    collision_counts = []
    for seed in range(300):
        words = random_text(seed, 44).split()
        shingle_sets = similarity.shingle_sets(
            pa.array([" ".join(words), " ".join(words[:34])])
        )
        first, second = forest.labels(shingle_sets) >> 16
        collision_counts.append((first == second).sum())
    collision_prob = 0.75**forest.min_depth
    assert np.mean(collision_counts) == pytest.approx(
        forest.trees * collision_prob, rel=0.05
    )
    assert np.var(collision_counts) == pytest.approx(
        forest.trees * collision_prob * (1 - collision_prob), rel=0.25
    )
