"""Tests for hard negative mining, checked against brute-force scoring and sorting of all pairs."""

from itertools import count, islice

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from skyripple.llm.hard_negatives import (
    MiningConfig,
    ScoredPair,
    mine_hard_negatives,
    stream_triplets,
)
from tests.builders import make_df
from tests.llm.builders import with_conflicting_columns


def brute_force_negatives(rows, anchors, mining):
    for anchor in anchors:
        label, vector = rows[anchor]
        scores = {
            n: sum(a * b for a, b in zip(vector, v)) for n, (_, v) in rows.items()
        }
        ranked = sorted(set(rows) - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if rows[n][0] == label][: mining.positives]:
            positive_score = scores[positive]
            in_window = (
                n
                for n in ranked
                if mining.percent * positive_score
                <= 100 * scores[n]
                <= 100 * positive_score
            )
            negatives = [n for n in in_window if rows[n][0] != label][
                : mining.negatives
            ]
            for rank, negative in enumerate(negatives, start=1):
                yield anchor, positive, rank, negative, positive_score, scores[negative]


def table(spark, entries):
    rows = [
        {"id": n, "topic": label, "vector": vector} for n, (label, vector) in entries
    ]
    df = with_conflicting_columns(
        make_df(spark, "id long, topic string, vector array<long>", rows)
    )
    return df.withColumn("label", col("topic"))


@pytest.mark.parametrize(
    ("size", "mining", "part_values"),
    [
        (2, MiningConfig(), 2**22),
        (200, MiningConfig(3, 7, 50), 200),
        (2**30, MiningConfig(40, 2, 100), 2**22),
    ],
    ids=["ties", "small tiles", "huge scores"],
)
def test_triplets_match_brute_force(spark, size, mining, part_values):
    rng = np.random.default_rng(size)
    vectors = rng.integers(-size, size, (300, 6))
    vectors[::3] = vectors[0]
    labels = rng.choice(["a", "b", "c", "d"], 300, p=[0.7, 0.2, 0.09, 0.01]).tolist()
    rows = dict(enumerate(zip(labels, vectors.tolist()), start=-150))
    is_anchor = col("id") % 4 == 0
    result_df = mine_hard_negatives(
        table(spark, rows.items()), is_anchor, mining, part_values
    )
    expected = sorted(brute_force_negatives(rows, range(-148, 150, 4), mining))
    assert expected and sorted(map(tuple, result_df.collect())) == expected


def test_handles_score_window_boundaries_duplicates_and_nulls(spark):
    valid_rows = [
        (0, ("a", [1])),
        (5, ("a", [11, 7])),
        (6, ("a", [])),
        (7, ("a", [-10])),
    ]
    negative_scores = {1: 12, 2: 11, 3: 9, 4: 8, 8: 0, 9: -9, 10: -10}
    valid_rows += [(n, ("b", [score])) for n, score in negative_scores.items()]
    edge_case_rows = [
        valid_rows[1],
        (3, ("b", [10])),
        (20, (None, [11])),
        (21, ("b", None)),
        (None, ("b", [11])),
    ]
    df = table(spark, [*valid_rows, *edge_case_rows, (22, ("b", [11, None]))])
    actual = sorted(
        map(tuple, mine_hard_negatives(df, expr("id IN (0, 20)")).collect())
    )
    assert actual == [(0, 5, 1, 2, 11, 11), (0, 5, 2, 3, 11, 9), (0, 6, 1, 8, 0, 0)]


def test_empty_input_returns_no_rows(spark):
    assert mine_hard_negatives(table(spark, []), lit(True)).count() == 0


def test_stream_triplets_handles_unpruned_negatives():
    rng = np.random.default_rng(0)
    rows = {n: (n % 9 == 0, [int(rng.integers(-3, 12))]) for n in range(1, 40)} | {
        0: (True, [1])
    }
    pairs = [
        ScoredPair(0, vector[0], n, label) for n, (label, vector) in rows.items() if n
    ]
    actual = stream_triplets(
        sorted(pairs, key=lambda pair: (-pair.score, pair.id)), MiningConfig()
    )
    assert sorted(actual) == sorted(brute_force_negatives(rows, [0], MiningConfig()))


def test_stream_triplets_yields_before_consuming_all_anchor_pairs():
    infinite_pairs = (ScoredPair(0, 100, n, is_positive=n == 2) for n in count())
    assert [
        row[3] for row in islice(stream_triplets(infinite_pairs, MiningConfig()), 5)
    ] == [0, 1, 3, 4, 5]
