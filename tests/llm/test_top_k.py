"""Tests for top-k search, checked against brute-force scoring of all pairs."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from skyripple.llm.block_index import BlockIndex
from skyripple.llm.top_k import ShardedIndex, top_k
from skyripple.llm.vectors import quantize
from tests.builders import INF, NAN, collect_column, make_df
from tests.llm.builders import sorted_tuples, with_conflicting_columns

RESULT_COLUMNS = ("query_id", "rank", "id", "score")


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        top_ids = sorted(set(vectors) - {query_id}, key=lambda n: (-scores[n], n))[:k]
        yield from (
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        )


def table(spark, id_vector_pairs):
    return make_df(
        spark,
        "id long, vector array<long>",
        [{"id": n, "vector": v} for n, v in id_vector_pairs],
    )


@pytest.mark.parametrize(
    ("size", "part_values"), [(2, 2**22), (200, 300), (2**29, 2**22)]
)
def test_results_are_exact_with_ties_small_shards_and_large_scores(
    spark, size, part_values
):
    vectors = dict(
        enumerate(np.random.default_rng(size).integers(-size, size, (200, 6)).tolist())
    )
    vectors_df = with_conflicting_columns(table(spark, vectors.items()))
    result_df = top_k(
        vectors_df.where("id % 3 = 0"),
        vectors_df,
        k=5,
        block_size=64,
        part_values=part_values,
    )
    assert sorted(sorted_tuples(result_df, *RESULT_COLUMNS)) == list(
        brute_force_top_k(vectors, range(0, 200, 3), 5)
    )


def test_handles_ragged_duplicate_and_null_vectors(spark):
    valid = {-1: [1, 2], 2: [3], 3: [], 4: [1, 2, 9]}
    vectors_df = table(
        spark, [*valid.items(), (2, [3]), (2, [4]), (5, None), (6, [None]), (None, [9])]
    )
    assert sorted(
        sorted_tuples(top_k(vectors_df, vectors_df), *RESULT_COLUMNS)
    ) == list(brute_force_top_k(valid, valid, 5))


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.999], [], None, [1.0, None], [NAN], [-INF], [1e7]]
    vectors_df = make_df(spark, "x array<float>", [{"x": vector} for vector in vectors])
    quantized = collect_column(vectors_df.select(quantize("x").alias("q")), "q")
    assert quantized == [[128, -1, 255], [], None, None, None, None, [2_560_000_000]]


def test_large_vectors_raise_only_on_actual_overflow(spark):
    vectors = {0: [256, 0], 1: [2_560_000_000, 0], 2: [9, 2**62]}
    vectors_df = table(spark, vectors.items())
    assert sorted(
        sorted_tuples(top_k(vectors_df, vectors_df), *RESULT_COLUMNS)
    ) == list(brute_force_top_k(vectors, vectors, 5))
    index = BlockIndex(np.arange(3), np.array(list(vectors.values())), block_size=2)
    for sign in (1, -1):
        with pytest.raises(OverflowError):
            index.search(np.array([7]), np.array([[0, 3 * sign]]), k=5)
    with pytest.raises(PySparkException, match="does not fit a long"):
        spark.sql("SELECT array(1e30D) AS x").select(quantize("x")).collect()


def test_clustered_query_fanout_stays_low_as_shard_count_grows(spark):
    fanout, rng = {}, np.random.default_rng(0)
    for n in (4_000, 16_000):
        centroids = rng.choice([-100, 100], (n // 250, 32))
        vectors = centroids[rng.integers(len(centroids), size=n)] + rng.integers(
            -3, 3, (n, 32)
        )
        vectors_df = table(spark, enumerate(vectors.tolist()))
        index = ShardedIndex(vectors_df, part_values=32_000)
        scores = vectors[:200] @ vectors.T - 10**9 * np.eye(200, n, dtype=int)
        thresholds = np.sort(scores)[:, -5].tolist()
        query_rows = [
            {"id": q, "vector": vectors[q], "floor": threshold}
            for q, threshold in enumerate(thresholds)
        ]
        queries_df = make_df(
            spark, "id long, vector array<long>, floor long", query_rows
        )
        fanout[index.n_shards] = index.routes(queries_df).count() / 200
    assert fanout[32] < 2 * fanout[8] and fanout[32] < 8
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :5].ravel().tolist()
    assert (
        collect_column(index.search(queries_df), "id", "query_id", "rank")
        == expected_ids
    )
    assert 0 < index.blocks_scored.value < 0.05 * 200 * 500


@pytest.mark.parametrize(("noise", "most_scored"), [(3, 0.15), (1, 0.15), (500, 1)])
def test_pruning_skips_most_blocks_of_clustered_vectors_without_changing_results(
    noise, most_scored
):
    rng = np.random.default_rng(0)
    centroids = rng.choice([-100, 100], (40, 16))
    vectors = centroids[rng.integers(40, size=4000)] + rng.integers(
        -noise, noise, (4000, 16)
    )
    index = BlockIndex(np.arange(4000), vectors, block_size=8)
    actual = index.search(np.arange(20), vectors[:20], k=5)
    expected = brute_force_top_k(dict(enumerate(vectors.tolist())), range(20), 5)
    assert list(zip(*actual.to_pydict().values())) == [
        (query_id, n, s) for query_id, _, n, s in expected
    ]
    assert index.blocks_scored <= most_scored * 20 * 500
