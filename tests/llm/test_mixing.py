"""Tests for mixing sources according to target weights."""

import math
from itertools import groupby

import numpy as np
import pytest

from skyripple.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    pareto_sample,
    plan_mix,
    allocate_budget,
)
from skyripple.llm.rows import row_key, uniform
from tests.builders import collect_column, collect_dicts, make_df
from tests.llm.builders import (
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    split_on_whitespace,
    sorted_tuples,
    with_conflicting_columns,
)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = [None, "é", "b", "B", "", "😀", "￿", "b"]
    docs = make_documents_df(
        spark, make_document_rows(["x"] * len(names), source=names.__getitem__)
    )
    weights = dict(
        sorted_tuples(assign_cyclic_weights(docs, (1, 2, 3)), "source", "weight")
    )
    assert weights == {"": 1, "B": 2, "b": 3, "é": 1, "￿": 2, "😀": 3, None: 1}


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(1, [0, 30, 300, 223.3333, 446.6667, 0]), (9, [0, 30, 300, 900, 1500, 0])],
)
def test_excess_budget_of_capped_sources_is_redistributed_iteratively(
    spark, budget, targets
):
    # The third source reaches its cap only after receiving the excess from the first two.
    sizes_and_weights = [
        (0, 3.0),
        (10, 3.0),
        (100, 2.0),
        (300, 1.0),
        (500, 2.0),
        (90, 0.0),
    ]
    rows = [
        {"n": n, "source_size": size, "weight": w}
        for n, (size, w) in enumerate(sizes_and_weights)
    ]
    sources = make_df(spark, "n int, source_size long, weight double", rows)
    assert collect_column(
        allocate_budget(sources, budget, 3), "target", "n"
    ) == pytest.approx(targets)


def test_pareto_sample_has_fixed_size_and_target_inclusion_probabilities(spark):
    inclusion_probs = [0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.8, 1.0]
    units = spark.range(8 * 4000).selectExpr(
        "id AS row_key",
        "id DIV 8 AS stratum",
        "4 AS n",
        f"array{tuple(inclusion_probs)}[int(id % 8)] AS inclusion",
    )
    drawn = np.reshape(
        collect_column(pareto_sample(units, ["stratum"]), "drawn", "row_key"), (-1, 8)
    )
    assert set(drawn.sum(axis=1)) == {4}
    assert drawn.mean(axis=0) == pytest.approx(inclusion_probs, abs=0.03)


def test_mix_meets_targets_regardless_of_partitioning(spark):
    sizes = np.random.default_rng(0).lognormal(4, 1, 3000).astype(int)
    rows = make_document_rows(
        ["w " * size for size in sizes], source=lambda n: "aaaaabbcde"[n % 10]
    )
    rows += edge_case_documents()
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    plan = plan_mix(docs, weights)
    plan_rows = collect_dicts(plan)
    assert sorted_tuples(plan_rows, "doc_id", "size") == sorted_tuples(
        [row | {"size": len(split_on_whitespace(row["text"]))} for row in rows],
        "doc_id",
        "size",
    )
    for source in [*"abcde", None]:
        source_rows = [row for row in plan_rows if row["source"] == source]
        rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert source_rows[0]["source_size"] == sum(row["size"] for row in source_rows)
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], rel=0.02
        )
        copies = {row["copies"] for row in source_rows if row["size"]}
        assert all(abs(n - rate) < 1 and n <= 3 for n in copies)
    repartitioned_plan = plan_mix(docs.repartition(3), weights)
    assert sorted_tuples(repartitioned_plan, "doc_id", "taken") == sorted_tuples(
        plan_rows, "doc_id", "taken"
    )
    assert apply_mix(plan).count() == sum(row["copies"] for row in plan_rows)


def reference_copy_counts(rows):
    """Yield (doc_id, copies) for one source: full copies plus a Pareto sample per size class, largest first."""

    def get_size_class(row):
        return -math.floor(2 * math.log2(row["size"]))

    (full_copies, fraction), carry = (
        divmod(rows[0]["target"] / rows[0]["source_size"], 1),
        0,
    )
    for _, class_rows in groupby(sorted(rows, key=get_size_class), get_size_class):
        ids, sizes, draws = np.array(
            [(r["doc_id"], r["size"], r["draw"]) for r in class_rows]
        ).T
        target_size = carry + fraction * sizes.sum()
        weighted_mean_size = sizes @ sizes / sizes.sum()
        n = int(
            np.clip(math.floor(target_size / weighted_mean_size + 0.5), 0, len(ids))
        )
        carry = target_size - min(n * weighted_mean_size, sizes.sum())
        inclusion = np.clip(n * sizes / sizes.sum(), 1e-9, 1)
        sampled_ids = ids[
            np.argsort(draws / (1 - draws) * (1 - inclusion) / inclusion)[:n]
        ]
        yield from ((doc_id, full_copies + (doc_id in sampled_ids)) for doc_id in ids)


def test_copy_counts_match_reference_pareto_sample(spark):
    sizes = 1 + np.random.default_rng(1).lognormal(3, 1, 600).astype(int)
    docs = make_documents_df(
        spark,
        make_document_rows(["w " * n for n in sizes], source=lambda n: "aaabbc"[n % 6]),
    )
    draw = uniform(row_key(content=["text", "source"]))
    rows = collect_dicts(
        plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 2))).withColumn("draw", draw)
    )
    for source in "abc":
        source_rows = [row for row in rows if row["source"] == source]
        assert {row["doc_id"]: row["copies"] for row in source_rows} == dict(
            reference_copy_counts(source_rows)
        )
