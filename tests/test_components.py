"""Tests for connected components over an edge list."""

import random

import pytest

from skyripple.operators.components import connected_components
from tests.builders import collect_dicts, make_df


@pytest.mark.parametrize("limit", [10_000, 40])
def test_finds_components_of_path_star_and_cycle_graphs(spark, oversized, limit):
    oversized(limit)
    path = random.Random(1).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((299, n) for n in range(200, 299))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (500, 500), edges[0]]
    random.Random(2).shuffle(edges)
    edges_df = make_df(
        spark, "left long, right long", [{"left": a, "right": b} for a, b in edges]
    )
    expected = {-2: -3, -1: -3} | dict.fromkeys(range(1, 100), 0)
    actual = [
        tuple(row.values())
        for row in collect_dicts(connected_components(edges_df), "node")
    ]
    assert actual == [*expected.items(), *((node, 200) for node in range(201, 300))]
