"""Compare the iterative and pairwise operators with brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tests.support import assert_same_rows, make_df, rows_of
from vendamart.operators import pairs
from vendamart.operators.components import connected_components
from vendamart.operators.geometric_median import geometric_medians


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_frequent_pairs_match_brute_force_counts(spark, monkeypatch, min_shared):
    monkeypatch.setattr(pairs, "BLOCK_MEMBERS", 8)
    rng = random.Random(min_shared)
    sizes = [50, 50, 35, 20, *rng.choices(range(1, 7), k=250)]
    groups = [sorted(rng.sample(range(60), size)) for size in sizes]
    pair_counts = Counter(
        pair for group in groups for pair in itertools.combinations(group, 2)
    )
    memberships = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    pairs_df = pairs.find_frequent_pairs(
        make_df(spark, "group int, member int", *memberships), min_shared
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    ]
    assert expected
    assert_same_rows(rows_of(pairs_df), expected)


def test_large_groups_are_probed_without_enumerating_pairs(spark):
    # Enumerating all pairs in either large group would produce 20 billion rows.
    large_groups_df = spark.range(200_000).selectExpr(
        "explode(array(1, 2)) AS group", "id AS member"
    )
    small_groups_df = make_df(
        spark, "group int, member bigint", (3, 7), (3, 8), (4, 8), (4, -1)
    )
    assert rows_of(
        pairs.find_frequent_pairs(large_groups_df.union(small_groups_df), 3)
    ) == [(7, 8, 3)]


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    edges = [
        *itertools.pairwise(rng.sample(range(300), 300)),
        *[(1999, spoke) for spoke in range(1000, 1999)],
        *[(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)],
    ]
    edges = [(a, b) for a, b in edges if a != b]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(make_df(spark, "a int, b int", *edges))
    assert_same_rows(
        rows_of(components_df),
        [(node, min(component)) for node, component in component_by_node.items()],
    )


def find_min_total_distance(points: np.ndarray) -> float:
    """Minimize total distance by nested ternary search; convexity guarantees the global minimum."""

    def minimize(cost, low, high):
        for _ in range(60):
            left = low + (high - low) / 3
            right = high - (high - low) / 3
            low, high = (low, right) if cost(left) < cost(right) else (left, high)
        return cost(low)

    def minimize_over_y(center_x):
        return minimize(
            lambda center_y: np.hypot(x - center_x, y - center_y).sum(),
            y.min(),
            y.max(),
        )

    x, y = points.T
    return minimize(minimize_over_y, x.min(), x.max())


def test_geometric_medians_minimize_total_distance_within_tolerance(spark):
    rng = np.random.default_rng(4)

    def sample_points(count, center, stddev):
        return rng.normal(center, stddev, (count, 2))

    groups = {
        "single": np.array([[-23.5, -46.6]]),
        "two": np.array([[0.0, 0.0], [3.0, 4.0]]),
        "on a point": np.array([[0.0, 0.0], [1.0, 0.01], [-1.0, 0.01]]),
        "barely on a point": np.array([[0.0, 0.0], [0.5, 0.8661], [0.5, -0.8661]]),
        "mean on a point": np.array([[0, 0], [3, 0], [-1, 0.1], [-1, 0], [-1, -0.1]]),
        "in a row": np.column_stack([np.arange(201.0) ** 2 / 1e3, np.zeros(201)]),
        "minute": sample_points(5, -46.6, 1e-8),
        "with strays": np.vstack(
            [sample_points(20, -23, 0.01), [[0.0, 0.0], [80.0, 170.0]]]
        ),
        "split": np.vstack([sample_points(900, -23, 0.01), sample_points(60, 10, 30)]),
        "split in near halves": np.vstack(
            [sample_points(251, -23, 0.01), sample_points(249, -3, 0.01)]
        ),
    }
    rows = [(name, x, y) for name, points in groups.items() for x, y in points.tolist()]
    medians = rows_of(
        geometric_medians(make_df(spark, "group string, x double, y double", *rows), 64)
    )
    assert len(medians) == len(groups)
    for name, count, x, y, total_distance in medians:
        points = groups[name]
        assert count == len(points)
        assert total_distance == pytest.approx(
            np.hypot(*(points - [x, y]).T).sum(), rel=1e-6
        ), name
        assert total_distance <= 1.001 * find_min_total_distance(points), name
