"""Tests for co-occurrence graphs against a brute-force Python reference implementation."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.ward import create_df_from_columns, collect_sorted_rows
from wardlink.operators.graphs import CoOccurrence, connected_components


@pytest.fixture(scope="module")
def baskets() -> list[list[int]]:
    """Return small baskets drawn from 40 items, large baskets with extra items, an isolated item and an empty basket."""
    rng = random.Random(8)
    small_baskets = [
        sorted(rng.sample(range(40), rng.randint(1, 6))) for _ in range(150)
    ]
    large_baskets = [sorted({*rng.sample(range(46), 25), 50, 51}) for _ in range(4)]
    return [*small_baskets, *large_baskets, [99], []]


@pytest.fixture(scope="module", params=[64, 6], ids=["all-paired", "some-wide"])
def network(request, spark, baskets):
    return CoOccurrence(
        create_df_from_columns(spark, basket=range(len(baskets)), items=baskets),
        request.param,
    )


def count_cooccurrences(baskets) -> Counter:
    return Counter(pair for items in baskets for pair in combinations(items, 2))


@pytest.mark.parametrize(("min_shared", "union_ratio"), [(1, None), (3, 6)])
def test_edges(network, baskets, min_shared, union_ratio):
    item_counts = Counter(item for items in baskets for item in items)
    expected = [
        (a, b, pair_count, item_counts[a], item_counts[b])
        for (a, b), pair_count in count_cooccurrences(baskets).items()
        if pair_count >= min_shared
        and (
            not union_ratio
            or union_ratio * pair_count >= item_counts[a] + item_counts[b] - pair_count
        )
    ]
    assert collect_sorted_rows(network.edges(min_shared, union_ratio)) == sorted(
        expected, key=repr
    )


def test_page_rank(network, baskets):
    weights = {}
    for (a, b), pair_count in count_cooccurrences(baskets).items():
        weights.setdefault(a, {})[b] = weights.setdefault(b, {})[a] = pair_count
    weighted_degree = {item: sum(edges.values()) for item, edges in weights.items()}
    rank = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(6):
        contributions = {
            item: sum(
                rank[neighbor] * weight / weighted_degree[neighbor]
                for neighbor, weight in edges.items()
            )
            for item, edges in weights.items()
        }
        rank = {
            item: 0.2 / len(weights) + 0.8 * contributions[item] for item in weights
        }
    result = {
        item: metrics
        for item, *metrics in collect_sorted_rows(
            network.page_rank(steps=6, damping=0.8)
        )
    }
    assert result == {
        item: pytest.approx([len(weights[item]), weighted_degree[item], rank[item]])
        for item in weights
    }


def test_connected_components_converge_on_long_paths(spark):
    nodes = random.Random(2).sample(range(1000), 700)
    paths = [nodes[:600], nodes[600:698], nodes[698:]]
    a, b = zip(*(edge for path in paths for edge in pairwise(path)))
    components_df = connected_components(create_df_from_columns(spark, a=a, b=b))
    assert collect_sorted_rows(components_df) == sorted(
        ((node, min(path)) for path in paths for node in path), key=repr
    )
