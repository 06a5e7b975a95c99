"""Tests for connected components and PageRank against pure Python reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from metricboard.operators.graph import connected_components, page_rank
from tests.samples import make_df


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(1200, leaf) for leaf in range(1000, 1400)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(130)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *chain_edges[:5], (5000, 5000)]

    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        sorted(
            connected_components(make_df(spark, edges, "one int, other int")).collect()
        )
        == expected
    )


def test_page_rank_with_weighted_edges_and_dangling_node(spark):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "c", 1),
        ("c", "a", 2),
        ("c", "end", 2),
        ("start", "a", 5),
    ]
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(["a", "b", "c", "start", "end"], 1 / 5)
    for _ in range(7):
        incoming_scores = Counter()
        for source, target, weight in edges:
            incoming_scores[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / 5 + 0.85 * (incoming_scores[node] + scores["end"] / 5)
            for node in scores
        }

    ranked_df = page_rank(
        make_df(spark, edges, "source string, target string, weight bigint"),
        iterations=7,
    )
    assert dict(ranked_df.collect()) == pytest.approx(scores, rel=1e-12)


def test_empty_graph_returns_no_rows(spark):
    assert connected_components(make_df(spark, [], "one int, other int")).isEmpty()
    assert page_rank(
        make_df(spark, [], "source string, target string, weight bigint"), iterations=2
    ).isEmpty()
