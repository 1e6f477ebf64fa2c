import random
from itertools import pairwise

import numpy as np
import pytest

from guildmart.operators.graph import connected_components, page_rank


def reference_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[high] != labels[low] for high, low in edges):
        for high, low in edges:
            labels[high] = labels[low] = min(labels[high], labels[low])
    return {node: component for node, component in labels.items() if node != component}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    shuffled_chain = pairwise(rng.sample(range(1000, 1200), 200))
    star_edges = [(2500, leaf) for leaf in range(2400, 2600)]
    random_edges = [(rng.randrange(-90, 0), rng.randrange(-90, 0)) for _ in range(70)]
    pairs = [
        *pairwise(range(300)),
        *shuffled_chain,
        *star_edges,
        *random_edges,
        *random_edges[:5],
    ]
    edges = [(max(pair), min(pair)) for pair in pairs if pair[0] != pair[1]]
    components_df = connected_components(
        spark.createDataFrame(edges, "high long, low long")
    )
    assert sorted(components_df.collect()) == sorted(
        reference_components(edges).items()
    )


@pytest.mark.parametrize("edge_count", [0, 25])
def test_page_rank_matches_power_iteration_with_dangling_and_isolated_nodes(
    spark, edge_count
):
    num_nodes = 14
    iterations = 7
    damping = 0.85
    rng = random.Random(3)
    edges = {
        (rng.randrange(9), rng.randrange(12)): rng.randint(1, 5)
        for _ in range(edge_count)
    }
    weights = np.zeros((num_nodes, num_nodes))
    for edge, weight in edges.items():
        weights[edge] = weight
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = (1 - damping) / num_nodes + damping * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )

    rows = [(*edge, weight) for edge, weight in edges.items()]
    edges_df = spark.createDataFrame(rows, "source long, target long, weight long")
    ranks = sorted(
        page_rank(
            edges_df, spark.range(num_nodes).toDF("node"), iterations, damping
        ).collect()
    )
    assert [row.score for row in ranks] == pytest.approx(scores, rel=1e-12)
    assert [row.in_weight for row in ranks] == list(weights.sum(axis=0))
    assert [row.out_weight for row in ranks] == list(weights.sum(axis=1))
