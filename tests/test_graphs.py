import random
from itertools import pairwise

import numpy as np

from starloom.operators import graphs
from starloom.sources.tables import create_small_df
from tests.support import assert_rows


def compute_clusters(spark, edges):
    edges_df = create_small_df(spark, edges, "node string, value string")
    return graphs.cluster_by_shared_values(edges_df, "node", "value", "cluster", "size")


def test_long_chain_forms_single_cluster(spark):
    nodes = [f"n{i:04d}" for i in range(1500)]
    edges = [(node, src) for src, dst in pairwise(nodes) for node in (src, dst)]
    assert_rows(
        compute_clusters(spark, edges), [(node, "n0000", 1500) for node in nodes]
    )


def test_clusters_match_brute_force_on_skewed_graph(spark, as_if_large):
    randrange = random.Random(3).randrange
    edges = [(f"n{randrange(400)}", f"v{randrange(400)}") for _ in range(400)]
    edges += [(f"n{i}", "hub") for i in range(380, 600)]
    edges += [("alone", None), ("apart", None), ("", "v1"), *edges[:20]]

    clusters = {node: {node} for node, _ in edges}
    for value in {value for _, value in edges if value is not None}:
        merged = set().union(
            *[clusters[node] for node, node_value in edges if node_value == value]
        )
        clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(cluster), len(cluster)) for node, cluster in clusters.items()
    ]
    assert_rows(compute_clusters(spark, edges), expected)


def test_page_rank_matches_power_iteration_when_hub_edges_are_split(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_SLICE", 3)
    n_nodes = 30
    randrange = random.Random(5).randrange
    weights = np.zeros((n_nodes, n_nodes), dtype=int)
    weights[0, 1:] = 2
    for _ in range(40):
        weights[randrange(1, 20), randrange(n_nodes)] = randrange(1, 5)

    weight_out = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        weight_out > 0, weights / np.maximum(weight_out, 1), 1 / n_nodes
    )
    scores = np.full(n_nodes, 1 / n_nodes)
    for _ in range(7):
        scores = 0.15 / n_nodes + 0.85 * scores @ transition_matrix

    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    ranks_df = graphs.page_rank(
        create_small_df(spark, edges, "source int, target int, weight int"), 7
    )
    expected_columns = [
        scores.tolist(),
        weights.sum(axis=0).tolist(),
        weights.sum(axis=1).tolist(),
    ]
    assert_rows(ranks_df, zip(range(n_nodes), *expected_columns))
