"""Connected components and PageRank over edge lists."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starloom.operators.joins import Lookup, attach, join_lookup
from starloom.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from starloom.runtime.session import shuffle_partitions

# A node with more outgoing edges than this has them salted across several join keys.
EDGES_PER_SLICE = 100_000


class SmallGraphSolver(NamedTuple):
    """Single-step solver that returns (node, label) for a graph of at most `max_edges` edges."""

    max_edges: int
    label: Callable[[DataFrame], DataFrame]


def connected_components(
    edges: DataFrame, solver: SmallGraphSolver | None = None
) -> DataFrame:
    """Label every node in the edge list (a, b) with its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbours. The graph shrinks by a constant factor
    per iteration, so even a long chain takes a logarithmic number of progressively cheaper
    iterations. If given, `solver` takes over once the remaining graph is small enough.
    """
    mappings = []
    edges, n_edges = materialize_with_count(_normalize_edges(edges, "a", "b"))
    while n_edges:
        if solver and n_edges <= solver.max_edges:
            mappings.append(materialize(solver.label(edges)))
            break
        mapping = materialize(_label_by_min_neighbour(edges, seed=len(mappings)))
        lookups = [Lookup(mapping.toDF(end, f"new_{end}"), [end]) for end in ("a", "b")]
        relabelled = attach(edges, lookups, spread_by=F.hash("a", "b"))
        edges, n_edges = materialize_with_count(
            _normalize_edges(relabelled, "new_a", "new_b")
        )
        mappings.append(mapping)
    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for previous in reversed(mappings):
        resolved = join_lookup(
            previous, labels.toDF("label", "final"), ["label"], spread_by="node"
        )
        labels = resolved.select("node", coalesce("final", "label").alias("label"))
    return labels


def _normalize_edges(edges: DataFrame, endpoint: str, other: str) -> DataFrame:
    endpoints = [
        least(endpoint, other).alias("a"),
        greatest(endpoint, other).alias("b"),
    ]
    return edges.where(col(endpoint) != col(other)).select(*endpoints).distinct()


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(end: str) -> Column:
        return struct(xxhash64(lit(seed), end).alias("rank"), col(end).alias("node"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("label"))


def cluster_by_shared_values(
    links: DataFrame, node: str, shared: str, cluster: str, size: str
) -> DataFrame:
    """Cluster nodes that share a value, directly or transitively. Null values do not link nodes.

    Returns each node with the smallest node in its cluster and the cluster size. Nodes sharing a
    value are linked to the smallest of them rather than pairwise, keeping the edge count linear.
    """
    non_null_links = links.where(col(shared).isNotNull())
    representatives = (
        non_null_links.groupBy(shared)
        .agg(F.min(node).alias("b"), F.max(node).alias("_greatest"))
        .where(col("b") != col("_greatest"))
    )
    edges = join_lookup(non_null_links, representatives, [shared], spread_by=node)
    labels = connected_components(edges.withColumnRenamed(node, "a"))
    nodes = links.select(node).distinct()
    labelled = materialize(
        nodes.join(labels.toDF(node, "label"), node, "left").select(
            node, coalesce("label", node).alias("label")
        )
    )
    clusters = labelled.groupBy("label").agg(
        F.min(node).alias(cluster), count("*").alias(size)
    )
    return join_lookup(labelled, clusters, ["label"], spread_by=node).drop("label")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over edges (source, target, weight), starting from uniform scores.

    Returns node, score, weight_in and weight_out. Dangling nodes (no outgoing edges) distribute
    their score over all nodes. The edges are shuffled once; each iteration shuffles only scores.
    """
    edges, n_edges = materialize_with_count(edges)
    nodes, n_nodes = materialize_with_count(_compute_weighted_degrees(edges))
    if n_nodes == 0:
        return nodes.select("node", lit(0.0).alias("score"), "weight_in", "weight_out")
    n_partitions = min(
        shuffle_partitions(edges.sparkSession), math.ceil(n_edges / EDGES_PER_SLICE)
    )
    links = (
        join_lookup(
            edges.withColumnRenamed("source", "node"),
            nodes,
            ["node"],
            spread_by="target",
        )
        .select(
            "node",
            pmod(xxhash64("target"), col("n_slices")).alias("slice"),
            "target",
            (col("weight") / col("weight_out")).alias("share"),
        )
        .repartition(n_partitions, "node", "slice")
        .sortWithinPartitions("node", "slice")
        .persist()
    )
    try:
        scores, dangling_mass = _checkpoint_scores(
            nodes.withColumn("score", lit(1 / n_nodes))
        )
        for _ in range(iterations):
            base = (1 - damping + damping * dangling_mass) / n_nodes
            scores, dangling_mass = _checkpoint_scores(
                _propagate_scores(scores, links, base, damping)
            )
    finally:
        links.unpersist()
    return scores.select("node", "score", "weight_in", "weight_out")


def _compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot("weight", ["source", "target"], "end", "node")
    is_outgoing = col("end") == "source"
    return endpoints.groupBy("node").agg(
        F.sum(when(is_outgoing, 0).otherwise(col("weight"))).alias("weight_in"),
        F.sum(when(is_outgoing, col("weight")).otherwise(0)).alias("weight_out"),
        ceil(count_if(is_outgoing) / EDGES_PER_SLICE).alias("n_slices"),
    )


def _propagate_scores(
    scores: DataFrame, links: DataFrame, base: float, damping: float
) -> DataFrame:
    salts = explode(sequence(lit(0), col("n_slices") - 1))
    sources = scores.where(col("n_slices") > 0).select(
        "node", "score", salts.alias("slice")
    )
    contributions = links.join(sources, ["node", "slice"]).select(
        col("target").alias("node"),
        (damping * col("score") * col("share")).alias("score"),
    )
    degrees = [
        F.max(name).alias(name) for name in ("weight_in", "weight_out", "n_slices")
    ]
    return (
        scores.withColumn("score", lit(base))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(*degrees, F.sum("score").alias("score"))
    )


def _checkpoint_scores(scores: DataFrame) -> tuple[DataFrame, float]:
    """Truncate the lineage and sum the scores of dangling nodes in the same pass."""
    dangling_mass = F.sum(when(col("n_slices") == 0, col("score")).otherwise(0.0))
    materialized, metrics = materialize_with_metrics(scores, stranded=dangling_mass)
    return materialized, metrics["stranded"]
