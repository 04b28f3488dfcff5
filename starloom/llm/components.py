"""Connected components for graphs with integer node IDs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.llm.arrays import to_numpy
from starloom.llm.execution import Batches, map_batches, materialize_with_cleanup
from starloom.operators.graphs import SmallGraphSolver, connected_components
from starloom.operators.joins import Lookup, attach

# Distributed passes contract the graph to this many edges, a working set of about 100 MB.
MAX_EDGES_IN_TASK = 1_000_000


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label nodes 0..n_nodes-1 of an in-memory graph with the smallest node in their component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = np.maximum(src, dst)[is_unmerged], np.minimum(src, dst)[is_unmerged]
        np.minimum.at(roots, src, dst)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def find_connected_components(
    edges: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Label each `id` linked to another by an edge (a, b) with its `component`'s smallest ID."""
    labels = connected_components(
        edges, SmallGraphSolver(max_edges_in_task, _label_in_single_task)
    )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    node_components = attach(
        labels, [Lookup(components, ["label"], frequency="size")], spread_by="node"
    )
    return materialize_with_cleanup(
        node_components.select(col("node").alias("id"), "component")
    )


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    return map_batches(edges.coalesce(1), _labels, "node long, label long")


def _labels(batches: Batches) -> Batches:
    edges = pa.Table.from_batches(list(batches))
    nodes, endpoint_indices = np.unique(
        [to_numpy(edges["a"]), to_numpy(edges["b"])], return_inverse=True
    )
    roots = local_connected_components(*endpoint_indices.reshape(2, -1), len(nodes))
    yield pa.record_batch({"node": nodes, "label": nodes[roots]})
