"""A forest of random-projection trees for inner-product search.

Vectors are augmented with an extra coordinate so that all have the same norm (Bachrach et al.,
2014). This reduces maximum inner-product search to nearest-neighbour search for a normalised query.
"""

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

from starloom.llm.vectors import l2_normalise

SPLIT_ATTEMPTS = 5


class RandomProjectionForest:
    """Random-projection trees built from a sample of vectors.

    Each node projects its points onto the line through two of them and splits at the median.
    Nodes and leaves are numbered across the whole forest; a reference to leaf i is encoded as ~i.
    """

    def __init__(self, sample: np.ndarray, n_trees: int, depth: int, seed: int = 0):
        self.length = sample.shape[1]
        self.n_trees = n_trees
        self._scale = np.abs(sample).max(initial=np.finfo(float).tiny)
        self._scale *= np.linalg.norm(sample / self._scale, axis=1).max(initial=1)
        points = self._lifted(sample)
        rng = np.random.default_rng(seed)
        normals = []
        thresholds = []
        self._children = []
        tree_of_leaf = []

        def build_subtree(
            node_points: np.ndarray, tree: int, remaining_depth: int
        ) -> int:
            split = _random_split(node_points, rng) if remaining_depth else None
            if split is None:
                tree_of_leaf.append(tree)
                return ~(len(tree_of_leaf) - 1)
            normal, threshold, is_above = split
            children = [
                build_subtree(node_points[mask], tree, remaining_depth - 1)
                for mask in (~is_above, is_above)
            ]
            normals.append(normal)
            thresholds.append(threshold)
            self._children.append(children)
            return len(thresholds) - 1

        self._roots = [build_subtree(points, tree, depth) for tree in range(n_trees)]
        self._normals = np.array(normals, np.float32).reshape(-1, self.length + 1)
        self._cuts = np.array(thresholds, np.float32)
        self.tree_of_leaf = tree_of_leaf

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors onto the unit sphere by scaling them and appending a coordinate.

        Norms above the sample maximum are clipped, preserving the vector's direction.
        """
        unit_vectors = l2_normalise(vectors)
        norms = (vectors * unit_vectors).sum(axis=1, keepdims=True)
        scaled_norms = np.minimum(norms, self._scale) / self._scale
        return np.hstack(
            [unit_vectors * scaled_norms, np.sqrt(1 - scaled_norms**2)]
        ).astype(np.float32)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf assignments as a matrix of shape (n_vectors, n_trees)."""
        points = self._lifted(vectors)
        children = np.array(self._children)
        nodes_by_tree = np.tile(np.array(self._roots)[:, None], len(points))
        for nodes in nodes_by_tree:
            while len(rows := np.flatnonzero(nodes >= 0)):
                active_nodes = nodes[rows]
                is_above = (
                    np.einsum("ij,ij->i", points[rows], self._normals[active_nodes])
                    > self._cuts[active_nodes]
                )
                nodes[rows] = children[active_nodes, is_above.astype(np.intp)]
        return ~nodes_by_tree.T

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order, using a shared priority queue.

        A branch's cost is the sum of squared distances from the query to the hyperplanes crossed
        to reach it.
        """
        point = np.append(l2_normalise(query[None]), 0).astype(np.float32)
        margins = memoryview(self._normals @ point - self._cuts)
        queue = [(0.0, root) for root in sorted(self._roots)]
        while queue:
            cost, node = heappop(queue)
            while node >= 0:
                margin, (below, above) = margins[node], self._children[node]
                node, far_child = (above, below) if margin > 0 else (below, above)
                heappush(queue, (cost + margin * margin, far_child))
            yield ~node


def _random_split(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Split points at the median of a random projection.

    Returns the unit normal, the threshold and a mask of the points above it, or None if no attempt
    separates the points.
    """
    for _ in range(SPLIT_ATTEMPTS if len(points) > 1 else 0):
        point_a, point_b = points[rng.choice(len(points), 2, replace=False)]
        normal = (point_a - point_b) / (np.linalg.norm(point_a - point_b) or 1)
        projections = points @ normal
        threshold = float(np.median(projections))
        if (is_above := projections > threshold).any():
            return normal, threshold, is_above
    return None
