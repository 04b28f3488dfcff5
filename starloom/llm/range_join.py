"""Find near-duplicate embeddings with an exact range join on the unit sphere.

A cosine similarity of at least t is a distance of at most r = sqrt(2 - 2t) between unit vectors.
Pivots partition the sphere into Voronoi cells, and a vector's home cell is that of its nearest
pivot. It is also replicated to cells that may contain a vector within r of it. Replication between
any two cells goes in one direction only, so every close pair is compared in exactly one cell, and
cells are joined independently. A large cell is split into tiles, which emit neighbour counts and
spanning edges rather than all pairs.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
)

from starloom.llm.arrays import to_list_array, to_numpy, lengths_to_offsets
from starloom.llm.components import (
    local_connected_components,
    find_connected_components,
)
from starloom.llm.execution import make_arrow_udf, materialize_with_cleanup
from starloom.llm.tiles import compare_in_tiles
from starloom.llm.vectors import (
    vectors_to_matrix,
    infer_dimension,
    l2_normalise,
    inner_products,
    rescale_rows,
    sample_matrix,
    filter_valid_vectors,
    select_vectors_by_id,
)
from starloom.operators.joins import join_lookup

MAX_PIVOTS = 2048
CANDIDATES_PER_PIVOT = 8
COMPONENTS_PER_BLOCK = 2 << 20
ROWS_PER_PRODUCT = 256
# Well above the floating-point error of a distance, so rounding never prunes a matching pair.
SAFETY_MARGIN = 1e-6


class PivotPartitioner:
    """Assigns each vector to its nearest pivot's cell and replicates it to neighbouring cells."""

    def __init__(self, pivots: np.ndarray, threshold: float):
        self._pivots = pivots
        self._between = _pairwise_distances(pivots, pivots)
        self._radius = math.sqrt(2 - 2 * threshold) + SAFETY_MARGIN
        source, target = np.ogrid[: len(pivots), : len(pivots)]
        # Choose the replication direction by parity to balance replicas across cells.
        self._travels = (source != target) & (
            (source < target) == ((source + target) % 2 == 0)
        )

    def assign(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's `home` cell and all its assigned `cells`, including the home cell."""
        points = l2_normalise(vectors_to_matrix(vectors, self._pivots.shape[1]))
        batches = np.array_split(points, 1 + len(points) // ROWS_PER_PRODUCT)
        return pa.concat_arrays([self._assign(batch) for batch in batches])

    def _assign(self, points: np.ndarray) -> pa.Array:
        distances = _pairwise_distances(points, self._pivots)
        home_cells = distances.argmin(axis=1)
        min_distances = distances.min(axis=1, keepdims=True)
        # Triangle inequality: a neighbour y in p's cell has d(x, p) <= r + d(y, p) <= r + d(y, home).
        within_triangle_bound = distances <= min_distances + 2 * self._radius
        # The segment from x to y must also cross the hyperplane bisecting the two pivots.
        near_boundary = (
            distances**2 - min_distances**2
            <= 2 * self._radius * self._between[home_cells]
        )
        is_assigned = within_triangle_bound & near_boundary & self._travels[home_cells]
        is_assigned[np.arange(len(points)), home_cells] = True
        cells = to_list_array(
            np.nonzero(is_assigned)[1], lengths_to_offsets(is_assigned.sum(axis=1))
        )
        return pa.StructArray.from_arrays(
            [pa.array(home_cells), cells], ["home", "cells"]
        )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * left @ right.T))


def select_farthest_pivots(candidates: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select up to `n_pivots` unit vectors by greedy farthest-first traversal."""
    selected = [0]
    max_similarities = candidates @ candidates[0]
    while len(selected) < n_pivots and max_similarities.min() < 1 - SAFETY_MARGIN:
        selected.append(int(max_similarities.argmin()))
        max_similarities = np.maximum(
            max_similarities, candidates @ candidates[selected[-1]]
        )
    return candidates[selected]


def find_similar_vector_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    n_pivots: int | None = None,
    block_size: int = 4096,
) -> DataFrame:
    """Link all vector pairs whose double-precision cosine similarity is at least `threshold`.

    Returns one row per vector: vec_id, n_links (the number of direct neighbours), component_id
    (the smallest id in its connected component) and kept (whether that equals vec_id). Pivots are
    selected from a sample, and their default count grows with the input. They affect performance
    but never the result.

    Identical vectors are linked, and are deduplicated before comparison. A vector has no links if
    it is null or zero, has a null or non-finite element, or does not have the most common
    dimension. Rows with a null id are dropped, and rows are deduplicated by id, keeping the
    maximum vector.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    vectors_df = select_vectors_by_id(embeddings)
    length = infer_dimension(vectors_df)
    distinct_df = materialize_with_cleanup(
        filter_valid_vectors(vectors_df, length)
        .groupBy("vector")
        .agg(F.min("id").alias("id"), count("*").alias("n_copies"))
    )
    n_pivots = min(MAX_PIVOTS, n_pivots or 1 + math.isqrt(distinct_df.count()) // 8)
    candidates = l2_normalise(
        sample_matrix(distinct_df, length, CANDIDATES_PER_PIVOT * n_pivots)
    )
    pivots = (
        select_farthest_pivots(candidates, n_pivots)
        if len(candidates)
        else np.eye(1, length)
    )
    block_size = max(1, min(block_size, COMPONENTS_PER_BLOCK // length))
    edges_df = materialize_with_cleanup(
        _join_cells(distinct_df, pivots, threshold, block_size)
    )

    link_counts_df = edges_df.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components_df = find_connected_components(
        edges_df.select("id", "root").toDF("a", "b")
    )
    duplicates_df = distinct_df.where("n_copies > 1").withColumnRenamed("id", "first")
    canonical_ids_df = join_lookup(
        vectors_df, duplicates_df, ["vector"], spread_by="id"
    ).select(col("id").alias("vec_id"), coalesce("first", "id").alias("id"), "n_copies")
    n_links = coalesce("n_links", lit(0)) + coalesce("n_copies", lit(1)) - 1
    component_id = coalesce("component", "id")
    return join_lookup(
        materialize_with_cleanup(canonical_ids_df),
        link_counts_df.join(components_df, "id"),
        ["id"],
        "vec_id",
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _join_cells(
    distinct_df: DataFrame, pivots: np.ndarray, threshold: float, block_size: int
) -> DataFrame:
    """Return id, n_links and the local component `root` for each linked vector in each tile."""
    partitioner = PivotPartitioner(pivots, threshold)
    result_type = "struct<home: long, cells: array<long>>"
    assign_udf = make_arrow_udf(
        distinct_df.sparkSession, partitioner.assign, result_type
    )
    assigned_df = materialize_with_cleanup(
        distinct_df.withColumn("sent", assign_udf("vector"))
    )
    exploded_df = assigned_df.select(
        "id", "vector", "n_copies", "sent.home", explode("sent.cells").alias("cell")
    ).withColumn("is_visitor", col("cell") != col("home"))
    # At most one row per pivot, so this is small enough to broadcast.
    block_counts_df = exploded_df.groupBy("cell").agg(
        ceil(count_if(~col("is_visitor")) / block_size).alias("left_blocks"),
        ceil(count("*") / block_size).alias("right_blocks"),
    )
    cell_vectors_df = exploded_df.drop("home").join(
        broadcast(materialize_with_cleanup(block_counts_df.where("left_blocks > 0"))),
        "cell",
    )
    home_vectors_df = cell_vectors_df.where(~col("is_visitor"))
    compare_fn = partial(_find_edges_in_tile, threshold, pivots.shape[1])
    return compare_in_tiles(
        home_vectors_df, cell_vectors_df, compare_fn, "id long, n_links long, root long"
    )


class _Side(NamedTuple):
    """The vectors on one side of a tile."""

    ids: np.ndarray
    n_copies: np.ndarray
    exact: np.ndarray
    rough: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, length: int) -> "_Side":
        exact = rescale_rows(vectors_to_matrix(table["vector"], length))
        approx = l2_normalise(exact).astype(np.float32)
        return cls(to_numpy(table["id"]), to_numpy(table["n_copies"]), exact, approx)


def _find_edges_in_tile(
    threshold: float, length: int, residents: pa.Table, everyone: pa.Table
) -> pa.Table:
    """Compute link counts and local component roots for one tile.

    `residents` holds vectors in their home cell, and `everyone` also includes replicas. A pair of
    home vectors is compared in both directions, but a pair with a replica only once, so that
    comparison also increments the replica's count.
    """
    left = _Side.of(residents, length)
    right = _Side.of(everyone, length)
    is_replica = to_numpy(everyone["is_visitor"])
    ids, node_indices = np.unique(
        np.concatenate([left.ids, right.ids]), return_inverse=True
    )
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for batch_start in range(0, len(left.ids), ROWS_PER_PRODUCT):
        rows, columns = _find_similar_pairs(left, right, batch_start, threshold)
        src = node_indices[rows]
        dst = node_indices[len(left.ids) + columns]
        np.add.at(n_links, src, right.n_copies[columns])
        np.add.at(n_links, dst, left.n_copies[rows] * is_replica[columns])
        roots = local_connected_components(roots[src], roots[dst], len(ids))[roots]
    linked = np.flatnonzero((n_links > 0) | (roots != np.arange(len(ids))))
    return pa.table(
        {"id": ids[linked], "n_links": n_links[linked], "root": ids[roots[linked]]}
    )


def _find_similar_pairs(
    left: _Side, right: _Side, batch_start: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of similar pairs for one batch of left rows.

    Similarities are computed in single precision. Pairs within its error bound of the threshold
    are rechecked in double precision.
    """
    length = left.rough.shape[1]
    error_bound = 2 * (length + 4) * np.finfo(np.float32).eps
    similarities = (
        left.rough[batch_start : batch_start + ROWS_PER_PRODUCT] @ right.rough.T
    )
    candidates = np.flatnonzero(similarities >= threshold - error_bound)
    rows, columns = np.divmod(candidates, max(1, len(right.ids)))
    rows += batch_start
    is_linked = left.ids[rows] != right.ids[columns]
    borderline = np.flatnonzero(similarities.take(candidates) < threshold + error_bound)
    for batch in np.array_split(
        borderline, 1 + len(borderline) * length // COMPONENTS_PER_BLOCK
    ):
        if len(batch):
            left_vectors = left.exact[rows[batch]]
            right_vectors = right.exact[columns[batch]]
            norms = np.sqrt(
                inner_products(left_vectors, left_vectors)
                * inner_products(right_vectors, right_vectors)
            )
            is_linked[batch] &= (
                inner_products(left_vectors, right_vectors) / norms >= threshold
            )
    return rows[is_linked], columns[is_linked]
