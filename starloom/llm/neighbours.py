"""Distributed approximate nearest neighbours by inner product, using a `RandomProjectionForest`.

The trees are built from a bounded sample and broadcast. Every vector is assigned to one leaf per
tree. Each query is routed only to the leaves it selects from the forest's priority queue, where
candidates are scored exactly; large leaves are split into tiles. The number of leaves to probe
depends on the data, so it is calibrated against brute-force search rather than fixed.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    posexplode,
    row_number,
    sort_array,
)

from starloom.llm.arrays import (
    to_list_array,
    to_numpy,
    lengths_to_offsets,
    concat_ranges,
)
from starloom.llm.execution import (
    Batches,
    make_arrow_udf,
    map_batches,
    materialize_with_cleanup,
)
from starloom.llm.forest import RandomProjectionForest
from starloom.llm.rows import bounded_sample
from starloom.llm.tiles import compare_in_tiles
from starloom.llm.vectors import (
    vectors_to_matrix,
    infer_dimension,
    inner_products,
    sample_matrix,
    filter_valid_vectors,
    select_vectors_by_id,
)

log = logging.getLogger(__name__)

# Bound the size of the sample, and therefore of the broadcast forest, for any vector dimension.
MAX_SAMPLE_COMPONENTS = 8 << 20
MIN_SAMPLE_PER_LEAF = 8
COMPONENTS_PER_BLOCK = 2 << 20
SCORES_PER_PRODUCT = 1 << 20
# Scores are negated so that an ascending sort puts the nearest first and breaks ties by id.
TOP_K_SCHEMA = "query_id long, best array<struct<negated: double, vec_id: long>>"


@dataclass(frozen=True)
class ForestIndex:
    """Index for top-`k` search over `entries` (id, vector, leaves), backed by a forest."""

    forest: RandomProjectionForest
    entries: DataFrame
    leaf_sizes: list[int]
    k: int

    def search(
        self, queries: DataFrame, n_leaves: int, block_size: int = 8192
    ) -> DataFrame:
        """Search `n_leaves` leaves for each query, or more if they hold too few candidates.

        Returns query_id, rank (1-based), vec_id and score, the exact inner product.
        """
        select_leaves = partial(
            _leaves_to_search, self.forest, self.leaf_sizes, n_leaves, self.k + 1
        )
        leaves = make_arrow_udf(queries.sparkSession, select_leaves, "array<long>")(
            "vector"
        )
        routed_queries = materialize_with_cleanup(
            self._usable(queries).withColumn("leaves", leaves)
        )
        probes, candidates = (
            side.select("id", "vector", explode("leaves").alias("cell"))
            for side in (routed_queries, self.entries)
        )
        block_size = max(1, min(block_size, COMPONENTS_PER_BLOCK // self.forest.length))
        n_blocks = ceil(count("*") / block_size)
        # One row per leaf, so this is small enough to broadcast.
        block_counts = materialize_with_cleanup(
            probes.groupBy("cell")
            .agg(n_blocks.alias("left_blocks"))
            .join(
                candidates.groupBy("cell").agg(n_blocks.alias("right_blocks")), "cell"
            )
        )
        tile_results = compare_in_tiles(
            probes.join(broadcast(block_counts), "cell"),
            candidates.join(broadcast(block_counts), "cell"),
            partial(_top_k_candidates, self.k, self.forest.length),
            TOP_K_SCHEMA,
        )
        # A candidate appears at most once per tree, so the first k * n_trees hits cover the top k.
        sorted_hits = sort_array(flatten(collect_list("best")))
        top_hits = F.slice(sorted_hits, 1, self.k * self.forest.n_trees)
        top_k = F.slice(array_distinct(top_hits), 1, self.k)
        return (
            tile_results.groupBy("query_id")
            .agg(top_k.alias("best"))
            .select("query_id", posexplode("best").alias("place", "hit"))
            .select(
                "query_id",
                (col("place") + 1).alias("rank"),
                "hit.vec_id",
                (0.0 - col("hit.negated")).alias("score"),
            )
        )

    def leaves_for_recall(
        self, queries: DataFrame, recall: float, n_trials: int = 256
    ) -> int:
        """Estimate the number of leaves to probe to reach the target `recall`.

        The ground truth comes from a brute-force search for a sample of `n_trials` queries.
        """
        sample_queries = bounded_sample(
            self._usable(queries), "id", n_trials, seed=1
        ).toArrow()
        scan = partial(_scan, self.k, self.forest.length, sample_queries)
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("negated", "vec_id")
        )
        ground_truth = (
            map_batches(self.entries.select("id", "vector"), scan, TOP_K_SCHEMA)
            .select("query_id", inline("best"))
            .withColumn("place", rank)
            .where(col("place") <= self.k)
            .select("query_id", col("vec_id").alias("id"))
        )
        neighbours_by_query = self.entries.join(broadcast(ground_truth), "id").groupBy(
            "query_id"
        )
        query_vectors = vectors_to_matrix(sample_queries["vector"], self.forest.length)
        vectors_by_id = dict(zip(sample_queries["id"].to_pylist(), query_vectors))
        probes_needed = [1]
        for query_id, leaves in neighbours_by_query.agg(
            collect_list("leaves")
        ).collect():
            leaf_ranks = (
                np.argsort(list(self.forest.nearest_leaves(vectors_by_id[query_id])))
                + 1
            )
            probes_needed += leaf_ranks[leaves].min(axis=1).tolist()
        n_leaves = int(np.quantile(probes_needed, recall, method="higher"))
        measured_recall = np.mean(np.array(probes_needed) <= n_leaves)
        log.info(
            "%d of %d leaves give a recall of %.3f",
            n_leaves,
            len(self.leaf_sizes),
            measured_recall,
        )
        return n_leaves

    def _usable(self, queries: DataFrame) -> DataFrame:
        return filter_valid_vectors(select_vectors_by_id(queries), self.forest.length)


def build_index(
    embeddings: DataFrame, k: int, n_trees: int = 8, sample_size: int = 65_536
) -> ForestIndex:
    """Build a forest from at most `sample_size` vectors and assign all vectors to its leaves.

    Only the k + 1 smallest ids are indexed for identical vectors. Ties go to the smaller id, so the
    others could never be returned.
    """
    vectors = select_vectors_by_id(embeddings)
    length = infer_dimension(vectors)
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = (
        filter_valid_vectors(vectors, length)
        .withColumn("place", duplicate_rank)
        .where(col("place") <= k + 1)
    )
    candidates = materialize_with_cleanup(candidates.drop("place"))
    sample = sample_matrix(
        candidates, length, min(sample_size, MAX_SAMPLE_COMPONENTS // length)
    )
    n_leaves = min(math.sqrt(candidates.count()) / 2, len(sample) / MIN_SAMPLE_PER_LEAF)
    forest = RandomProjectionForest(
        sample, n_trees, depth=round(math.log2(max(1, n_leaves)))
    )
    assign_leaves_udf = make_arrow_udf(
        embeddings.sparkSession, partial(_assign_leaves, forest), "array<long>"
    )
    entries = materialize_with_cleanup(
        candidates.withColumn("leaves", assign_leaves_udf("vector"))
    )
    leaf_assignments = entries.select(explode("leaves").alias("leaf"))
    counts_by_leaf = dict(leaf_assignments.groupBy("leaf").count().collect())
    leaf_sizes = [
        counts_by_leaf.get(leaf, 0) for leaf in range(len(forest.tree_of_leaf))
    ]
    return ForestIndex(forest, entries, leaf_sizes, k)


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Find each query's approximate top `k` vectors by inner product, at the target `recall`.

    Returns query_id, rank (1-based), vec_id and score. Ties go to the smaller vec_id, and a query
    never matches its own id. If there are fewer than `k` candidates, all are returned. Vectors and
    queries are skipped if they are null or zero, have a null or non-finite component, or do not
    have the embeddings' most common dimension. Rows with a null id are dropped, and rows are
    deduplicated by id, keeping the maximum vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index = build_index(embeddings, k)
    return index.search(queries, index.leaves_for_recall(queries, recall))


def _assign_leaves(forest: RandomProjectionForest, vectors: pa.Array) -> pa.Array:
    leaves = forest.leaves_of(vectors_to_matrix(vectors, forest.length))
    return to_list_array(leaves.ravel(), forest.n_trees * np.arange(len(vectors) + 1))


def _leaves_to_search(
    forest: RandomProjectionForest,
    leaf_sizes: list[int],
    n_leaves: int,
    min_rows: int,
    queries: pa.Array,
) -> pa.Array:
    """Select `n_leaves` leaves per query, or more if needed to cover `min_rows` candidates.

    Leaves of the same tree are disjoint, so a tree's row count is a lower bound on the number of
    distinct candidates.
    """
    leaves_per_query = []
    for query in vectors_to_matrix(queries, forest.length):
        selected_leaves = []
        rows_by_tree = [0] * forest.n_trees
        for leaf in forest.nearest_leaves(query):
            selected_leaves.append(leaf)
            rows_by_tree[forest.tree_of_leaf[leaf]] += leaf_sizes[leaf]
            if len(selected_leaves) >= n_leaves and max(rows_by_tree) >= min_rows:
                break
        leaves_per_query.append(np.array(selected_leaves, np.int64))
    return pa.array(leaves_per_query, pa.list_(pa.int64()))


def _scan(k: int, length: int, queries: pa.Table, batches: Batches) -> Batches:
    for batch in batches:
        yield from _top_k_candidates(k, length, queries, pa.table(batch)).to_batches()


def _top_k_candidates(
    k: int, length: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    candidates = candidates.sort_by("id")
    ids = to_numpy(candidates["id"])
    vectors = vectors_to_matrix(candidates["vector"], length)
    batch_size = max(1, SCORES_PER_PRODUCT // max(len(ids), k * length))
    batch_results = [
        _top_k_for_queries(k, queries.slice(start, batch_size), ids, vectors)
        for start in range(0, max(1, len(queries)), batch_size)
    ]
    return pa.table(
        {"query_id": queries["id"], "best": pa.concat_arrays(batch_results)}
    )


def _top_k_for_queries(
    k: int, queries: pa.Table, ids: np.ndarray, vectors: np.ndarray
) -> pa.Array:
    """Shortlist candidates with a matrix product, then rescore them and return each query's top k.

    The product's rounding error depends on its shape, so the shortlist cutoff includes a tolerance.
    """
    length = vectors.shape[1]
    query_vectors = vectors_to_matrix(queries["vector"], length)
    is_candidate = to_numpy(queries["id"])[:, None] != ids
    if len(ids) > k + 1:
        approx_scores = query_vectors @ vectors.T
        score_bound = np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
        cutoff = (
            np.partition(approx_scores, -k - 1, axis=1)[:, -k - 1]
            - score_bound * length * 2.0**-50
        )
        is_candidate &= ~(approx_scores < cutoff[:, None])
    rows, columns = np.nonzero(is_candidate)
    pair_batches = np.array_split(
        np.arange(len(rows)), 1 + len(rows) * length // (1 << 17)
    )
    scores = [
        inner_products(query_vectors[rows[batch]], vectors[columns[batch]])
        for batch in pair_batches
    ]
    negated_scores = 0.0 - np.concatenate(scores)
    n_candidates = np.bincount(rows, minlength=len(query_vectors))
    n_hits = np.minimum(n_candidates, k)
    top_k = np.lexsort((negated_scores, rows))[
        concat_ranges(lengths_to_offsets(n_candidates)[:-1], n_hits)
    ]
    hits = pa.StructArray.from_arrays(
        [negated_scores[top_k], ids[columns[top_k]]], ["negated", "vec_id"]
    )
    return to_list_array(hits, lengths_to_offsets(n_hits))
