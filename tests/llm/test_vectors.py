import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.forest import RandomProjectionForest
from starloom.llm.jobs import embedding_neighbours, near_duplicate_embeddings
from starloom.llm.neighbours import build_index, find_nearest_neighbours
from starloom.llm.range_join import (
    PivotPartitioner,
    find_similar_vector_groups,
    select_farthest_pivots,
)
from starloom.llm.vectors import l2_normalise
from tests.llm.corpus import embeddings, reference_components
from tests.support import assert_rows, rows_of, run_sql

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 4,
    [1.0, None, 1.0, 1.0],
    [math.nan] * 4,
    [1.0, math.inf, 0.0, 0.0],
    [1.0],
]


def generate_clustered_vectors(
    seed: int, n_vectors: int, dim: int, n_clusters: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n_clusters, dim))[
        rng.integers(n_clusters, size=n_vectors)
    ]
    scales = rng.uniform(0.5, 2, (n_vectors, 1))
    return (
        ((centres + noise * rng.normal(size=centres.shape)) * scales)
        .astype("f4")
        .astype("f8")
    )


def read_stored_vectors(data_dir: str) -> np.ndarray:
    rows = sorted(
        rows_of(run_sql("SELECT vec_id, embedding FROM embeddings", data_dir))
    )
    return np.array([vector for _, vector in rows])


def brute_force_groups(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [(n, int(adjacency[n].sum()), c, c == n) for n, c in components.items()]


def validate_and_compute_recall(
    result_df, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate ranks and scores, and return mean recall@k against the exact neighbours."""
    rows_by_query, n_hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        scores = vectors @ vectors[query_id]
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert len({*ids, query_id}) == k + 1
        assert [row.score for row in rows] == pytest.approx(scores[ids], rel=1e-12)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        scores[query_id] = -np.inf
        n_hits += len(set(ids) & set(np.argsort(-scores)[:k]))
    return n_hits / k / len(query_ids)


@pytest.mark.parametrize(
    "n_pivots, block_size, threshold", [(None, 4096, 0.95), (40, 25, 0.98)]
)
def test_range_join_matches_brute_force(
    spark, as_if_large, n_pivots, block_size, threshold
):
    vectors = generate_clustered_vectors(0, 600, 4, 600, 0)
    vectors = np.vstack(
        [vectors, [vectors[5]] * 300, generate_clustered_vectors(1, 150, 4, 1, 0.1)]
    )
    rows = list(enumerate([*vectors.tolist(), *INVALID_VECTORS, *INVALID_VECTORS]))
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in range(len(vectors), len(rows))
    ]
    result_df = find_similar_vector_groups(
        embeddings(spark, rows), threshold, n_pivots, block_size
    )
    assert_rows(result_df, brute_force_groups(vectors, threshold) + singletons)


def test_threshold_check_uses_double_precision_and_is_scale_invariant(spark):
    def unit_vector(cosine: float, sign: int) -> list[float]:
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    vectors = [
        [1e200, 0.0],
        unit_vector(0.95 + 1e-12, 1),
        unit_vector(0.95 - 1e-12, -1),
        [1e-200, 0.0],
    ]
    result_df = find_similar_vector_groups(
        embeddings(spark, enumerate(vectors), "double")
    )
    assert_rows(
        result_df,
        [(0, 2, 0, True), (1, 2, 0, False), (2, 0, 2, True), (3, 2, 0, False)],
    )


def test_well_separated_clusters_have_low_partition_replication():
    vectors = generate_clustered_vectors(2, 1000, 32, 20, 0.1)
    partitioner = PivotPartitioner(
        select_farthest_pivots(l2_normalise(vectors), 20), 0.95
    )
    assert (
        len(partitioner.assign(pa.array(vectors.tolist())).field("cells").flatten())
        < 1100
    )


def test_grouping_handles_null_ids_duplicate_rows_and_no_valid_rows(spark):
    rows = [(None, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, -0.0])]
    assert_rows(
        find_similar_vector_groups(embeddings(spark, rows)),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )
    assert_rows(
        find_similar_vector_groups(embeddings(spark, [(3, None)])), [(3, 0, 3, True)]
    )
    assert_rows(find_similar_vector_groups(embeddings(spark, [])), [])


def test_stored_embedding_groups_match_brute_force(spark, small_dir):
    expected = brute_force_groups(read_stored_vectors(small_dir), 0.95)
    assert_rows(near_duplicate_embeddings(spark, small_dir), expected)


def test_nearest_leaves_yields_each_leaf_once_starting_with_query_leaves():
    vectors = l2_normalise(generate_clustered_vectors(3, 512, 8, 512, 1))
    forest = RandomProjectionForest(vectors, n_trees=3, depth=4)
    assert np.bincount(forest.leaves_of(vectors).ravel()).tolist() == [32] * 48
    leaf_order = list(forest.nearest_leaves(vectors[0]))
    assert sorted(leaf_order) == list(range(48))
    assert set(leaf_order[:3]) == set(forest.leaves_of(vectors[:1])[0])


def test_clustered_vectors_with_varying_norms_need_few_leaf_probes(spark, as_if_large):
    vectors = generate_clustered_vectors(4, 6000, 24, 60, 0.3)
    df = embeddings(spark, enumerate(vectors.tolist()))
    queries_df = df.where("vec_id % 20 = 0")
    index = build_index(df, k=10, sample_size=2000)
    n_leaves = index.leaves_for_recall(queries_df, 0.96, n_trials=100)
    assert (
        sum(index.leaf_sizes) == 8 * len(vectors)
        and n_leaves < len(index.leaf_sizes) / 8
    )
    result_df = index.search(queries_df, n_leaves, block_size=100)
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, 6000, 20), 10) >= 0.9
    )


def test_breaks_ties_by_lowest_id_and_excludes_invalid_vectors(spark):
    duplicates = [(vec_id, [0.1, 0.2, 0.3, 0.7]) for vec_id in range(500)]
    df = embeddings(
        spark,
        [
            *duplicates,
            duplicates[1],
            (None, [9.0] * 4),
            *enumerate(INVALID_VECTORS, 1000),
        ],
    )
    result_df = find_nearest_neighbours(
        df, df.where("vec_id in (1, 499) or vec_id >= 1000"), k=2
    )
    assert_rows(
        result_df.drop("score"), [(1, 1, 0), (1, 2, 2), (499, 1, 0), (499, 2, 1)]
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = embeddings(
        spark, [(0, [1.0, 0.0]), (1, [-2.0, 0.0]), (2, [0.0, 3.0]), (3, [4.0, 4.0])]
    )
    result_df = find_nearest_neighbours(df, df.where("vec_id = 0"))
    assert_rows(result_df, [(0, 1, 3, 4.0), (0, 2, 2, 0.0), (0, 3, 1, -2.0)])
    for rows in ([(0, [1.0])], []):
        assert_rows(
            find_nearest_neighbours(embeddings(spark, rows), embeddings(spark, rows)),
            [],
        )


def test_recall_on_stored_embeddings(spark, small_dir):
    vectors = read_stored_vectors(small_dir)
    result_df = embedding_neighbours(spark, small_dir)
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, len(vectors), 20), 20)
        >= 0.9
    )
