"""Helpers for validating, sampling and normalising embeddings."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, exists, forall, lit, size

from starloom.llm.arrays import ArrowColumn, flatten_lists
from starloom.llm.rows import bounded_sample, deduplicate_by_id


def select_vectors_by_id(embeddings: DataFrame) -> DataFrame:
    """Return `id` and `vector` columns, deduplicated by id."""
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding").toDF(
        "id", "vector"
    )
    return deduplicate_by_id(vectors, "id", "vector")


def _is_valid_vector(vector_col: str) -> Column:
    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component.cast("double")) < float("inf"), lit(False))

    return forall(vector_col, is_finite) & exists(
        vector_col, lambda component: component != 0
    )


def infer_dimension(vectors: DataFrame) -> int:
    """Return the most common length of valid vectors (the largest on a tie), or 1 if none exist."""
    length_counts = (
        vectors.where(_is_valid_vector("vector"))
        .groupBy(size("vector").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(desc("count"), desc("length")).first()
    return most_common.length if most_common else 1


def filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Keep non-zero vectors of the given dimension with no null or non-finite components."""
    return vectors.where((size("vector") == dimension) & _is_valid_vector("vector"))


def vectors_to_matrix(vectors: ArrowColumn, dimension: int) -> np.ndarray:
    """Convert already validated vectors to a float64 matrix with one row per vector."""
    return flatten_lists(vectors)[0].astype(np.float64).reshape(-1, dimension)


def sample_matrix(vectors: DataFrame, dimension: int, limit: int) -> np.ndarray:
    """Collect a deterministic sample of at most `limit` vectors as a matrix."""
    return vectors_to_matrix(
        bounded_sample(vectors, "id", limit).toArrow()["vector"], dimension
    )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summed in order so results are bit-identical in any batch."""
    totals = np.zeros(len(left))
    for products in (left * right).T:
        totals += products
    return totals


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that squaring cannot overflow."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
