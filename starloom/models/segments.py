"""Cluster vehicles by weight and size."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
)

from starloom.functions.numbers import positive_or_null
from starloom.models.features import feature_vector, repartition_deterministically
from starloom.registry.cleaning import read_registry
from starloom.registry.layout import MEASURES
from starloom.registry.views import vehicles
from starloom.runtime.parallel import map_in_parallel
from starloom.runtime.scratch import materialize_with_metrics

# k-means can converge to a poor local optimum, so run it this many times and keep the best model.
KMEANS_RESTARTS = 4


def assign_segments(
    df: DataFrame, key: str, feature_cols: Sequence[str], n_segments: int
) -> DataFrame:
    """Cluster the rows by their standardised `feature_cols`.

    Returns `key`, segment (1-based) and the row's distance to its segment's centroid.
    """
    stat_exprs = {
        name: struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in feature_cols
    }
    df, metrics = materialize_with_metrics(df, _n_rows=count("*"), **stat_exprs)
    n_rows = metrics.pop("_n_rows")
    if not any(has_variance for _, _, has_variance in metrics.values()):
        return df.select(key, lit(1).alias("segment"), lit(0.0).alias("distance"))
    points = df.select(key, *[_z_score(name, *metrics[name]) for name in feature_cols])
    points = points.withColumn("features", feature_vector(feature_cols))
    model = _fit_best_kmeans(
        repartition_deterministically(points, [key], n_rows), n_segments
    )
    assignments = model.transform(points).withColumn("segment", col("prediction") + 1)
    centroids = assignments.groupBy("segment").agg(
        *[avg(name).alias(f"mean_{name}") for name in feature_cols]
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in feature_cols)
    )
    # Safe to broadcast: `centroids` has at most `n_segments` rows.
    return assignments.join(broadcast(centroids), "segment").select(
        key, "segment", distance.alias("distance")
    )


def _z_score(name: str, mean: float, stddev: float, has_variance: bool) -> Column:
    return ((col(name) - mean) / stddev if has_variance else lit(0.0)).alias(name)


def _fit_best_kmeans(points: DataFrame, n_segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.005).fit(points)

    points.persist()
    try:
        models = map_in_parallel(points.sparkSession, fit, range(KMEANS_RESTARTS))
    finally:
        points.unpersist()
    # Round the costs so floating-point noise from summation order cannot break ties.
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.6g}"))


def specification_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 8
) -> DataFrame:
    """Segment vehicles by their log-transformed weights and sizes.

    Vehicles with a missing, infinite, zero or negative measure are excluded.
    """
    fleet = vehicles(read_registry(spark, data_dir), MEASURES)
    log_measures = [log(positive_or_null(col(name))).alias(name) for name in MEASURES]
    points = fleet.select("placa", *log_measures).dropna()
    return assign_segments(points, "placa", MEASURES, n_segments)
