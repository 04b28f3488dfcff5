"""Spark session defaults. These affect performance only, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that cannot change after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only when not already set by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above this size the JVM would interpret generated code instead of JIT-compiling it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# For full-row copies: zstd output is a third smaller than snappy, and concurrent writers avoid
# the sort and spill that would otherwise precede a partitioned or bucketed write.
WRITE_DEFAULTS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

# Adaptive query execution (AQE) coalesces small shuffle partitions but does not split large ones.
MIN_CLUSTER_PARTITIONS = 2000
# A micro-batch is a fraction of a table, so using as many partitions would hurt shuffle compression.
MIN_BATCH_PARTITIONS = 200
# State store partitions are never coalesced, and each task reports a metric for every partition:
# 2,000 partitions send 700 MB to the driver per micro-batch, regardless of row count.
MIN_STATE_PARTITIONS = 32
MAX_STATE_PARTITIONS = 400


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("starloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_missing_defaults(spark, {**SQL_DEFAULTS, **partition_defaults(spark)})
    return spark


def partition_defaults(
    spark: SparkSession, min_partitions: int = MIN_CLUSTER_PARTITIONS
) -> dict[str, str]:
    """Return shuffle and file-listing parallelism settings sized for the session.

    Spark's own defaults are 200 and 10,000 tasks, respectively.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores if is_local(spark) else max(min_partitions, 4 * n_cores)
    return {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_partitions),
    }


def default_state_partitions(spark: SparkSession) -> int:
    """Return two state partitions per core, within bounds and at most `shuffle_partitions`."""
    target_partitions = max(
        MIN_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism
    )
    return min(target_partitions, MAX_STATE_PARTITIONS, shuffle_partitions(spark))


def _apply_missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults to unset SQL settings for the duration of a `with` block."""
    applied_keys = _apply_missing_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings in a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
