"""Intermediate tables written to shared storage so they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starloom.runtime.session import is_local
from starloom.runtime.settings import MissingSettingsError
from starloom.runtime.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise MissingSettingsError([SHARED_FOLDER_SETTING])
    temp_dir = tempfile.TemporaryDirectory(
        prefix="starloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return `output_dir` if provided, otherwise a unique path under the shared folder."""
    return output_dir or f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the `with` block on exit, so streams do not accumulate it."""
    parent = shared_folder(spark)
    with Storage(spark, parent).staging_folder(parent) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` or application ends."""
    parent = shared_folder(spark)
    folder = _scope_folder.get() or Storage(spark, parent).transient_folder(parent)
    return f"{folder}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back to avoid recomputation.

    Unlike `checkpoint()`, Parquet gives downstream steps column pruning and accurate size
    statistics. The table is deleted when the enclosing `scratch_scope` exits or, without one,
    when the application ends. `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_cols))
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and compute the row count in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]
