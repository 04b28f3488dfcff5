"""Running vectorised Python on the executors, and keeping its results in the shared folder."""

import ctypes
import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from starloom.runtime.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    shared_folder,
)
from starloom.runtime.session import temporary_defaults
from starloom.runtime.storage import Storage

Batches = Iterator[pa.RecordBatch]

# A task's working arrays are a few dozen times as large as the batch that they are made from.
# Arrow's buffers grow by doubling, so the limit leaves room below 4 MB for the row that passes it.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3_500_000
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_prepared_contexts = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Send the package to the executors, and limit Arrow batches unless the session does."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    if spark.sparkContext not in _prepared_contexts:
        parent = shared_folder(spark)
        storage = Storage(spark, parent)
        path = f"{storage.transient_folder(parent)}/starloom-{uuid.uuid4().hex}.zip"
        storage.write_bytes(path, _build_package_archive())
        spark.sparkContext.addPyFile(storage.qualified(path))
        _prepared_contexts.add(spark.sparkContext)


def _build_package_archive() -> bytes:
    package = Path(__file__).parents[1]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return content.getvalue()


def release_worker_memory() -> None:
    """Inside a task, give back to the system the memory that this worker's earlier stages used.

    Python workers are reused, and Arrow and NumPy would each hold on to their own peak for good.
    """
    _release_memory_once(TaskContext.get().stageId())


@lru_cache(maxsize=1)
def _release_memory_once(stage_id: int) -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim_heap := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim_heap(0)


def make_arrow_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Turn a function of Arrow arrays into one of columns.

    `compute` may be a method of a model of bounded size. It is broadcast, so that each Python
    worker unpacks the model once and keeps its caches from one task to the next.
    """
    prepare_session(spark)
    shared = spark.sparkContext.broadcast(compute)

    def apply(*columns: pa.Array) -> pa.Array:
        release_worker_memory()
        return shared.value(*columns)

    apply.__name__ = getattr(compute, "func", compute).__name__
    return arrow_udf(apply, result_type)


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """`mapInArrow` for a function of this package."""
    prepare_session(rows.sparkSession)

    def apply(batches: Batches) -> Batches:
        release_worker_memory()
        return compute(batches)

    apply.__name__ = getattr(compute, "func", compute).__name__
    return rows.mapInArrow(apply, schema)


def sanitise_text(text: Column | str) -> Column:
    """The text with null as empty, and with any bytes that are not UTF-8 replaced."""
    return make_valid_utf8(coalesce(text, lit("")))


def materialize_with_cleanup(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """`materialize`, and free the disk that the shuffles on the way took as soon as it is done."""
    with temporary_defaults(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(rows, {"compression": "zstd", **(options or {})})


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Store what `compute` returns, and remove the tables that it stored on the way."""
    path = scratch_path(spark)
    with scratch_scope(spark), temporary_defaults(spark, SHUFFLE_CLEANUP_CONF):
        rows = compute()
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
