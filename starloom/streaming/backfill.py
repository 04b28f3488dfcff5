"""Backfill a streaming job by replaying the full history from a stored table."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from starloom.registry.cleaning import read_registry
from starloom.registry.layout import ROW_ID, WAREHOUSE_NAMES, raw_schema
from starloom.runtime.session import WRITE_DEFAULTS, temporary_defaults
from starloom.runtime.storage import Storage
from starloom.sources.files import arrival_options
from starloom.sources.tables import table_path
from starloom.streaming.job import StreamJob

BACKFILL_CHUNKS = 3


def read_registry_stream(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw registry rows from Parquet files arriving in `folder`, which may be a glob."""
    options = arrival_options(max_files_per_batch)
    return spark.readStream.schema(raw_schema()).options(**options).parquet(folder)


def land_in_chunks(
    df: DataFrame, id_col: str, landing_dir: str, n_chunks: int = BACKFILL_CHUNKS
) -> Iterator[str]:
    """Publish `df` to `landing_dir` one chunk at a time, yielding each chunk's path.

    Rows are hash-partitioned by `id_col`. Chunks published by an earlier call are left unchanged.
    """
    storage = Storage(df.sparkSession, landing_dir)
    with storage.staging_folder(landing_dir) as staging_dir:
        chunk_expr = pmod(xxhash64(id_col), lit(n_chunks))
        with temporary_defaults(df.sparkSession, WRITE_DEFAULTS):
            df.withColumn("share", chunk_expr).write.partitionBy("share").parquet(
                staging_dir
            )
        for chunk_id in range(n_chunks):
            staged_path, target_path = (
                f"{staging_dir}/share={chunk_id}",
                f"{landing_dir}/instalment-{chunk_id}",
            )
            if not storage.exists(staged_path):
                df.where(lit(False)).write.parquet(staged_path)
            if not storage.exists(target_path):
                storage.rename(staged_path, target_path)
            yield target_path


def backfill_registry(
    job: StreamJob,
    data_dir: str,
    columns: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run `job` over the entire stored registry in multiple micro-batches and return its result.

    With `files_per_batch`, the registry is streamed in place, which suits a table with many files.
    A stream cannot split a file across batches, so otherwise the `columns` the job reads (given by
    their cleaned names) are first copied to a landing folder in chunks.
    """
    spark = job.spark
    if files_per_batch:
        stream_df = read_registry_stream(
            spark, table_path(data_dir, "registry"), files_per_batch
        )
        job.start(stream_df).awaitTermination()
    else:
        raw_df = read_registry(spark, data_dir)
        required_cols = [
            name
            for name in raw_df.columns
            if WAREHOUSE_NAMES.get(name, name) in (ROW_ID, *columns)
        ]
        landing_dir = f"{job.path}/landing"
        for _ in land_in_chunks(raw_df.select(*required_cols), ROW_ID, landing_dir):
            job.start(
                read_registry_stream(spark, f"{landing_dir}/instalment-*")
            ).awaitTermination()
    return job.read()
