"""Base classes for streaming jobs that write to folder tables with exactly-once semantics."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.runtime.scratch import scratch_scope
from starloom.runtime.session import (
    MIN_BATCH_PARTITIONS,
    default_state_partitions,
    partition_defaults,
    temporary_defaults,
    temporary_settings,
)

# Jobs must not drop late data, so none uses a watermark and state grows with key cardinality.
# RocksDB keeps that state on disk instead of in the executors' heaps.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder.

    A new instance with the same path resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan. Aggregations emit only the groups updated by each batch."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. An incomplete batch is replayed with the same ID after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        By default, it processes all available data and stops. With a `trigger_interval` such as
        "1 minute", it keeps running.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._write_in_scope)
            .trigger(**trigger)
        )
        partition_settings = partition_defaults(self.spark, MIN_BATCH_PARTITIONS)
        with temporary_defaults(self.spark, {**STATE_DEFAULTS, **partition_settings}):
            return writer.start()

    def _write_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.write_batch(batch_df, batch_id)


class StatefulJob(StreamJob):
    """A streaming job that maintains aggregation state across micro-batches.

    The state store has its own partition count, because the session's count is sized for shuffles
    that AQE later coalesces. The count cannot change after the first run, so set
    `state_partitions` if the job will outgrow its initial cluster.
    """

    def __init__(
        self, spark: SparkSession, path: str, state_partitions: int | None = None
    ):
        super().__init__(spark, path)
        self.state_partitions = state_partitions

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with temporary_defaults(self.spark, partition_defaults(self.spark)):
            n_partitions = self.state_partitions or default_state_partitions(self.spark)
            with temporary_settings(
                self.spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
            ):
                return super().start(stream_df, trigger_interval)
