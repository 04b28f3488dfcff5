"""Monitoring tables built from a stream of raw registry rows, regardless of order or batching.

Each task pre-aggregates its rows before the shuffle to avoid partition skew from hot keys, and
each batch writes only the groups it changed. A replayed batch is still evaluated even if it was
already committed, because evaluation is what advances a streaming aggregation's state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    current_timestamp,
    datediff,
    isnull,
    max_by,
    sort_array,
    struct,
)

from starloom.functions.dates import format_date, monday_of
from starloom.functions.values import is_identifier
from starloom.operators.dedup import get_top_n_per_group
from starloom.operators.joins import semi_join
from starloom.registry.cleaning import clean
from starloom.registry.layout import ROW_ID
from starloom.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    output_folder,
)
from starloom.sources.folder_tables import VersionedTable
from starloom.sources.tables import force_evaluation
from starloom.streaming.backfill import backfill_registry
from starloom.streaming.batch_table import BatchTable
from starloom.streaming.job import StatefulJob, StreamJob


class DistinctPermits(StatefulJob):
    """Deduplicates permits, appending each when first seen, however late its duplicates arrive."""

    columns = ("ruc", "placa", "fecha_resolucion", "vigencia_hasta", "permiso_oper")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # dropDuplicates would shuffle every duplicate of a permit to one task. In a stream,
        # current_timestamp() is the checkpointed batch timestamp, so it is stable across replays.
        return (
            clean(stream_df, *self.columns)
            .withColumn("batch_time", current_timestamp())
            .groupBy(*self.columns)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .where("is_new")
            .drop("is_new")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table()
        if table.has_batch(batch_id):
            force_evaluation(batch_df)
        else:
            table.append_batch(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/table")


class UpsertJob(StreamJob):
    """Upserts each batch into a table with one row per combination of `keys`."""

    keys: tuple[str, ...]

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table()
        if batch_id <= table.version():
            force_evaluation(batch_df)
        else:
            table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/table", self.keys)


class CurrentVehicles(StatefulJob, UpsertJob):
    """Keeps each plate's latest row by cut-off date. Late older rows never overwrite it."""

    keys = ("placa",)
    details = (ROW_ID, "fecha_corte", "ruc", "combustible", "vigencia_hasta")
    columns = (*keys, *details)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_record = max_by(struct(*self.details), struct("fecha_corte", ROW_ID))
        return (
            clean(stream_df, *self.columns)
            .dropna(subset=["placa", "fecha_corte"])
            .groupBy("placa")
            .agg(
                latest_record.alias("current"),
                F.min("fecha_corte").alias("first_corte"),
                count("*").alias("n_rows"),
            )
            .select("placa", "current.*", "first_corte", "n_rows")
        )


class ArrivalAudit(StatefulJob, UpsertJob):
    """Tracks row counts, missing keys and delay since the cut-off date per arrival week."""

    keys = ("week_start",)
    columns = ("received_at", "placa", "combustible", "permiso_oper", "fecha_corte")
    late_after_days = 60

    def transform(self, stream_df: DataFrame) -> DataFrame:
        received_date = col("received_at").cast("date")
        delay_days = datediff(received_date, "fecha_corte")
        return (
            clean(stream_df, *self.columns)
            .groupBy(monday_of(received_date).alias("week_start"))
            .agg(
                count("*").alias("n_rows"),
                count_if(isnull("placa")).alias("n_no_plate"),
                count_if(isnull("combustible")).alias("n_no_fuel"),
                count_if(isnull("permiso_oper")).alias("n_no_reason"),
                count_if(isnull("fecha_corte")).alias("n_no_cutoff"),
                count_if(delay_days > self.late_after_days).alias("n_late"),
                F.max(delay_days).cast("bigint").alias("max_delay"),
            )
        )


class DoubleListings(UpsertJob):
    """Alerts when two companies list the same plate and cut-off, with the second listing's time.

    Listings are stored as table rows rather than as one state entry per plate, which would grow
    with every delivery. Each alert collects only one listing per company involved.
    """

    keys = ("placa", "fecha_corte")
    columns = (*keys, "ruc", "received_at")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean(stream_df, *self.columns).where(is_identifier("placa")).dropna()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_listings, cutoff_range = materialize_with_metrics(
            self._earliest(batch_df),
            first=format_date(F.min("fecha_corte")),
            last=format_date(F.max("fecha_corte")),
        )
        listings_table = BatchTable(self.spark, f"{self.path}/claims")
        listings_table.append_batch(new_listings, batch_id)
        # A batch mostly covers the latest cut-off, so this filter lets the scan skip the others.
        in_range = col("fecha_corte").between(
            cutoff_range["first"], cutoff_range["last"]
        )
        batch_keys = new_listings.select(*self.keys).distinct()
        affected_df = semi_join(
            listings_table.read().where(in_range), batch_keys, self.keys
        )
        super().write_batch(
            self._alerts(materialize(self._earliest(affected_df))), batch_id
        )

    def _earliest(self, listings: DataFrame) -> DataFrame:
        return listings.groupBy(*self.keys, "ruc").agg(
            F.min("received_at").alias("received_at")
        )

    def _alerts(self, earliest_df: DataFrame) -> DataFrame:
        first_two = get_top_n_per_group(
            earliest_df, self.keys, ["received_at", "ruc"], 2, "turn"
        )
        conflicts = first_two.where(col("turn") == 2).select(
            *self.keys, col("received_at").alias("conflict_at")
        )
        rucs = sort_array(collect_list("ruc")).alias("rucs")
        return (
            earliest_df.groupBy(*self.keys).agg(rucs).join(conflicts, list(self.keys))
        )


def stream_distinct_permits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the registry and deduplicate permits across snapshots."""
    job = DistinctPermits(spark, output_folder(spark, output_dir, "distinct-permits"))
    return backfill_registry(job, data_dir, job.columns, files_per_batch)


def stream_current_vehicles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the registry into a table of each vehicle's current holder and permit."""
    job = CurrentVehicles(spark, output_folder(spark, output_dir, "current-vehicles"))
    return backfill_registry(job, data_dir, job.columns, files_per_batch)


def stream_arrival_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the registry into weekly counts of incoming rows, missing keys and late arrivals."""
    job = ArrivalAudit(spark, output_folder(spark, output_dir, "arrival-audit"))
    return backfill_registry(job, data_dir, job.columns, files_per_batch)


def stream_double_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the registry and raise an alert when two companies list one vehicle for a cut-off."""
    job = DoubleListings(spark, output_folder(spark, output_dir, "double-listings"))
    return backfill_registry(job, data_dir, job.columns, files_per_batch)
