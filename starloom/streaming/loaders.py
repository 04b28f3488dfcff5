"""Streaming jobs for workbook ingestion, star schema loading and dimension id lookups."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom.functions.values import any_of
from starloom.operators.blocks import (
    POSITION,
    Blocks,
    in_blocks,
    in_hash_buckets,
    used_in_agg,
)
from starloom.operators.dedup import get_first_per_key
from starloom.plans.build import (
    Tables,
    select_dimension_columns,
    attach_ids,
    flatten_star,
    has_valid_key,
    build_id_lookups,
    optimize_lookups,
)
from starloom.plans.layout import Dimension
from starloom.plans.merge import assign_ids
from starloom.plans.stored import get_existing_ids, read_non_placeholder_members
from starloom.registry.cleaning import clean
from starloom.registry.layout import (
    CLEAN_COLUMNS,
    COMPANY,
    DELIVERY,
    FACT,
    FUEL,
    ROW_ID,
    STAR,
    VEHICLE,
    schema_of,
)
from starloom.registry.workbooks import VERDICT, Intake, read_files
from starloom.runtime.parallel import map_in_parallel
from starloom.runtime.scratch import materialize, output_folder, scratch_scope
from starloom.runtime.session import WRITE_DEFAULTS, temporary_defaults
from starloom.runtime.sizing import is_broadcastable
from starloom.sources.files import LandingFolder, in_task_sized_packs
from starloom.sources.folder_tables import FolderTable
from starloom.streaming.backfill import backfill_registry, land_in_chunks
from starloom.streaming.batch_table import BatchTable
from starloom.streaming.job import StreamJob


class WorkbookIngest(StreamJob):
    """Appends each incoming workbook's cleaned rows to a table, atomically and exactly once."""

    def __init__(self, spark: SparkSession, path: str, landing: LandingFolder):
        super().__init__(spark, path)
        self.landing = landing
        row_schema = schema_of(["file_path", "sheet_row", *CLEAN_COLUMNS])
        self._rows = BatchTable(spark, f"{path}/rows").create(row_schema)
        self._refused = BatchTable(spark, f"{path}/refused").create(
            StructType.fromDDL(VERDICT)
        )
        self._empty = FolderTable(spark, f"{path}/empty").create(self._refused.schema)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.record_empty_files()
        return super().start(stream_df, trigger_interval)

    def record_empty_files(self) -> int:
        """Record zero-byte files, which file streams skip, as rejected; return how many are new.

        This lists the entire landing folder, so it runs at startup rather than per batch. It can
        also be called periodically while the stream is running.
        """
        with scratch_scope(self.spark):
            new_files = self.landing.unscanned().join(
                self._empty.read(), "file_path", "left_anti"
            )
            status_columns = {
                "status": lit("unreadable"),
                "error": lit("the file is empty"),
            }
            return self._empty.append(
                new_files.select("file_path").withColumns(status_columns)
            )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        intake = Intake.of(in_task_sized_packs(batch_df))
        accepted_df = intake.rows_of(intake.accepted_files().select("file_path"))
        self._refused.append_batch(
            intake.verdicts.where(col("status") != "ok"), batch_id
        )
        self._rows.append_batch(accepted_df, batch_id)

    def read(self) -> DataFrame:
        return self._rows.read()

    def refused(self) -> DataFrame:
        """Return the rejected files and their statuses."""
        return self._refused.read().union(self._empty.read())


class StarLoad(StreamJob):
    """Incrementally loads five dimensions and the fact table, with stable, gapless surrogate ids.

    Each member is appended once, with the row_id that introduced it. If a smaller row_id arrives
    late, its attributes are appended as a correction, and readers pick the smallest row_id. Each
    batch therefore writes only its own members, scans the existing ones once, and records the
    last assigned id.

    Batch rows are never shuffled. Members are selected by key alone, and attributes are fetched
    only for those that need to be written. The pass that finds a member also records which blocks
    reference it, so the fact table needs only one more pass, however many dimensions are large.
    """

    star = STAR.keeping(ROW_ID)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        dimensions = self.star.dimensions
        with in_blocks(clean(batch_df, ROW_ID, *CLEAN_COLUMNS)) as blocks:
            member_dfs = map_in_parallel(
                self.spark, lambda d: self._admit(blocks, d, batch_id), dimensions
            )
            members = dict(zip(STAR.table_names, member_dfs))
            df, lookups = optimize_lookups(blocks.rows, dimensions, members)
            fact_df = (
                replace(blocks, rows=df).attach(lookups).select(*self.star.fact_columns)
            )
            self._fact().append_batch(fact_df, batch_id)

    def tables(self) -> Tables:
        """Return all six tables. The fact is snapshotted first, so all its members are present."""
        fact_df = self._fact().read()
        return {**{d.name: self._corrected(d) for d in STAR.dimensions}, FACT: fact_df}

    def read(self) -> DataFrame:
        return flatten_star(self.star, self.tables(), spread_by=ROW_ID)

    def _admit(self, blocks: Blocks, dimension: Dimension, batch_id: int) -> DataFrame:
        """Append the batch's new members and corrections; return every member it references."""
        table = self._members(dimension)
        id_column = dimension.id_column
        existing_df = table.read().where(~col("is_correction"))
        existing_ids = existing_df.select(
            id_column, *dimension.keys, col(ROW_ID).alias("introduced_by")
        )
        last_id = table.last_note().get("last_id", 0)
        narrow_dim = (
            replace(dimension, attributes=(POSITION,))
            if dimension.attributes
            else dimension
        )
        batch_keys = blocks.distinct_keys(dimension.keys, ROW_ID)
        batch_members, n_new = assign_ids(
            batch_keys, narrow_dim, ROW_ID, existing_ids, last_id, used_in_agg()
        )
        # Filter on the id so Parquet statistics can skip files that hold only existing members.
        is_existing = col(id_column) <= last_id
        needs_correction = lit(bool(dimension.attributes)) & (
            col(ROW_ID) < col("introduced_by")
        )
        changes = batch_members.where(~is_existing | needs_correction).withColumn(
            "is_correction", is_existing
        )
        if dimension.attributes:
            changes = blocks.fetch(changes, dimension.attributes)
        members = select_dimension_columns(changes, dimension, ROW_ID, "is_correction")
        table.append_batch(members, batch_id, {"last_id": last_id + n_new})
        return batch_members

    def _corrected(self, dimension: Dimension) -> DataFrame:
        members = self._members(dimension).read()
        if dimension.attributes:
            members = get_first_per_key(
                members, [dimension.id_column], dimension.value_columns, ROW_ID
            )
        return members.select(*dimension.columns)

    def _members(self, dimension: Dimension) -> BatchTable:
        schema = schema_of([ROW_ID, *dimension.columns]).add("is_correction", "boolean")
        return BatchTable(self.spark, f"{self.path}/{dimension.name}").create(schema)

    def _fact(self) -> BatchTable:
        table = BatchTable(self.spark, f"{self.path}/{FACT}")
        return table.create(schema_of(self.star.fact_columns))


class WarehouseLookup(StreamJob):
    """Enriches rows with existing company, vehicle and fuel ids; flags unmatched rows as pending.

    Rows are stored in full so that pending ones can be retried. Matched and pending rows are
    committed together, in the partitions pending=false and pending=true. Large dimensions are
    bucketed once. A large batch probes the buckets by key hash to fetch the members it references.
    """

    dimensions = (COMPANY, VEHICLE, FUEL)

    def __init__(self, spark: SparkSession, path: str, tables: Tables):
        super().__init__(spark, path)
        ids = {d.name: get_existing_ids(tables[d.name], d) for d in self.dimensions}
        self._ids = dict(zip(ids, map_in_parallel(spark, materialize, ids.values())))
        self._lookups = map_in_parallel(
            spark, in_hash_buckets, build_id_lookups(self.dimensions, self._ids)
        )
        self._table = BatchTable(spark, f"{path}/table")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_broadcastable(batch_df) or all(
            is_broadcastable(lookup.members) for lookup in self._lookups
        ):
            self._store(
                attach_ids(batch_df, self.dimensions, self._ids, ROW_ID), batch_id
            )
        else:
            with in_blocks(batch_df) as blocks:
                self._store(blocks.attach(self._lookups), batch_id)

    def read(self) -> DataFrame:
        """Return the ingested rows with their dimension ids and pending flag."""
        return self._table.read()

    def _store(self, df: DataFrame, batch_id: int) -> None:
        unmatched_conditions = [
            has_valid_key(d) & isnull(d.id_column) for d in self.dimensions
        ]
        df = df.withColumn("pending", any_of(unmatched_conditions))
        with temporary_defaults(df.sparkSession, WRITE_DEFAULTS):
            self._table.append_batch(df, batch_id, partition_by=["pending"])


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored workbooks through a landing folder and return the ingested rows."""
    output_dir = output_folder(spark, output_dir, "workbook-ingest")
    landing = LandingFolder(spark, f"{output_dir}/landing", escaped_names=True)
    job = WorkbookIngest(spark, output_dir, landing)
    files = read_files(spark, data_dir)
    for chunk_path in land_in_chunks(files, "file_path", f"{output_dir}/instalments"):
        landing.deliver(spark.read.schema(files.schema).parquet(chunk_path))
        job.start(landing.read_stream()).awaitTermination()
    return job.read()


def stream_star_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the registry into a new warehouse and return the denormalized fact table."""
    job = StarLoad(spark, output_folder(spark, output_dir, "star-load"))
    return backfill_registry(job, data_dir, CLEAN_COLUMNS, files_per_batch)


def stream_warehouse_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the registry stream to the stored dimensions; return each row's ids and pending flag."""
    dimensions = WarehouseLookup.dimensions
    tables = {
        d.name: read_non_placeholder_members(spark, data_dir, d) for d in dimensions
    }
    job = WarehouseLookup(
        spark, output_folder(spark, output_dir, "warehouse-lookup"), tables
    )
    enriched_df = backfill_registry(
        job, data_dir, (*DELIVERY, *CLEAN_COLUMNS), files_per_batch
    )
    return enriched_df.select(
        ROW_ID, *[dimension.id_column for dimension in dimensions], "pending"
    )
