"""Cleaned registry archive partitioned by cut-off month. A resent file replaces its older rows."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.operators.columns import add_date_parts
from starloom.operators.joins import semi_join, anti_join
from starloom.registry.layout import DELIVERY, ROW_ID
from starloom.runtime.scratch import materialize_with_count, materialize_with_metrics
from starloom.runtime.storage import Storage
from starloom.sources.folder_swaps import FolderSwaps
from starloom.sources.folder_tables import new_load_id

MONTH = ("anio", "mes")
FOLDER_LEVELS = (*MONTH, "bucket", "load")
TABLE, LAYOUT_FILE = "rows", "_layout.json"


class RegistryArchive:
    """Stores the latest delivery of each source file in the plain Parquet table `path`/rows.

    A single month holds a large share of the rows, so it is subpartitioned by file name hash and
    then by load. A load rewrites only the partitions containing rows of the files it replaces.
    `n_buckets` is fixed by the first load.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int = 16):
        self._spark = spark
        self._path = path
        self._n_buckets = n_buckets
        self._storage = Storage(spark, path)
        self._swaps = FolderSwaps(spark, path)

    def load(self, df: DataFrame) -> int:
        """Load each file's latest delivery if newer than the stored one; return the number loaded.

        `df` holds cleaned rows with row_id, the delivery columns, fecha_corte and any other columns
        to keep. An interrupted load is completed first, provided it had reached its commit.
        """
        df = add_date_parts(df, "fecha_corte", *MONTH)
        self._create(df.schema)
        self._swaps.finish()
        bucket = pmod(xxhash64("src_file"), lit(self._layout()["n_buckets"]))
        incoming_files, metrics = materialize_with_metrics(
            df.groupBy("src_file").agg(F.max("received_at").alias("received_at")),
            buckets=collect_set(bucket),
        )
        existing_files = self._files_in(col("bucket").isin(list(metrics["buckets"])))
        is_newer = col("stored_at").isNull() | (col("received_at") > col("stored_at"))
        newer_files, n_newer = materialize_with_count(
            incoming_files.join(existing_files, "src_file", "left").where(is_newer)
        )
        if n_newer:
            incoming_df = semi_join(df, newer_files, DELIVERY, spread_by=ROW_ID)
            self._replace(newer_files, incoming_df.withColumn("bucket", bucket))
        return n_newer

    def read(self) -> DataFrame:
        """Return all archived rows. Filters on anio and mes use partition pruning."""
        self._swaps.finish()
        return self._scan([TABLE]).drop("bucket", "load")

    def _files_in(self, bucket_filter: Column) -> DataFrame:
        """Return each source file in the matching buckets with its delivery time and partitions."""
        partition_pattern = "/".join(f"{name}=[^/]+" for name in FOLDER_LEVELS)
        partition_dir = regexp_extract(
            "part", rf"({TABLE}/{partition_pattern})/[^/]+\z", 1
        )
        return (
            self._scan([TABLE])
            .where(bucket_filter)
            .select(*DELIVERY, col("_metadata.file_path").alias("part"))
            .distinct()
            .groupBy("src_file")
            .agg(
                F.max("received_at").alias("stored_at"),
                collect_set(partition_dir).alias("folders"),
            )
        )

    def _replace(self, newer_files: DataFrame, incoming_df: DataFrame) -> None:
        """Rewrite the affected partitions, dropping superseded rows and adding incoming ones."""
        stale_partitions = [
            row[0]
            for row in newer_files.select(explode("folders")).distinct().collect()
        ]
        retained_df = anti_join(
            self._scan(stale_partitions), newer_files, ["src_file"], spread_by=ROW_ID
        )
        merged_df = (
            retained_df.drop("load")
            .unionByName(incoming_df)
            .hint("rebalance", *MONTH, "bucket")
        )
        with self._swaps.change() as transaction:
            output_df = merged_df.withColumn("load", lit(new_load_id()))
            output_df.write.partitionBy(*FOLDER_LEVELS).parquet(
                transaction.staged(TABLE)
            )
            for folder in stale_partitions:
                transaction.retire(folder)
            for folder in self._storage.folders_below(
                transaction.staged(TABLE), len(FOLDER_LEVELS)
            ):
                transaction.publish(f"{TABLE}/{folder}")

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._layout()["schema"])
        reader = self._spark.read.schema(
            schema.add("bucket", "long").add("load", "string")
        )
        paths = [f"{self._path}/{folder}" for folder in folders]
        return reader.option("basePath", f"{self._path}/{TABLE}").parquet(*paths)

    def _create(self, schema: StructType) -> None:
        if not self._storage.exists(f"{self._path}/{TABLE}"):
            layout = {
                "schema": schema.toNullable().jsonValue(),
                "n_buckets": self._n_buckets,
            }
            with self._storage.staging_folder(self._path) as staging_dir:
                self._storage.write_text(
                    f"{staging_dir}/{LAYOUT_FILE}", json.dumps(layout)
                )
                self._storage.rename(staging_dir, f"{self._path}/{TABLE}")

    def _layout(self) -> dict:
        return json.loads(
            self._storage.read_text(f"{self._path}/{TABLE}/{LAYOUT_FILE}")
        )
