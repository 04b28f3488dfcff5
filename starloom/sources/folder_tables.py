"""Parquet tables with atomic commits, so readers never see partial writes.

Each write is staged in a hidden folder and then renamed to `load=<id>`, so a table is an ordinary
partitioned Parquet folder that any reader can open. This requires atomic folder renames and a
single writer per table. Committed data is never deleted: superseded loads are archived in the
hidden `_retired` folder, which the owner may purge.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count
from pyspark.sql.types import StringType, StructField, StructType

from starloom.operators.columns import column
from starloom.operators.dedup import get_last_per_key
from starloom.runtime.storage import Storage
from starloom.sources.errors import (
    AppendRejectedError,
    WarehouseConnectionError,
    summarize_error,
)
from starloom.sources.folder_swaps import RETIRED_FOLDER
from starloom.sources.tables import table_path

LOAD_PREFIX = "load="
SCHEMA_FILE = "_schema.json"
NOTE_FILE = "_note.json"
LOAD = StructField("load", StringType())
NOT_NULL_FOLDER = "_not_null"


def new_load_id() -> str:
    return f"run-{uuid.uuid4().hex}"


class FolderTable:
    """An append-only table with a declared schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._storage = Storage(spark, path)

    def exists(self) -> bool:
        return self._storage.exists(f"{self.path}/{SCHEMA_FILE}")

    def create(self, schema: StructType) -> "FolderTable":
        """Create the table if it does not exist."""
        if not self.exists():
            with self._storage.staging_folder(self.path) as staging_dir:
                self._storage.write_text(
                    f"{staging_dir}/{SCHEMA_FILE}", schema.toNullable().json()
                )
                self._storage.rename(
                    f"{staging_dir}/{SCHEMA_FILE}", f"{self.path}/{SCHEMA_FILE}"
                )
        return self

    def refuse_nulls(self, column_name: str) -> None:
        """Add a NOT NULL constraint for future appends. Existing rows are not validated."""
        self._storage.make_folder(
            f"{self.path}/{NOT_NULL_FOLDER}/{self.schema[column_name].name}"
        )

    @cached_property
    def schema(self) -> StructType:
        schema_json = self._storage.read_text(f"{self.path}/{SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json))

    def loads(self) -> list[str]:
        """Return the sorted IDs of the committed loads."""
        names = self._storage.names_in(self.path)
        return [
            name.removeprefix(LOAD_PREFIX)
            for name in names
            if name.startswith(LOAD_PREFIX)
        ]

    def has_load(self, load_id: str) -> bool:
        return self._storage.exists(self._folder(load_id))

    def note(self, load_id: str) -> dict:
        """Return a load's metadata: `n_rows` plus any entries supplied by the writer."""
        return json.loads(
            self._storage.read_text(f"{self._folder(load_id)}/{NOTE_FILE}")
        )

    def read(
        self, load_ids: Sequence[str] | None = None, trace: Sequence[StructField] = ()
    ) -> DataFrame:
        """Read the given loads, or all currently committed loads by default.

        `trace` adds lineage columns written with the loads, or `LOAD` for each row's load ID.
        """
        load_ids = self.loads() if load_ids is None else load_ids
        fields = [*self.schema, *trace]
        reader = self.spark.read.schema(
            StructType(fields if LOAD in trace else [*fields, LOAD])
        )
        df = reader.option("basePath", self.path).parquet(*map(self._folder, load_ids))
        return df.select(*[column(field.name) for field in fields])

    def append(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        note: Mapping[str, object] | None = None,
        partition_by: Sequence[str] = (),
        before_commit: Callable[[], None] | None = None,
        trace: Sequence[StructField] = (),
    ) -> int:
        """Atomically append `rows`, matching columns by name, and return the number of rows added.

        A `load_id` makes the append idempotent: once committed, even with no rows, appending the
        same ID is a no-op. Without one, an empty input commits nothing. `before_commit` runs after
        the rows are staged and can abort the append by raising. `trace` lists extra columns, such
        as row lineage, that are stored in the files but are not part of the table schema.
        """
        if not self.exists():
            raise AppendRejectedError(f"there is no table at {self.path}")
        if load_id and self.has_load(load_id):
            return 0
        with self._storage.staging_folder(self.path) as staging_dir:
            n_rows = self._write_checked(
                rows, StructType([*self.schema, *trace]), staging_dir, partition_by
            )
            if before_commit:
                before_commit()
            if n_rows or load_id:
                metadata_json = json.dumps({**(note or {}), "n_rows": n_rows})
                self._storage.write_text(f"{staging_dir}/{NOTE_FILE}", metadata_json)
                self._storage.rename(
                    staging_dir, self._folder(load_id or new_load_id())
                )
        return n_rows

    def retire(self, load_ids: Iterable[str]) -> None:
        """Move superseded loads out of the table and into `_retired`."""
        for load_id in load_ids:
            self._storage.make_folder(f"{self.path}/{RETIRED_FOLDER}")
            self._storage.rename(
                self._folder(load_id), f"{self.path}/{RETIRED_FOLDER}/{load_id}"
            )

    def _write_checked(
        self,
        rows: DataFrame,
        schema: StructType,
        folder: str,
        partition_by: Sequence[str],
    ) -> int:
        if unknown_cols := [name for name in rows.columns if name not in schema.names]:
            raise AppendRejectedError(
                f"the table has no column {', '.join(unknown_cols)}"
            )
        not_null_cols = self._storage.names_in(f"{self.path}/{NOT_NULL_FOLDER}")
        counts = array(count("*"), *[count(column(name)) for name in not_null_cols])
        observation = Observation()
        aligned_df = rows.to(schema).observe(observation, counts.alias("counts"))
        aligned_df.write.partitionBy(*partition_by).parquet(folder)
        n_rows, *non_null_counts = observation.get["counts"]
        if cols_with_nulls := [
            name for name, n in zip(not_null_cols, non_null_counts) if n < n_rows
        ]:
            raise AppendRejectedError(
                f"null is not allowed in {', '.join(cols_with_nulls)}"
            )
        return n_rows

    def _folder(self, load_id: str) -> str:
        return f"{self.path}/{LOAD_PREFIX}{load_id}"


class VersionedTable:
    """A merge-on-read table whose numbered versions are either full snapshots or deltas.

    An upsert writes only the changed rows, and reads return the latest row per key. Every
    `max_upserts` versions, the table is compacted into a new snapshot to keep reads cheap, and
    versions older than the previous snapshot are retired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        max_upserts: int = 16,
    ):
        self.keys = keys
        self.max_upserts = max_upserts
        self._table = FolderTable(spark, path)

    def create(self, schema: StructType) -> "VersionedTable":
        """Create the table if it does not exist."""
        self._table.create(schema)
        return self

    def version(self) -> int:
        """Return the latest version number, or -1 if none has been committed."""
        load_ids = self._table.loads()
        return int(load_ids[-1].partition("-")[0]) if load_ids else -1

    def read(self) -> DataFrame:
        """Read the table as of its latest version. Later commits do not affect the result."""
        load_ids = self._current_loads()
        if len(load_ids) < 2:
            return self._table.read(load_ids)
        columns = self._table.schema.names
        value_cols = [name for name in columns if name not in self.keys]
        history_df = self._table.read(load_ids, trace=[LOAD])
        return get_last_per_key(history_df, self.keys, value_cols, ["load"]).select(
            *columns
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table contents by writing `rows` as the next snapshot version."""
        self.create(rows.schema)._table.append(rows, f"{self.version() + 1:012d}-whole")

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Insert or update rows by key. This is a no-op if the table is at or past `version`."""
        if not self.keys:
            raise ValueError("a table without keys can only be replaced")
        if version <= self.create(changes_df.schema).version():
            return
        self._table.append(changes_df, f"{version:012d}-changes")
        if len(active_ids := self._current_loads()) > self.max_upserts:
            self._table.append(self.read(), f"{version:012d}-whole")
            self._table.retire(
                [load_id for load_id in self._table.loads() if load_id < active_ids[0]]
            )

    def _current_loads(self) -> list[str]:
        load_ids = self._table.loads()
        snapshot_indexes = [
            index
            for index, load_id in enumerate(load_ids)
            if load_id.endswith("-whole")
        ]
        return load_ids[max(snapshot_indexes, default=0) :]


class FolderWarehouse:
    """A file-based warehouse that stores each table as a `FolderTable` under one root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> FolderTable:
        return FolderTable(self.spark, table_path(self.path, name))

    def create(self, schemas: Mapping[str, StructType]) -> "FolderWarehouse":
        """Create any of the given tables that do not exist yet."""
        for name, schema in schemas.items():
            self.table(name).create(schema)
        return self

    def check_connection(self) -> None:
        try:
            Storage(self.spark, self.path).exists(self.path)
        except Py4JJavaError as error:
            raise WarehouseConnectionError(
                f"cannot reach {self.path}: {summarize_error(error)}"
            ) from error

    def has_table(self, name: str) -> bool:
        return self.table(name).exists()

    def append(self, name: str, rows: DataFrame) -> int:
        return self.table(name).append(rows)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}
