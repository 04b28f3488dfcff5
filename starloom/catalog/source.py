"""Read catalog metadata from stored captures of multiple databases or from one live database."""

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.runtime.settings import require_settings
from starloom.sources.database import Database
from starloom.sources.tables import read_tables

# Identifies a capture: a point-in-time snapshot of one database's catalog.
CAPTURE_KEY = ("table_catalog", "captured_at")
DEFAULT_SCHEMA = "public"


class Catalog(NamedTuple):
    """Rows of information_schema.tables and information_schema.columns, with `CAPTURE`."""

    tables: DataFrame
    columns: DataFrame


def open_catalog(spark: SparkSession, source: Database | str | None) -> Catalog:
    """Read the catalog from a live database or a directory of stored captures."""
    require_settings({"source": source})
    if isinstance(source, Database):
        return capture_catalog(source, datetime.now(timezone.utc).replace(tzinfo=None))
    return Catalog(
        *read_tables(spark, source, ["info_tables", "info_columns"]).values()
    )


def capture_catalog(database: Database, captured_at: datetime) -> Catalog:
    """Read a database's information schema in two scans, regardless of the number of tables."""
    capture_ts = lit(captured_at.isoformat()).cast("timestamp_ntz").alias("captured_at")

    def read_view(name: str, extra_cols: list[str]) -> DataFrame:
        df = database.read(f"information_schema.{name}")
        df = df.toDF(*[column.lower() for column in df.columns])
        return df.select(
            "table_catalog", capture_ts, "table_schema", "table_name", *extra_cols
        )

    return Catalog(
        read_view("tables", ["table_type"]),
        read_view(
            "columns", ["column_name", "ordinal_position", "data_type", "is_nullable"]
        ),
    )
