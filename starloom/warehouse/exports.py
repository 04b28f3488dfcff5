"""Export tables as text files for database bulk loading."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators.columns import union_all
from starloom.plans.build import Tables
from starloom.registry.cleaning import clean_registry
from starloom.runtime.parallel import map_in_parallel
from starloom.runtime.scratch import output_folder
from starloom.runtime.sizing import repartition_if_small
from starloom.sources.copy_text import (
    format_copy_record,
    read_copy_text,
    write_copy_text,
)
from starloom.warehouse.upkeep import read_warehouse

log = logging.getLogger(__name__)


def export_tables(
    spark: SparkSession, tables: Tables, output_dir: str
) -> dict[str, int]:
    """Write one folder of bulk-load files per table; log and return each table's row count."""

    def export_table(name: str) -> int:
        n_rows = write_copy_text(tables[name], f"{output_dir}/{name}")
        log.info("%s: wrote %d rows to %s/%s", name, n_rows, output_dir, name)
        return n_rows

    return dict(zip(tables, map_in_parallel(spark, export_table, tables)))


def copy_text_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the six warehouse tables as bulk-load files; return each record and its table name."""
    tables = read_warehouse(spark, data_dir)
    export_tables(spark, tables, output_folder(spark, output_dir, "bulk-load"))
    return union_all(
        df.select(
            lit(name).alias("table_name"), format_copy_record(df.schema).alias("record")
        )
        for name, df in tables.items()
    )


def copy_text_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the cleaned registry as bulk-load text and read it back as the loader would."""
    cleaned_df = clean_registry(spark, data_dir)
    path = f"{output_folder(spark, output_dir, 'bulk-load')}/registry"
    write_copy_text(repartition_if_small(cleaned_df, "row_id"), path)
    return read_copy_text(spark, path, cleaned_df.schema)
