"""Helpers for reading and writing plain Parquet tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.runtime.parallel import map_in_parallel


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `name`.parquet, which may be a file or a folder, from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read tables from `data_dir` in parallel and return them keyed by name."""
    return dict(
        zip(
            names,
            map_in_parallel(
                spark, lambda name: read_table(spark, data_dir, name), names
            ),
        )
    )


def position_in_file() -> Column:
    """Return each row's stable index within its file, which distinguishes duplicate rows.

    Only available on DataFrames read directly from Parquet.
    """
    return col("_metadata.row_index")


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a new table to the path used by `read_table` and read it back."""
    path = table_path(data_dir, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], data_dir: str
) -> dict[str, DataFrame]:
    """Write new tables in parallel and read them back, keyed by name."""
    written_dfs = map_in_parallel(
        spark, lambda name: write_table(tables[name], data_dir, name), tables
    )
    return dict(zip(tables, written_dfs))


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row of `df` to trigger side effects, discarding the output."""
    df.write.format("noop").mode("append").save()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a report, with known size statistics."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
