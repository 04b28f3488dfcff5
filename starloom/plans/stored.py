"""Read dimension tables written by multiple append-only runs.

Reruns leave duplicate rows, natural keys with several ids, and ids shared by different members.
An id is *valid* if it maps to exactly one distinct dimension row; only valid ids are used.

A *placeholder* is a synthetic member for an orphaned id, with all other columns null. Null is also
a legitimate key, so placeholders are tracked in a separate table and are never matched or merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.operators.columns import nan_to_null, union_all
from starloom.operators.dedup import get_unambiguous_rows
from starloom.operators.joins import anti_join
from starloom.plans.build import Tables, attach_members, has_valid_key
from starloom.plans.layout import Dimension
from starloom.runtime.storage import Storage
from starloom.sources.tables import read_table, table_path

PLACEHOLDERS = "placeholder_ids"
PLACEHOLDER_SCHEMA = "id_column string, id_value bigint"


def read_placeholders(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the placeholder table in `data_dir`, or return None if it does not exist."""
    path = table_path(data_dir, PLACEHOLDERS)
    if not Storage(spark, path).exists(path):
        return None
    return (
        spark.read.schema(PLACEHOLDER_SCHEMA)
        .parquet(path)
        .select("id_column", "id_value")
    )


def exclude_placeholders(
    dimension_df: DataFrame, dimension: Dimension, placeholders: DataFrame | None
) -> DataFrame:
    """Filter placeholder members out of a stored dimension."""
    if placeholders is None:
        return dimension_df
    placeholder_ids = placeholders.where(col("id_column") == dimension.id_column)
    return anti_join(
        dimension_df,
        placeholder_ids.toDF("id_column", dimension.id_column),
        [dimension.id_column],
    )


def read_non_placeholder_members(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Read a dimension from the warehouse in `data_dir`, excluding placeholders."""
    dimension_df = read_table(spark, data_dir, dimension.name)
    return exclude_placeholders(
        dimension_df, dimension, read_placeholders(spark, data_dir)
    )


def get_valid_members(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per valid id, treating NaN as null."""
    return get_unambiguous_rows(
        nan_to_null(dimension_df.select(*dimension.columns)), dimension.id_column
    )


def get_canonical_ids(valid_members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the canonical (smallest) id for each natural key in `valid_members`."""
    return valid_members.groupBy(*dimension.keys).agg(
        F.min(dimension.id_column).alias(dimension.id_column)
    )


def get_existing_ids(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each matchable natural key with its canonical id. Exclude placeholders beforehand."""
    return get_canonical_ids(
        get_valid_members(dimension_df, dimension).where(has_valid_key(dimension)),
        dimension,
    )


def attach_valid_members(
    fact: DataFrame,
    dimensions: Sequence[Dimension],
    tables: Tables,
    spread_by: Column | None = None,
) -> DataFrame:
    """Join the dimension columns onto the fact table; they are null for invalid ids."""
    valid_members = {d.name: get_valid_members(tables[d.name], d) for d in dimensions}
    return attach_members(fact, dimensions, valid_members, spread_by)


def get_max_id(id_column: str, *tables: DataFrame, at_least: int | None = None) -> int:
    """Return the maximum of `at_least` and all ids in `tables`, or 0 if there are no values."""
    ids = union_all(table.select(id_column) for table in tables)
    max_id = ids.agg(F.max(id_column)).first()[0]
    return max((value for value in (max_id, at_least) if value is not None), default=0)
