"""Audit and repair warehouse integrity issues caused by reruns.

An id is valid if it matches exactly one distinct row in its dimension. NaN is treated as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when, zeroifnull
from pyspark.sql.types import StructType

from starloom.functions.values import count_true
from starloom.operators.columns import nan_to_null, union_all
from starloom.operators.joins import Lookup, attach, join_lookup, anti_join
from starloom.plans.build import Tables
from starloom.plans.layout import Dimension, Star
from starloom.plans.stored import (
    PLACEHOLDER_SCHEMA,
    PLACEHOLDERS,
    attach_valid_members,
    get_canonical_ids,
    read_placeholders,
    exclude_placeholders,
    get_valid_members,
)
from starloom.registry.layout import FACT, STAR
from starloom.runtime.parallel import map_in_parallel
from starloom.runtime.scratch import materialize, output_folder
from starloom.sources.database import Database
from starloom.sources.folder_tables import FolderWarehouse
from starloom.sources.tables import (
    position_in_file,
    read_tables,
    write_table,
    write_tables,
)
from starloom.warehouse.loads import copy_warehouse

AUDIT_COUNTS = (
    "n_rows",
    "n_repeats",
    "n_ids",
    "n_ambiguous_ids",
    "n_keys",
    "n_split_keys",
    "n_unused_ids",
)


def read_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the six warehouse tables, keyed by name."""
    tables = read_tables(spark, data_dir, STAR.table_names)
    return {name: df.select(*STAR.columns_of(name)) for name, df in tables.items()}


def _count_members_per_id(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Count the total rows (n_rows) and distinct rows (n_members) for each id."""
    return (
        nan_to_null(dim_df)
        .groupBy(*dimension.columns)
        .count()
        .groupBy(dimension.id_column)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_members"))
    )


def audit_dimension(
    dim_df: DataFrame, dimension: Dimension, fact_df: DataFrame
) -> DataFrame:
    """Return one row of `AUDIT_COUNTS` for a dimension table, even if it is empty."""
    id_column = dimension.id_column
    referenced_ids = fact_df.select(id_column).distinct().withColumn("used", lit(True))
    id_metrics = (
        _count_members_per_id(dim_df, dimension)
        .join(referenced_ids, id_column, "left")
        .select(
            "n_rows",
            (col("n_rows") - col("n_members")).alias("n_repeats"),
            lit(1).alias("n_ids"),
            (col("n_members") > 1).cast("int").alias("n_ambiguous_ids"),
            col("used").isNull().cast("int").alias("n_unused_ids"),
        )
    )
    key_metrics = (
        nan_to_null(dim_df)
        .groupBy(*dimension.keys)
        .agg((F.min(id_column) != F.max(id_column)).cast("int").alias("n_split_keys"))
        .select(lit(1).alias("n_keys"), "n_split_keys")
    )
    totals = [zeroifnull(F.sum(name)).alias(name) for name in AUDIT_COUNTS]
    return union_all([id_metrics, key_metrics]).agg(
        lit(dimension.name).alias("table_name"), *totals
    )


def warehouse_dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, ambiguous ids, keys with multiple ids and unused ids per dimension."""
    tables = read_warehouse(spark, data_dir)
    return union_all(
        audit_dimension(tables[d.name], d, tables[FACT]) for d in STAR.dimensions
    )


def find_invalid_ids(star: Star, tables: Tables) -> DataFrame:
    """Return the fact's foreign keys that match no member ("orphan") or several ("ambiguous")."""
    reference_counts = (
        tables[star.fact_name]
        .unpivot([], list(star.id_columns), "id_column", "id_value")
        .dropna()
        .groupBy("id_column", "id_value")
        .agg(count("*").alias("n_facts"))
    )
    member_counts = union_all(
        _count_members_per_id(tables[d.name], d).select(
            lit(d.id_column).alias("id_column"),
            col(d.id_column).alias("id_value"),
            "n_members",
        )
        for d in star.dimensions
    )
    problem = when(col("n_members") == 0, "orphan").otherwise("ambiguous")
    return (
        reference_counts.join(member_counts, ["id_column", "id_value"], "left")
        .fillna({"n_members": 0})
        .where(col("n_members") != 1)
        .select(
            "id_column", "id_value", problem.alias("problem"), "n_members", "n_facts"
        )
    )


def warehouse_broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys that do not match exactly one member, with affected fact row counts."""
    return find_invalid_ids(STAR, read_warehouse(spark, data_dir))


def add_placeholder_members(
    star: Star, warehouse: FolderWarehouse | Database
) -> DataFrame:
    """Add a member that is null except for its id for each orphaned foreign key; return those ids.

    The ids are registered as placeholders first, so none is mistaken for a member with null keys.
    """
    tables = {name: warehouse.read(name) for name in star.table_names}
    orphans = materialize(
        find_invalid_ids(star, tables).where(col("problem") == "orphan")
    )
    warehouse.create({PLACEHOLDERS: StructType.fromDDL(PLACEHOLDER_SCHEMA)})
    warehouse.append(PLACEHOLDERS, orphans.select("id_column", "id_value"))
    for dimension in star.dimensions:
        dim_orphans = orphans.where(col("id_column") == dimension.id_column)
        warehouse.append(
            dimension.name,
            dim_orphans.select(col("id_value").alias(dimension.id_column)),
        )
    return orphans.select("id_column", "id_value", "n_facts")


def adopt_orphan_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add placeholder members to a warehouse copy so that inner joins do not drop fact rows."""
    warehouse = copy_warehouse(
        spark, data_dir, output_folder(spark, output_dir, "warehouse")
    )
    return add_placeholder_members(STAR, warehouse)


def build_id_merge_map(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each redundant valid id (old_id) to its natural key's smallest one (surviving_id)."""
    valid_df = get_valid_members(dim_df, dimension).select(
        dimension.id_column, *dimension.keys
    )
    canonical_ids = get_canonical_ids(valid_df, dimension).withColumnRenamed(
        dimension.id_column, "surviving_id"
    )
    return (
        join_lookup(valid_df, canonical_ids, dimension.keys)
        .select(col(dimension.id_column).alias("old_id"), "surviving_id")
        .where(col("old_id") != col("surviving_id"))
    )


def compact_star(
    star: Star,
    tables: Tables,
    placeholders: DataFrame | None,
    output_dir: str,
    spread_by: Column | None = None,
) -> DataFrame:
    """Write the star schema with one id per natural key, plus an id_map table of the merged ids.

    Null, orphaned, ambiguous and placeholder ids are left unchanged. Returns the rewritten fact
    table with n_repointed, the number of ids remapped in each row.
    """
    fact_df = tables[star.fact_name]
    spark = fact_df.sparkSession
    id_map_dfs = [
        build_id_merge_map(exclude_placeholders(tables[d.name], d, placeholders), d)
        for d in star.dimensions
    ]
    id_maps = dict(
        zip(star.id_columns, map_in_parallel(spark, materialize, id_map_dfs))
    )
    lookups = [
        Lookup(id_map.toDF(name, f"new_{name}"), [name])
        for name, id_map in id_maps.items()
    ]
    remapped_df = materialize(
        attach(fact_df, lookups, spread_by)
        .withColumn(
            "n_repointed", count_true([isnotnull(f"new_{name}") for name in id_maps])
        )
        .withColumns({name: coalesce(f"new_{name}", name) for name in id_maps})
        .select(*star.fact_columns, "n_repointed")
    )
    output_tables = {
        name: anti_join(
            nan_to_null(tables[name]).distinct(), lookup.members, lookup.keys
        )
        for name, lookup in zip(star.table_names, lookups)
    }
    output_tables[star.fact_name] = remapped_df.drop("n_repointed")
    output_tables["id_map"] = union_all(
        id_map.select(lit(name).alias("id_column"), "*")
        for name, id_map in id_maps.items()
    )
    if placeholders is not None:
        output_tables[PLACEHOLDERS] = placeholders.distinct()
    write_tables(spark, output_tables, output_dir)
    return remapped_df


def warehouse_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate members that separate runs stored under different ids, and remap foreign keys."""
    output_dir = output_folder(spark, output_dir, "compacted")
    tables = read_warehouse(spark, data_dir)
    placeholders = read_placeholders(spark, data_dir)
    return compact_star(STAR, tables, placeholders, output_dir, position_in_file())


def warehouse_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one denormalized row per fact row. Invalid ids produce null dimension columns."""
    tables = read_warehouse(spark, data_dir)
    wide_df = attach_valid_members(
        tables[FACT], STAR.dimensions, tables, position_in_file()
    )
    return write_table(
        wide_df, output_folder(spark, output_dir, "flattened"), "permits_wide"
    )
