"""Compare catalog schemas over time, across databases and against load requirements."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from starloom.catalog.inventory import (
    get_base_tables,
    catalog_inventory,
    get_latest_captures,
)
from starloom.catalog.source import CAPTURE_KEY, DEFAULT_SCHEMA, Catalog, open_catalog
from starloom.operators.joins import join_lookup
from starloom.operators.numbering import add_row_number
from starloom.operators.snapshots import diff_snapshots, build_snapshot_calendar
from starloom.registry.layout import STAR
from starloom.sources.database import Database

COLUMN_KEY = ("table_schema", "table_name", "column_name")


def get_column_changes(columns: DataFrame) -> DataFrame:
    """Return the columns added, dropped or changed in each capture, ignoring column order."""
    compare_cols = ["data_type", "is_nullable"]
    partition_cols = ["table_catalog"]
    changes = diff_snapshots(
        columns.select(*CAPTURE_KEY, *COLUMN_KEY, *compare_cols).distinct(),
        build_snapshot_calendar(columns, "captured_at", within=partition_cols),
        COLUMN_KEY,
        "captured_at",
        compare_cols,
        within=partition_cols,
    )
    return changes.replace("removed", "dropped", subset="change").select(
        *CAPTURE_KEY,
        *COLUMN_KEY,
        "change",
        col("old.data_type").alias("old_type"),
        col("old.is_nullable").alias("old_nullable"),
        col("new.data_type").alias("new_type"),
        col("new.is_nullable").alias("new_nullable"),
    )


def catalog_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report column changes between consecutive captures of each database, across all schemas."""
    return get_column_changes(open_catalog(spark, source).columns)


def get_schema_variants(inventory: DataFrame) -> DataFrame:
    """Return one row per table and distinct column list, ranked by descending frequency."""
    schema_counts = (
        inventory.groupBy("table_key", "column_list")
        .agg(
            count("*").alias("n_databases"),
            F.min("table_catalog").alias("first_database"),
        )
        .withColumn("n_columns", size("column_list").cast("bigint"))
        .drop("column_list")
    )
    order_by = [desc("n_databases"), "first_database"]
    variants = add_row_number(schema_counts, "variant_no", ["table_key"], order_by)
    totals = variants.groupBy("table_key").agg(F.sum("n_databases").alias("total"))
    return join_lookup(variants, totals, ["table_key"]).select(
        "table_key",
        "variant_no",
        "n_columns",
        "n_databases",
        "first_database",
        (col("n_databases") / col("total")).alias("share"),
    )


def catalog_layout_variants(spark: SparkSession, source: str) -> DataFrame:
    """Report each table's schema variants and the share of databases that use each one."""
    return get_schema_variants(catalog_inventory(spark, source))


def check_readiness(
    catalog: Catalog,
    expected_columns: Mapping[str, Sequence[str]],
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Validate each database's latest capture against the expected columns of each table.

    The status is no_table, ready or mismatch. A mismatch means the table lacks expected columns
    (`missing`) or has additional NOT NULL columns (`extra_required`).
    """
    join_keys = [*CAPTURE_KEY, "table_name"]
    is_target = col("table_name").isin(*expected_columns)
    is_required = col("is_nullable") == "NO"
    requirements = [
        struct(lit(name).alias("table_name"), lit(list(columns)).alias("needed"))
        for name, columns in expected_columns.items()
    ]
    existing_tables = (
        get_base_tables(catalog.tables, schema)
        .where(is_target)
        .withColumn("found", lit(True))
    )
    columns = (
        catalog.columns.where((col("table_schema") == schema) & is_target)
        .groupBy(*join_keys)
        .agg(
            collect_set("column_name").alias("present"),
            collect_set(when(is_required, col("column_name"))).alias("strict"),
        )
    )

    def diff_if_table_exists(left: str, right: str) -> Column:
        difference = array_except(coalesce(left, array()), coalesce(right, array()))
        return when(col("found"), sort_array(difference))

    status = (
        when(col("missing").isNull(), "no_table")
        .when(size("missing") + size("extra_required") == 0, "ready")
        .otherwise("mismatch")
    )
    return (
        get_latest_captures(catalog.tables)
        .select(*CAPTURE_KEY, inline(array(*requirements)))
        .join(existing_tables, join_keys, "left")
        .join(columns, join_keys, "left")
        .withColumn("missing", diff_if_table_exists("needed", "present"))
        .withColumn("extra_required", diff_if_table_exists("strict", "needed"))
        .select(
            "table_catalog",
            "table_name",
            status.alias("status"),
            "missing",
            "extra_required",
        )
    )


def load_preflight(spark: SparkSession, source: Database | str) -> DataFrame:
    """Check which databases are ready to load each of the six star-schema tables."""
    expected_columns = {name: STAR.columns_of(name) for name in STAR.table_names}
    return check_readiness(open_catalog(spark, source), expected_columns)
