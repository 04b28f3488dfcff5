"""List database tables and columns. Names are matched exactly and rows are deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    format_string,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from starloom.catalog.source import CAPTURE_KEY, DEFAULT_SCHEMA, Catalog, open_catalog
from starloom.operators.joins import semi_join
from starloom.operators.numbering import add_running_total, add_row_number
from starloom.runtime.scratch import materialize, output_folder
from starloom.runtime.session import shuffle_partitions
from starloom.sources.database import Database

COLUMN_METADATA_FIELDS = ("column_name", "data_type", "is_nullable")
# Listing line templates: a table heading, and the `COLUMN_METADATA_FIELDS` of each column.
HEADING_LINE = "Tabla: %s"
COLUMN_LINE = "  - %s (%s) nullable=%s"


def get_base_tables(tables: DataFrame, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Return the capture key and name of each base table in `schema`, excluding views."""
    predicate = (col("table_schema") == schema) & (col("table_type") == "BASE TABLE")
    return tables.where(predicate).select(*CAPTURE_KEY, "table_name").distinct()


def get_latest_captures(tables: DataFrame) -> DataFrame:
    return tables.groupBy("table_catalog").agg(
        F.max("captured_at").alias("captured_at")
    )


def catalog_base_tables(
    spark: SparkSession, source: Database | str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """List the base tables in each capture, numbered in name order."""
    tables = get_base_tables(open_catalog(spark, source).tables, schema)
    return add_row_number(tables, "table_no", CAPTURE_KEY, ["table_name"])


def catalog_table_columns(
    spark: SparkSession,
    source: Database | str,
    schema: str = DEFAULT_SCHEMA,
    table: str = "dim_vehiculo",
) -> DataFrame:
    """List a table's columns in each capture that contains it, numbered by ordinal position."""
    columns = (
        open_catalog(spark, source)
        .columns.where((col("table_schema") == schema) & (col("table_name") == table))
        .select(*CAPTURE_KEY, "ordinal_position", *COLUMN_METADATA_FIELDS)
        .distinct()
    )
    numbered = add_row_number(
        columns, "column_no", CAPTURE_KEY, ["ordinal_position", "column_name"]
    )
    return numbered.select(*CAPTURE_KEY, "column_no", *COLUMN_METADATA_FIELDS)


def build_inventory(catalog: Catalog, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Return table_catalog, table_key ("schema.table") and column_list per current base table."""
    sorted_columns = sort_array(
        collect_set(struct("ordinal_position", *COLUMN_METADATA_FIELDS))
    )
    column_lists = (
        catalog.columns.where(col("table_schema") == schema)
        .groupBy(*CAPTURE_KEY, "table_name")
        .agg(sorted_columns.alias("declared"))
    )
    column_list = transform(
        "declared", lambda column: column.dropFields("ordinal_position")
    )
    tables = get_base_tables(catalog.tables, schema)
    return (
        semi_join(tables, get_latest_captures(catalog.tables), CAPTURE_KEY)
        .join(column_lists, [*CAPTURE_KEY, "table_name"], "left")
        .select(
            "table_catalog",
            concat(lit(f"{schema}."), "table_name").alias("table_key"),
            coalesce(column_list, array()).alias("column_list"),
        )
    )


def catalog_inventory(
    spark: SparkSession, source: Database | str | None, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """List the base tables in each database's latest capture, with columns in ordinal order."""
    return build_inventory(open_catalog(spark, source), schema)


def format_listing_lines(inventory: DataFrame) -> DataFrame:
    """Format the inventory as numbered lines: a heading, the columns and a blank line per table."""

    def format_column(column: Column) -> Column:
        return format_string(
            COLUMN_LINE, *[column[name] for name in COLUMN_METADATA_FIELDS]
        )

    heading = format_string(HEADING_LINE, "table_key")
    lines = concat(
        array(heading), transform("column_list", format_column), array(lit(""))
    )
    sections = inventory.select("table_catalog", "table_key", lines.alias("lines"))
    n_lines = size("lines")
    return (
        add_running_total(
            sections, "last_line_no", n_lines, ["table_catalog"], ["table_key"]
        )
        .withColumn("first_line_no", col("last_line_no") - n_lines + 1)
        .select(
            "table_catalog",
            "first_line_no",
            posexplode("lines").alias("offset", "line"),
        )
        .withColumn("line_no", col("first_line_no") + col("offset"))
        .select("table_catalog", "line_no", "line")
    )


def write_listings(lines: DataFrame, path: str) -> None:
    """Write UTF-8 listings partitioned by database. Read the part files in filename order."""
    sort_cols = ["table_catalog", "line_no"]
    # Write cost is per file rather than per byte, so small partitions must not be coalesced.
    partitioned_df = lines.repartitionByRange(
        shuffle_partitions(lines.sparkSession), *sort_cols
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).drop("line_no")
    sorted_df.write.partitionBy("table_catalog").text(path, lineSep="\n")


def schema_listing_export(
    spark: SparkSession, source: Database | str | None, output_dir: str | None = None
) -> DataFrame:
    """Export a text listing of each database's tables and columns, and return the lines."""
    lines = materialize(format_listing_lines(catalog_inventory(spark, source)))
    write_listings(lines, f"{output_folder(spark, output_dir, 'catalog')}/listings")
    return lines
