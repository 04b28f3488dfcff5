"""Generate the migration DDL that each database needs before a load, without executing it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    format_string,
    lit,
    map_from_arrays,
    map_values,
    posexplode,
    replace,
    transform,
    when,
)
from pyspark.sql.types import StructType

from starloom.catalog.comparison import check_readiness
from starloom.catalog.source import DEFAULT_SCHEMA, Catalog, open_catalog
from starloom.registry.layout import warehouse_schemas
from starloom.sources.database import Database, sql_type


def build_migration_statements(
    catalog: Catalog, schemas: Mapping[str, StructType], schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Build PostgreSQL DDL, numbered by `step`, for each database and table that is not ready.

    The statements are non-destructive: they create missing tables, add missing columns and drop
    NOT NULL constraints from extra columns.
    """
    expected_columns = {table: fields.names for table, fields in schemas.items()}
    column_defs = _create_map(
        {
            table: _create_map(
                {field.name: lit(f"{field.name} {sql_type(field)}") for field in fields}
            )
            for table, fields in schemas.items()
        }
    )[col("table_name")]
    table = format_string(
        "%s.%s", _quote_identifier(lit(schema)), _quote_identifier(col("table_name"))
    )

    def build_add_column(name: Column) -> Column:
        return format_string("ALTER TABLE %s ADD COLUMN %s", table, column_defs[name])

    def build_drop_not_null(name: Column) -> Column:
        return format_string(
            "ALTER TABLE %s ALTER COLUMN %s DROP NOT NULL",
            table,
            _quote_identifier(name),
        )

    columns_ddl = array_join(map_values(column_defs), ", ")
    create_ddl = array(format_string("CREATE TABLE %s (%s)", table, columns_ddl))
    alter_ddl = concat(
        transform("missing", build_add_column),
        transform("extra_required", build_drop_not_null),
    )
    statements = when(col("status") == "no_table", create_ddl).otherwise(alter_ddl)
    return check_readiness(catalog, expected_columns, schema).select(
        "table_catalog", "table_name", posexplode(statements).alias("step", "statement")
    )


def _create_map(entries: Mapping[str, Column]) -> Column:
    return map_from_arrays(lit(list(entries)), array(*entries.values()))


def _quote_identifier(name: Column) -> Column:
    return format_string('"%s"', replace(name, lit('"'), lit('""')))


def preflight_migrations(spark: SparkSession, source: Database | str) -> DataFrame:
    """Generate the CREATE and ALTER statements each database needs to load the star schema.

    A view with the same name as a target table is not dropped. The CREATE then fails, leaving the
    view's owner to resolve the conflict.
    """
    return build_migration_statements(open_catalog(spark, source), warehouse_schemas())
