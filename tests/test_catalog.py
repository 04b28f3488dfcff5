from collections import defaultdict
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pytest

from starloom.catalog import (
    catalog_inventory,
    load_preflight,
    preflight_migrations,
    schema_listing_export,
)
from starloom.runtime.settings import MissingSettingsError
from tests.support import assert_rows
from tests.tables import save_tables

# Derby has no information_schema, so define the standard views on top of its system catalog.
INFORMATION_SCHEMA = [
    """CREATE VIEW information_schema.tables
       (table_catalog, table_schema, table_name, table_type) AS
       SELECT 'fleet', 'public', LOWER(tablename), 'BASE TABLE'
       FROM sys.systables WHERE tabletype = 'T'""",
    """CREATE VIEW information_schema.columns (table_catalog, table_schema, table_name,
       column_name, ordinal_position, data_type, is_nullable) AS
       SELECT 'fleet', 'public', LOWER(tablename), LOWER(columnname), columnnumber,
              CAST(columndatatype AS VARCHAR(80)), 'YES'
       FROM sys.syscolumns JOIN sys.systables ON referenceid = tableid""",
]


def test_missing_source_raises_error_naming_the_setting(spark):
    with pytest.raises(MissingSettingsError, match="source"):
        catalog_inventory(spark, None)


def test_preflight_passes_after_applying_migrations(spark, tmp_path):
    with duckdb.connect() as conn:

        def snapshot_catalog(name: str) -> str:
            query = "SELECT *, TIMESTAMP '2024-01-01' AS captured_at FROM information_schema."
            views = {
                f"info_{v}": pa.table(conn.sql(query + v))
                for v in ("tables", "columns")
            }
            return save_tables(
                tmp_path / name, **{n: v.to_pylist() for n, v in views.items()}
            )

        conn.execute("CREATE SCHEMA public; USE public")
        conn.execute(
            "CREATE TABLE dim_combustible (id_combustible INT, combustible TEXT)"
        )
        conn.execute('CREATE TABLE dim_empresa (ruc TEXT, "Odd ""one" INT NOT NULL)')
        migrations = sorted(
            preflight_migrations(spark, snapshot_catalog("before")).collect()
        )
        for migration in migrations:
            conn.execute(migration.statement)
        assert "dim_combustible" not in {
            migration.table_name for migration in migrations
        }
        assert_rows(
            load_preflight(spark, snapshot_catalog("after")).select("status"),
            [("ready",)] * 6,
        )


def test_sorted_part_files_concatenate_to_each_listing(
    spark, odd_dir, tmp_path, as_if_large
):
    expected = defaultdict(str)
    actual = defaultdict(str)
    for row in sorted(schema_listing_export(spark, odd_dir, str(tmp_path)).collect()):
        expected[row.table_catalog] += row.line + "\n"
    part_files = sorted(tmp_path.glob("listings/*/part-*"))
    for part_file in part_files:
        actual[
            unquote(part_file.parent.name.partition("=")[2])
        ] += part_file.read_bytes().decode()
    assert actual == expected
    assert len(part_files) > len(expected)
