"""Tests for shared and backend-specific behavior of the folder and database warehouses."""

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType
from starloom.sources.folder_tables import FolderTable, FolderWarehouse, VersionedTable
from starloom.sources.tables import create_small_df
from tests.support import assert_rows

SCHEMA = StructType().add("id", "long").add("name", "string")
ROWS = [(1, None), (2, ""), (3, " Ñu "), (4, "x" * 50_000), (2**40, "a'b")]


@pytest.fixture
def rows(spark):
    return create_small_df(spark, ROWS, SCHEMA).repartition(3)


@pytest.fixture
def folders(spark, tmp_path):
    warehouse = FolderWarehouse(spark, str(tmp_path)).create({"members": SCHEMA})
    warehouse.table("members").refuse_nulls("id")
    return warehouse


@pytest.fixture(params=["folders", "database"])
def target(request):
    return request.getfixturevalue(request.param)


def test_append_is_idempotent_per_load_id(spark, tmp_path, rows):
    table = FolderTable(spark, str(tmp_path)).create(SCHEMA)
    assert [table.append(rows, "first"), table.append(rows, "first")] == [5, 0]
    assert_rows(table.read(), ROWS)


def test_readers_ignore_uncommitted_staging_files(spark, tmp_path, rows):
    table = FolderTable(spark, str(tmp_path)).create(SCHEMA)
    table.append(rows)
    rows.write.parquet(str(tmp_path / "_staging-abandoned"))
    assert_rows(table.read(), ROWS)
    assert_rows(spark.read.parquet(str(tmp_path)).drop("load"), ROWS)


def test_upserts_overwrite_by_key_and_are_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], max_upserts=2)
    batches = [[(1, "a"), (None, "b")], [(1, None)], [], [(None, "c"), (2, "d")]]
    for version, batch in enumerate(batches):
        table.upsert(create_small_df(spark, batch, SCHEMA), version)
    table.upsert(create_small_df(spark, [(1, "replayed")], SCHEMA), version=3)
    assert_rows(table.read(), [(1, None), (None, "c"), (2, "d")])
    assert not any("000000000000" in path for path in table.read().inputFiles())


def test_old_versions_are_removed_from_table_dir(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], max_upserts=2)
    for version in range(12):
        table.upsert(
            create_small_df(spark, [(version % 2, str(version))], SCHEMA), version
        )
    assert_rows(table.read(), [(0, "10"), (1, "11")])
    assert len(list(tmp_path.glob("load=*"))) <= 6


def test_readers_have_snapshot_isolation(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(rows)
    snapshot_df = table.read()
    table.replace(rows.where("id = 1"))
    assert_rows(snapshot_df, ROWS)
    assert_rows(table.read(), ROWS[:1])
