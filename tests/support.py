"""Test helpers for comparing DataFrames with expected rows or SQL, and for simulating crashes."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.runtime.storage import Storage
from starloom.sources.folder_tables import FolderTable


def rows_of(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float values first, so rounding error in sums does not reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float)]
        return exact, [
            f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order.

    Floats are compared with a relative tolerance of 1e-9.
    """
    actual = rows_of(df)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files), hive_partitioning=False).create_view(
                path.stem
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match the result of `sql` over `data_dir`."""
    expected = run_sql(sql, data_dir)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert_rows(df, rows_of(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


@contextmanager
def plans_on_the_way_to(part_of_path: str) -> Iterator[list[str]]:
    """Capture the physical plans of appends to tables whose path contains `part_of_path`."""
    plans, original_append = [], FolderTable.append

    def explain_and_append(table: FolderTable, rows: DataFrame, *args, **kwargs) -> int:
        if part_of_path in table.path:
            plans.append(get_physical_plan(rows))
        return original_append(table, rows, *args, **kwargs)

    with patch.object(FolderTable, "append", explain_and_append):
        yield plans


@contextmanager
def shuffled_on_the_way_to(part_of_path: str) -> Iterator[set[str]]:
    """Capture the columns shuffled by appends to tables whose path contains `part_of_path`.

    The yielded set is populated when the context exits.
    """
    shuffled_columns = set()
    with plans_on_the_way_to(part_of_path) as plans:
        yield shuffled_columns
    for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans)):
        shuffled_columns.update(re.findall(r"(\w+)#", columns))


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def crash_before_commit(part_of_path: str):
    """Return a patch that raises `SimulatedCrash` after a load is written but before it commits.

    Only loads whose target path contains `part_of_path` are affected.
    """
    original_rename = Storage.rename

    def rename_or_crash(storage: Storage, source: str, target: str) -> None:
        if part_of_path in target and "/load=" in target:
            raise SimulatedCrash
        original_rename(storage, source, target)

    return patch.object(Storage, "rename", rename_or_crash)
