from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType
from starloom.registry.layout import STAR
from starloom.sources.copy_text import read_copy_text, write_copy_text
from starloom.sources.tables import create_small_df
from starloom.warehouse.exports import export_tables
from starloom.warehouse.upkeep import read_warehouse
from tests.support import assert_rows, sort_rows, rows_of
from tests.tables import NAN

SCHEMA = (
    StructType()
    .add("id", "long")
    .add("name", "string")
    .add("weight", "double")
    .add("day", "date")
    .add("remark", "string")
)
TEXTS = st.none() | st.text(st.characters(codec="utf-8")).filter(
    lambda text: text != "\\N"
)
ROWS = st.tuples(
    st.none() | st.integers(-(2**63), 2**63 - 1),
    TEXTS,
    st.none() | st.floats(allow_nan=False),
    st.none() | st.dates(),
    TEXTS,
)


def assert_round_trip(spark, rows, path):
    assert write_copy_text(create_small_df(spark, rows, SCHEMA), str(path)) == len(rows)
    assert rows_of(read_copy_text(spark, str(path), SCHEMA)) == sort_rows(rows)


def test_writes_expected_bytes(spark, tmp_path):
    rows = [
        (1, " Ñ\\ ", 27.0, date(2023, 1, 5), ""),
        (None, 'a"b', NAN, None, "c\td\r\n"),
    ]
    write_copy_text(
        create_small_df(spark, rows, SCHEMA).coalesce(1), str(tmp_path / "out")
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    expected = '1\t Ñ\\ \t27.0\t2023-01-05\t\n\\N\t"a""b"\t\\N\t\\N\t"c\td\r\n"\n'
    assert part_file.read_bytes() == expected.encode()


def test_special_character_combinations_round_trip(spark, tmp_path):
    special_chars = ['"', "\t", "\n", "\r", "\\", " ", "#", "\0", "\ufeff", "a"]
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product(special_chars, repeat=size)
    ]
    assert_round_trip(
        spark, [(1, text, None, None, text) for text in texts], tmp_path / "out"
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(ROWS, min_size=10, max_size=40))
def test_arbitrary_rows_round_trip(spark, tmp_path_factory, rows):
    assert_round_trip(spark, rows, tmp_path_factory.mktemp("rows") / "out")


def test_literal_null_marker_is_read_as_null(spark, tmp_path):
    path = str(tmp_path / "out")
    write_copy_text(
        create_small_df(spark, [(1, "\\N", None, None, "\\N ")], SCHEMA), path
    )
    assert_rows(read_copy_text(spark, path, SCHEMA), [(1, None, None, None, "\\N ")])


def test_export_writes_one_directory_per_table_and_returns_row_counts(
    spark, small_dir, tmp_path
):
    tables = read_warehouse(spark, small_dir)
    row_counts = export_tables(spark, tables, str(tmp_path))
    for name in STAR.table_names:
        reloaded_df = read_copy_text(spark, str(tmp_path / name), tables[name].schema)
        assert row_counts[name] == tables[name].count() == reloaded_df.count()
