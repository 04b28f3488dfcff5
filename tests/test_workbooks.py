"""Tests for workbook parsing, validation and loading. Files are synthetic, some deliberately corrupt."""

import io
import re
from datetime import datetime
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pytest

from starloom.quality import duplicate_workbooks, workbook_bad_cells
from tests.support import assert_rows, rows_of
from tests.tables import save_tables
from tests.workbook_files import (
    build_registry_workbook,
    make_workbook_rows,
)

SHARED_STRINGS = [
    "<si><t>shared</t></si>",
    "<si><r><t>in </t></r><r><t>runs</t></r><rPh><t>reading</t></rPh></si>",
]


@pytest.fixture
def stored(tmp_path):
    """Provide a function that saves files as the workbooks table and returns the data directory."""
    return lambda files: save_tables(
        tmp_path / "input", workbooks=make_workbook_rows(files)
    )


def test_reports_invalid_cell_locations(spark, stored):
    content = build_registry_workbook(
        {"N_EJES": 2.5, "ALTO": 2.5}, {"ANIO_FAB": "old", "ALTO": "N/A"}
    )
    assert_rows(
        workbook_bad_cells(spark, stored({"a": content, "b": b"junk"})),
        [
            ("a", 2, "n_ejes", "2.5", "not_whole"),
            ("a", 3, "anio_fab", "old", "not_a_number"),
        ],
    )


def test_duplicate_workbooks_reference_earliest_file(spark, tmp_path):
    file_specs = [("a", 2, b"x"), ("b", 1, b"x"), ("c", 1, b"x"), ("d", 1, b"y")]
    files = [
        {
            "file_path": path,
            "modified_at": datetime(2025, 1, day),
            "file_bytes": content,
        }
        for path, day, content in file_specs
    ]
    duplicates_df = duplicate_workbooks(spark, save_tables(tmp_path, workbooks=files))
    assert_rows(duplicates_df.select("file_path", "copy_of"), [("a", "b"), ("c", "b")])
