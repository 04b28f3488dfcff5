"""Helpers for building small XLSX files in tests."""

import io
from collections.abc import Sequence
from xml.sax.saxutils import escape
from zipfile import ZIP_STORED, ZipFile

from starloom.registry.layout import SHEET_HEADERS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
HEADERS = [aliases[0] for aliases in SHEET_HEADERS.values()]

# Style 1 is a built-in date format, style 2 a custom date format, and style 3 a length in metres.
STYLES_XML = (
    f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>'
    '<numFmt numFmtId="164" formatCode="[$-C0A]dd/mm/yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; m&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    "</cellXfs></styleSheet>"
)


class RawCell(str):
    """Raw cell XML inserted after the cell reference attribute, such as 't="b"><v>1</v>'."""


def _build_cell_xml(value, cell_ref: str) -> str:
    if isinstance(value, RawCell):
        return f'<c r="{cell_ref}" {value}</c>'
    if isinstance(value, str):
        return f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'


def _get_column_letters(index: int) -> str:
    return (_get_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _build_sheet_xml(rows: Sequence[Sequence]) -> str:
    rows_xml = ""
    for row_number, row in enumerate(rows, 1):
        cells_xml = "".join(
            _build_cell_xml(value, f"{_get_column_letters(i)}{row_number}")
            for i, value in enumerate(row)
        )
        rows_xml += f'<row r="{row_number}">{cells_xml}</row>' if row else ""
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(relationships, 1)
    )
    return (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships_xml}</Relationships>'
    )


def build_workbook(
    rows: Sequence[Sequence], shared_strings: Sequence[str] = (), epoch_year: int = 1900
) -> bytes:
    """Build a workbook with `rows` in its first sheet, stored as sheet2.xml after a dummy sheet."""
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">'
            f'<workbookPr date1904="{int(epoch_year == 1904)}"/><sheets>'
            '<sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="X" sheetId="1" r:id="rId1"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        "xl/worksheets/sheet1.xml": _build_sheet_xml([["RUC"], ["decoy"]]),
        "xl/worksheets/sheet2.xml": _build_sheet_xml(rows),
    }
    return build_zip_archive(parts)


def build_zip_archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_STORED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_registry_workbook(*rows: dict, without: Sequence[str] = ()) -> bytes:
    """Build a registry workbook from rows keyed by header, omitting the columns in `without`."""
    headers = [header for header in HEADERS if header not in without]
    return build_workbook(
        [headers, *[[row.get(header) for header in headers] for row in rows]]
    )


def make_workbook_rows(files: dict[str, bytes]) -> list[dict]:
    return [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]
