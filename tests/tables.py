"""Schemas and builders for test input tables. All companies, tax IDs and plates are fictitious."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.registry.layout import (
    INTEGER_COLUMNS,
    MEASURES,
    SHEET_COLUMNS,
    STAR,
    column_type,
)

NAN, INF = float("nan"), float("inf")
TEXT, MOMENT = pa.string(), pa.timestamp("us")
ARROW_TYPES = {
    "string": TEXT,
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}
CATALOG_TABLE = {
    "table_catalog": TEXT,
    "captured_at": MOMENT,
    "table_schema": TEXT,
    "table_name": TEXT,
}

SCHEMAS = {
    "registry": {
        "row_id": pa.int64(),
        "src_file": TEXT,
        "received_at": MOMENT,
        **{
            n: pa.float64() if n in (*INTEGER_COLUMNS, *MEASURES) else TEXT
            for n in SHEET_COLUMNS
        },
        "observaciones": TEXT,
    },
    "workbooks": {"file_path": TEXT, "modified_at": MOMENT, "file_bytes": pa.binary()},
    **{
        table: {name: ARROW_TYPES[column_type(name)] for name in STAR.columns_of(table)}
        for table in STAR.table_names
    },
    "info_tables": {**CATALOG_TABLE, "table_type": TEXT},
    "info_columns": {
        **CATALOG_TABLE,
        "column_name": TEXT,
        "ordinal_position": pa.int32(),
        "data_type": TEXT,
        "is_nullable": TEXT,
    },
    "orders": {
        "o_orderkey": pa.int64(),
        "o_custkey": pa.int64(),
        "o_orderstatus": TEXT,
        "o_totalprice": pa.float64(),
        "o_orderdate": MOMENT,
        "o_orderpriority": TEXT,
    },
}


def save_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder`. Omitted tables are empty; omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(table, folder / f"{name}.parquet", write_statistics=False)
    return str(folder)


def make_registry_rows(*rows: dict) -> list[dict]:
    """Build registry rows, defaulting to increasing row IDs and a single source file."""
    defaults = {"src_file": "a.xlsx", "received_at": datetime(2023, 6, 1)}
    return [{"row_id": 10 * i, **defaults, **row} for i, row in enumerate(rows, 1)]
