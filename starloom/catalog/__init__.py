"""Jobs that analyze database metadata from information_schema."""

from starloom.catalog.comparison import (
    catalog_layout_variants,
    catalog_schema_drift,
    load_preflight,
)
from starloom.catalog.dry_run import load_dry_run
from starloom.catalog.inventory import (
    catalog_base_tables,
    catalog_inventory,
    catalog_table_columns,
    schema_listing_export,
)
from starloom.catalog.migrations import preflight_migrations

__all__ = [
    "catalog_base_tables",
    "catalog_inventory",
    "catalog_layout_variants",
    "catalog_schema_drift",
    "catalog_table_columns",
    "load_dry_run",
    "load_preflight",
    "preflight_migrations",
    "schema_listing_export",
]
