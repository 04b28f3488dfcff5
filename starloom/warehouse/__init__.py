"""Loading, exporting, auditing and repairing the stored warehouse."""

from starloom.warehouse.exports import copy_text_export, copy_text_reload
from starloom.warehouse.loads import (
    incremental_star_load,
    load_restart,
    warehouse_append_report,
)
from starloom.warehouse.retention import archive_old_periods
from starloom.warehouse.upkeep import (
    adopt_orphan_ids,
    warehouse_broken_references,
    warehouse_compaction,
    warehouse_dimension_audit,
    warehouse_flatten,
)
from starloom.warehouse.vehicles import reconcile_vehicles, upsert_vehicle_dimension

__all__ = [
    "adopt_orphan_ids",
    "archive_old_periods",
    "copy_text_export",
    "copy_text_reload",
    "incremental_star_load",
    "load_restart",
    "reconcile_vehicles",
    "upsert_vehicle_dimension",
    "warehouse_append_report",
    "warehouse_broken_references",
    "warehouse_compaction",
    "warehouse_dimension_audit",
    "warehouse_flatten",
]
