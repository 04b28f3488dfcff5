"""Data quality checks run on the registry before it is loaded."""

from starloom.quality.feedback import (
    duplicate_workbooks,
    redelivery_changes,
    unit_repairs,
    workbook_bad_cells,
)
from starloom.quality.profiling import (
    date_parse_audit,
    key_dependency_check,
    registry_profile,
    repeated_rows,
)
from starloom.quality.screening import (
    quarantine_implausible_rows,
    specification_outliers,
    vehicle_attribute_conflicts,
)

__all__ = [
    "date_parse_audit",
    "duplicate_workbooks",
    "key_dependency_check",
    "quarantine_implausible_rows",
    "redelivery_changes",
    "registry_profile",
    "repeated_rows",
    "specification_outliers",
    "unit_repairs",
    "vehicle_attribute_conflicts",
    "workbook_bad_cells",
]
