"""Vehicle and permit history."""

from starloom.history.companies import company_name_history
from starloom.history.permits import (
    overlapping_permits,
    permit_coverage_gaps,
    permit_expiry_by_carrier,
    permit_lifecycles,
    permitted_vehicles_daily,
)
from starloom.history.vehicles import (
    holder_at_permit_date,
    snapshot_changes,
    vehicle_history,
    vehicle_transfer_flows,
)

__all__ = [
    "company_name_history",
    "holder_at_permit_date",
    "overlapping_permits",
    "permit_coverage_gaps",
    "permit_expiry_by_carrier",
    "permit_lifecycles",
    "permitted_vehicles_daily",
    "snapshot_changes",
    "vehicle_history",
    "vehicle_transfer_flows",
]
