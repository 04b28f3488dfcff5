"""Fleet and carrier reports."""

from starloom.reports.carriers import (
    carrier_fleet_growth,
    carrier_transfer_rank,
    top_carriers,
)
from starloom.reports.fleet import (
    fleet_age_profile,
    fleet_retention_cohorts,
    fuel_mix_by_build_year,
)
from starloom.reports.rollups import capacity_cube, fleet_by_month_and_fuel

__all__ = [
    "capacity_cube",
    "carrier_fleet_growth",
    "carrier_transfer_rank",
    "fleet_age_profile",
    "fleet_by_month_and_fuel",
    "fleet_retention_cohorts",
    "fuel_mix_by_build_year",
    "top_carriers",
]
