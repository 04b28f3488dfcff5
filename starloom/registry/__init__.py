"""Ingest vehicle registry workbooks, clean the data and build the star schema."""

from starloom.registry.cleaning import clean_registry
from starloom.registry.star import (
    company_dimension,
    fact_null_audit,
    fuel_dimension,
    permit_fact,
    registry_to_star,
    specifications_dimension,
    time_dimension,
    vehicle_dimension,
)
from starloom.registry.steps import (
    cleaned_null_counts,
    company_first_appearances,
    cutoff_months,
    expiry_cells,
    formatted_dates,
    loadable_cells,
    numbered_rows,
    parsed_dates,
    renamed_registry,
    rows_beside_stored_vehicles,
    rows_with_fuel,
    stored_specification_ids,
    stored_vehicle_ids,
    table_row_counts,
    vehicle_cells,
    vehicle_first_rows,
    whole_counts,
)

__all__ = [
    "clean_registry",
    "cleaned_null_counts",
    "company_dimension",
    "company_first_appearances",
    "cutoff_months",
    "expiry_cells",
    "fact_null_audit",
    "formatted_dates",
    "fuel_dimension",
    "loadable_cells",
    "numbered_rows",
    "parsed_dates",
    "permit_fact",
    "registry_to_star",
    "renamed_registry",
    "rows_beside_stored_vehicles",
    "rows_with_fuel",
    "specifications_dimension",
    "stored_specification_ids",
    "stored_vehicle_ids",
    "table_row_counts",
    "time_dimension",
    "vehicle_cells",
    "vehicle_dimension",
    "vehicle_first_rows",
    "whole_counts",
]
