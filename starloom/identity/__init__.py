"""Entity resolution for companies and vehicles with multiple spellings or identifiers."""

from starloom.identity.companies import (
    company_identity_clusters,
    company_master_names,
    similar_company_names,
)
from starloom.identity.spellings import standardize_spellings
from starloom.identity.vehicles import vehicle_best_record, vehicle_identity_clusters

__all__ = [
    "company_identity_clusters",
    "company_master_names",
    "similar_company_names",
    "standardize_spellings",
    "vehicle_best_record",
    "vehicle_identity_clusters",
]
