"""Approximate aggregation and sampling jobs."""

from starloom.estimates.sampling import audit_sample
from starloom.estimates.summaries import (
    approx_dimension_sizes,
    approx_fleet_rollup,
    approx_heavy_keys,
    approx_weight_quantiles,
)

__all__ = [
    "approx_dimension_sizes",
    "approx_fleet_rollup",
    "approx_heavy_keys",
    "approx_weight_quantiles",
    "audit_sample",
]
