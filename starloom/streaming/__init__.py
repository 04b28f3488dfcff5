"""Structured Streaming jobs that resume after a restart without losing or duplicating rows."""

from starloom.streaming.loaders import (
    stream_star_load,
    stream_warehouse_lookup,
    stream_workbook_ingest,
)
from starloom.streaming.monitors import (
    stream_arrival_audit,
    stream_current_vehicles,
    stream_distinct_permits,
    stream_double_listings,
)

__all__ = [
    "stream_arrival_audit",
    "stream_current_vehicles",
    "stream_distinct_permits",
    "stream_double_listings",
    "stream_star_load",
    "stream_warehouse_lookup",
    "stream_workbook_ingest",
]
