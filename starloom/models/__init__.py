"""Models trained on the registry. Results are deterministic for a given input."""

from starloom.models.company_matching import company_match_model
from starloom.models.exits import predict_vehicle_exit
from starloom.models.imputation import predict_payload, predict_vehicle_class
from starloom.models.segments import specification_segments
from starloom.models.star_advisor import suggest_star_layout

__all__ = [
    "company_match_model",
    "predict_payload",
    "predict_vehicle_class",
    "predict_vehicle_exit",
    "specification_segments",
    "suggest_star_layout",
]
