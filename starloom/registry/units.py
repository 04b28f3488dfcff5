"""Valid ranges and unit normalization for the registry's numeric columns."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, when


class UnitScale(NamedTuple):
    """A valid range and the divisor that converts from `wrong_unit` to the expected unit."""

    lowest: float
    highest: float
    wrong_unit: str
    factor: float


TONNES = UnitScale(0.01, 200.0, "kg", 1000.0)
METRES = UnitScale(0.5, 50.0, "cm", 100.0)
UNIT_SCALES = {
    "carga_util": TONNES,
    "p_seco": TONNES,
    "p_bruto": TONNES,
    "largo": METRES,
    "ancho": METRES,
    "alto": METRES,
}
MAX_COUNT = 100


def normalize_measure(name: str) -> Column:
    """Return a raw weight, size or count in its expected unit, or null if it is out of range."""
    value = col(name).cast("double")
    if name not in UNIT_SCALES:
        return when(value.between(0, MAX_COUNT), value)
    scale = UNIT_SCALES[name]
    normalized = when(value > scale.highest, value / scale.factor).otherwise(value)
    return when(normalized.between(scale.lowest, scale.highest), normalized)
