"""Views of the cleaned registry that are shared across jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from starloom.functions.numbers import finite_or_null
from starloom.functions.values import is_identifier
from starloom.operators.dedup import get_first_per_key
from starloom.registry.layout import MEASURES, ROW_ID

LISTING_KEYS = ["placa", "fecha_corte"]
MAX_AGE = 100


def vehicles(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the first row for each non-null plate."""
    return get_first_per_key(df.dropna(subset="placa"), ["placa"], attributes, ROW_ID)


def get_listings(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the first row for each plate and snapshot date, excluding rows with a null key."""
    return get_first_per_key(
        df.dropna(subset=LISTING_KEYS), LISTING_KEYS, attributes, ROW_ID
    )


def vehicle_age() -> Column:
    """Return the vehicle's age in years at the snapshot date, or null if outside 0 to `MAX_AGE`."""
    year = F.year("fecha_corte")
    return when(col("anio_fab").between(year - MAX_AGE, year), year - col("anio_fab"))


def get_permit_periods(df: DataFrame) -> DataFrame:
    """Add each permit's validity period as first_day and last_day (`date.max` if open-ended).

    Excludes placeholder plates, permits with no start date and those that end before they start.
    """
    last_day = coalesce("vigencia_hasta", lit(date.max))
    return (
        df.where(is_identifier("placa"))
        .withColumns({"first_day": col("fecha_resolucion"), "last_day": last_day})
        .where(col("first_day") <= col("last_day"))
    )


def unpivot_measures(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot finite weights and sizes to `id_cols`, measure (column name) and measured (value)."""
    unpivoted_df = df.unpivot(list(id_cols), list(MEASURES), "measure", "measured")
    return unpivoted_df.where(finite_or_null(col("measured")).isNotNull())
