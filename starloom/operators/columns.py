"""Rename, validate and reshape columns. Unlike in Spark, column names are case-sensitive."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starloom.functions.dates import month_of, year_of
from starloom.functions.numbers import FLOATING_TYPES, without_nan

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, names: Iterable[str]):
        self.names = tuple(names)
        super().__init__("missing mandatory columns: " + ", ".join(self.names))


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from file headers."""
    return col("`" + name.replace("`", "``") + "`")


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename the listed columns, ignoring any that are not in `df`."""
    return df.toDF(*[new_names.get(name, name) for name in df.columns])


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a single `MissingColumnsError` listing all missing columns, if there are any."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(missing)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order. All must exist."""
    require_columns(df, names)
    return df.select(*[column(name) for name in names])


def present_columns(df: DataFrame, optional: Sequence[str]) -> list[str]:
    """Return the optional columns present in `df` and log a warning for the missing ones."""
    present = set(df.columns)
    missing = [name for name in optional if name not in present]
    if missing:
        log.warning("optional columns are absent: %s", ", ".join(missing))
    return [name for name in optional if name in present]


def conform_columns(
    df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select the required columns and any optional ones that exist."""
    return select_columns(df, [*required, *present_columns(df, optional)])


def drop_null_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of the named columns is null or NaN."""
    require_columns(df, names)
    return df.dropna(subset=list(names))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so that the two compare equal."""
    float_cols = [name for name, dtype in df.dtypes if dtype in FLOATING_TYPES]
    return df.withColumns({name: without_nan(column(name)) for name in float_cols})


def add_date_parts(
    df: DataFrame, date_col: str, year_col: str, month_col: str
) -> DataFrame:
    """Add the year and the month (1 to 12) of a date column, as bigints."""
    return df.withColumns({year_col: year_of(date_col), month_col: month_of(date_col)})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
