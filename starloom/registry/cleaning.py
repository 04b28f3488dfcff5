"""Convert raw columns to warehouse names and types. Strings are never trimmed or case-folded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from starloom.functions.dates import parse_date
from starloom.functions.numbers import (
    is_invalid_integer,
    to_nullable_double,
    to_nullable_int,
)
from starloom.functions.values import sentinel_to_null
from starloom.operators.columns import rename_columns, select_columns
from starloom.registry.layout import (
    CLEAN_COLUMNS,
    DATE_COLUMNS,
    INTEGER_COLUMNS,
    MEASURES,
    OPEN_END,
    ROW_ID,
    WAREHOUSE_NAMES,
)
from starloom.sources.tables import read_table


class NotWholeNumberError(ValueError):
    """Raised when a year or count is fractional, non-numeric or overflows a 64-bit integer."""


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw registry table."""
    return read_table(spark, data_dir, "registry")


def read_clean(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read and clean the given registry columns."""
    return clean(read_registry(spark, data_dir), *names)


def clean(raw_df: DataFrame, *names: str) -> DataFrame:
    """Rename and cast raw columns, batch or streaming. `names` are the cleaned columns to keep.

    Unparseable dates, the no-expiry sentinel and NaN become null. A non-integer year or count
    fails the job. Non-sheet columns pass through unchanged.
    """
    df = rename_columns(raw_df, WAREHOUSE_NAMES)
    if names:
        df = select_columns(df, names)
    cast_cols = (*DATE_COLUMNS, *INTEGER_COLUMNS, *MEASURES)
    return df.withColumns(
        {c: _cast_column(c, dtype) for c, dtype in df.dtypes if c in cast_cols}
    )


def _cast_column(name: str, dtype: str) -> Column:
    col = F.col(name)
    if name in INTEGER_COLUMNS:
        return to_nullable_int(col, dtype, name)
    if name in MEASURES:
        return to_nullable_double(col, dtype, name)
    parsed_date = parse_date(col)
    return (
        sentinel_to_null(parsed_date, OPEN_END)
        if name == "vigencia_hasta"
        else parsed_date
    )


def require_whole_numbers(raw_df: DataFrame) -> None:
    """Validate integer columns before any write, raising an error that lists all invalid ones.

    `clean` alone fails lazily, and only on the columns that a job actually evaluates.
    """
    int_cols = [name for name in INTEGER_COLUMNS if name in raw_df.columns]
    dtypes = dict(raw_df.dtypes)
    invalid_counts = raw_df.agg(
        *[count_if(is_invalid_integer(F.col(c), dtypes[c])) for c in int_cols]
    ).first()
    errors = [
        f"{name} ({n_rows} rows)"
        for name, n_rows in zip(int_cols, invalid_counts)
        if n_rows
    ]
    if errors:
        raise NotWholeNumberError("not a whole number: " + ", ".join(errors))


def clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registry rows with warehouse names, parsed dates, and integer years and counts."""
    raw_df = read_registry(spark, data_dir)
    require_whole_numbers(raw_df)
    return clean(raw_df, ROW_ID, *CLEAN_COLUMNS)
