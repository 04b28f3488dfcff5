"""Parse and format spreadsheet dates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_sub,
    month,
    try_to_date,
    typeof,
    weekday,
    when,
    year,
)

# The entire value must match yyyyMMdd, yyyyMMdd.0, yyyy-MM-dd or yyyy-MM-dd HH:mm:ss.
COMPACT_DATE_PATTERN = r"\A(?!0000)\d{8}(?:\.0)?\z"
DASHED_DATE_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)


def parse_date(cell: Column, formats: Sequence[str] = ()) -> Column:
    """Parse `cell` as a date, returning null instead of raising on invalid input.

    Accepts a string, a number such as 20230115, a date or a timestamp. `formats` lists
    fallback Spark datetime patterns, such as "dd/MM/yyyy".
    """
    text = _to_date_string(cell)
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    day = (
        when(text.rlike(COMPACT_DATE_PATTERN), iso_text)
        .when(text.rlike(DASHED_DATE_PATTERN), text.substr(1, 10))
        .try_cast("date")
    )
    return coalesce(day, *[try_to_date(text, pattern) for pattern in formats])


def _to_date_string(cell: Column) -> Column:
    """Cast to string without exponents or fractional seconds. Type checks are constant-folded."""
    data_type = typeof(cell)
    text = cell.cast("string")
    return (
        when(
            data_type.rlike("^(double|decimal)"),
            text.try_cast("decimal(20,1)").cast("string"),
        )
        .when(data_type.startswith("timestamp"), text.substr(1, 10))
        .otherwise(text)
    )


def format_date(day: Column) -> Column:
    """Format a date or timestamp as yyyy-MM-dd, preserving nulls."""
    return day.cast("date").cast("string")


def year_of(day: Column | str) -> Column:
    return year(day).cast("bigint")


def month_of(day: Column | str) -> Column:
    return month(day).cast("bigint")


def monday_of(day: Column) -> Column:
    """Return the Monday of the date's week, regardless of the session time zone."""
    return date_sub(day, weekday(day))
