"""Strict numeric parsing. Spark's built-in casts trim, truncate and accept strings such as "NaN".

Expressions for numeric columns are deliberately short: codegen emits all cleaning logic for a row
as a single method, and the JVM does not JIT-compile methods larger than 8,000 bytes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnan,
    length,
    lit,
    raise_error,
    regexp_extract,
    rint,
    rtrim,
    when,
    zeroifnull,
)

# ASCII decimals with optional sign, point and exponent; no padding and no thousands separators.
DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"
# Captures the integer digits, fractional digits and exponent of a valid decimal.
NUMBER_PARTS_PATTERN = r"\A[+-]?(\d*+)\.?(\d*+)[eE]?(.*)"
BIGINT_LIMIT = 2.0**63
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")


def without_nan(number: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(number), number)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def positive_or_null(number: Column) -> Column:
    """Return the number if it is finite and positive, otherwise null."""
    return when((number > 0) & (number < float("inf")), number)


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null unless it matches `DECIMAL_PATTERN`."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse a string as a bigint, returning null if invalid. Accepts "2.0" and "2e3"."""
    int_digits, frac_digits, exponent = (
        regexp_extract(text, NUMBER_PARTS_PATTERN, n) for n in (1, 2, 3)
    )
    n_significant = length(rtrim(concat(int_digits, frac_digits), lit("0")))
    is_integer = n_significant <= length(int_digits) + zeroifnull(
        exponent.try_cast("double")
    )
    # Cast via decimal to preserve precision; range-check as double to reject extreme exponents.
    in_range = F.abs(text.try_cast("double")) <= BIGINT_LIMIT
    return (
        when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(DECIMAL_PATTERN), None)
        .when(n_significant == 0, 0)
        .when(is_integer & in_range, text.try_cast("decimal(20,0)").try_cast("bigint"))
    )


def is_invalid_integer(value: Column, sql_type: str) -> Column:
    """Check whether a value of `sql_type` is anything other than a 64-bit integer, null or NaN."""
    if sql_type in INTEGER_TYPES:
        return lit(False)
    if sql_type in FLOATING_TYPES:
        out_of_range = (value < -BIGINT_LIMIT) | (value >= BIGINT_LIMIT)
        return ~isnan(value) & (out_of_range | (value != rint(value)))
    return value.isNotNull() & parse_whole_number(value.cast("string")).isNull()


def to_nullable_int(value: Column, sql_type: str, label: str) -> Column:
    """Cast from `sql_type` to bigint. NaN becomes null; non-integers raise, naming `label`."""
    if sql_type in (*INTEGER_TYPES, *FLOATING_TYPES):
        int_value = without_nan(value).cast("bigint")
    else:
        int_value = parse_whole_number(value.cast("string"))
    cast_error = _raise_cast_error(f"{label} is not a whole number: ", value)
    return when(is_invalid_integer(value, sql_type), cast_error).otherwise(int_value)


def to_nullable_double(value: Column, sql_type: str, label: str) -> Column:
    """Cast from `sql_type` to double. NaN becomes null; invalid strings raise, naming `label`."""
    if sql_type != "string":
        return without_nan(value.cast("double"))
    cast_error = _raise_cast_error(f"{label} is not a number: ", value)
    return when(value.isNotNull(), coalesce(parse_number(value), cast_error))


def _raise_cast_error(message: str, value: Column) -> Column:
    return raise_error(concat(lit(message), value.cast("string")))
