"""Column expressions for sentinel values, placeholders and null-safe comparisons."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    col,
    grouping_id,
    isnull,
    lit,
    nullif,
    when,
    xxhash64,
)

from starloom.functions.numbers import parse_number


def sentinel_to_null(value: Column, sentinel: float | str | date) -> Column:
    """Replace `sentinel` with null. Numeric sentinels also match strings such as "99.0"."""
    if isinstance(sentinel, int | float):
        return when(~parse_number(value.cast("string")).eqNullSafe(sentinel), value)
    return nullif(value, lit(sentinel))


def is_identifier(col_name: str) -> Column:
    """Check for a nonzero digit, to exclude null and placeholders such as "S/N" or "00000000"."""
    text = col(col_name)
    return text.isNotNull() & text.rlike("[1-9]")


def key_hash(keys: Sequence[Column | str]) -> Column:
    """Compute a 64-bit hash of the key columns that is sensitive to the position of nulls."""
    return xxhash64(*keys, *[isnull(key) for key in keys])


def all_of(conditions: Sequence[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def count_true(conditions: Sequence[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return reduce(
        add, [when(condition, 1).otherwise(0) for condition in conditions], lit(0)
    )


def names_of_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true for the row, in input order."""
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names), "")


def differing_fields(left: Column, right: Column, fields: Sequence[str]) -> Column:
    """Return the names of the fields that differ between two structs, using null-safe equality."""
    return names_of_true_conditions(
        {name: ~left[name].eqNullSafe(right[name]) for name in fields}
    )


def rollup_depth(levels: Sequence[str]) -> Column:
    """Return the number of active grouping columns in a `rollup(*levels)` aggregation."""
    return (len(levels) - bit_count(grouping_id())).cast("int")
