"""Count, before a load, the rows that each database's types and NOT NULL constraints would reject.

Whether a column accepts a value depends only on which of six kinds the value is. Each table is
therefore scanned once and aggregated to row counts per kind mask, regardless of the number of
databases. A row's kind mask and a database's rejection mask are both sets of (column, kind) pairs,
encoded as bigint bitmasks.
"""

from collections.abc import Mapping
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_or,
    call_function,
    coalesce,
    col,
    create_map,
    lit,
    nullif,
    shiftright,
    substr,
    trim,
    when,
    zeroifnull,
)

from starloom.catalog.inventory import catalog_inventory
from starloom.catalog.source import DEFAULT_SCHEMA
from starloom.functions.numbers import (
    FLOATING_TYPES,
    INTEGER_PATTERN,
    INTEGER_TYPES,
    finite_or_null,
    parse_number,
)
from starloom.functions.values import names_of_true_conditions
from starloom.operators.columns import column, union_all
from starloom.operators.joins import join_lookup
from starloom.registry.cleaning import read_registry
from starloom.registry.star import build_registry_star
from starloom.runtime.scratch import materialize

# Null marker in the bulk-load text format.
NULL_TEXT = "\\N"


class ValueKind(IntEnum):
    """Value categories by width. A type that accepts one also accepts all lower ones except NULL."""

    NULL = 0
    SMALLINT = 1
    INTEGER = 2
    BIGINT = 3
    NUMBER = 4
    OTHER = 5


WIDEST_KIND = {
    "smallint": ValueKind.SMALLINT,
    "integer": ValueKind.INTEGER,
    "bigint": ValueKind.BIGINT,
    "numeric": ValueKind.NUMBER,
    "double precision": ValueKind.NUMBER,
}
MAX_COLUMNS = 63 // len(ValueKind)


def _infer_value_kind(value: Column, sql_type: str) -> Column:
    int_value = lit(None).cast("bigint")
    is_number = lit(sql_type in FLOATING_TYPES)
    if sql_type in INTEGER_TYPES:
        int_value = value
    elif sql_type == "string":
        value = trim(nullif(value, lit(NULL_TEXT)))
        int_value = when(value.rlike(INTEGER_PATTERN), value.try_cast("bigint"))
        is_number = finite_or_null(parse_number(value)).isNotNull()
    return (
        when(value.isNull(), ValueKind.NULL.value)
        .when(int_value.between(-(2**15), 2**15 - 1), ValueKind.SMALLINT.value)
        .when(int_value.between(-(2**31), 2**31 - 1), ValueKind.INTEGER.value)
        .when(int_value.isNotNull(), ValueKind.BIGINT.value)
        .when(is_number, ValueKind.NUMBER.value)
        .otherwise(ValueKind.OTHER.value)
    )


def _kind_bit(column_index: Column | int, kind: Column | int) -> Column:
    """Return the bit that represents `kind` for the column at `column_index`."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), column_index * len(ValueKind) + kind
    )


def _count_kind_masks(df: DataFrame) -> DataFrame:
    """Count rows per distinct kind mask, returning the mask in the `mix` column."""
    kinds = [_infer_value_kind(column(name), sql_type) for name, sql_type in df.dtypes]
    return df.groupBy(
        sum(_kind_bit(*pair) for pair in enumerate(kinds)).alias("mix")
    ).count()


def _refused(names: list[str]) -> Column:
    """Build the rejection mask for an inventory row, ignoring columns that are not in `names`."""

    def add_column_mask(mask: Column, column_def: Column) -> Column:
        index = array_position(lit(names), column_def["column_name"]).cast("int") - 1
        widest = create_map(
            *[lit(part) for item in WIDEST_KIND.items() for part in item]
        )
        first_rejected = (
            coalesce(widest[column_def["data_type"]], lit(ValueKind.OTHER.value)) + 1
        )
        type_mask = _kind_bit(index, len(ValueKind)) - _kind_bit(index, first_rejected)
        null_mask = when(
            column_def["is_nullable"] == "NO", _kind_bit(index, ValueKind.NULL.value)
        ).otherwise(0)
        return when(index >= 0, mask.bitwiseOR(type_mask + null_mask)).otherwise(mask)

    return aggregate("column_list", lit(0).cast("bigint"), add_column_mask)


def count_rejected_rows(
    tables: Mapping[str, DataFrame], inventory: DataFrame, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Count the rows in `tables` that each database in a `catalog_inventory` would reject.

    Only tables that exist in a database are checked against it.

    Returns table_catalog, table_name, n_rows, n_refused and refusing_columns.
    """
    if any(len(df.columns) > MAX_COLUMNS for df in tables.values()):
        raise ValueError(f"a dry run takes tables of up to {MAX_COLUMNS} columns")
    table_name = substr("table_key", lit(len(schema) + 2)).alias("table_name")

    def dispatch_by_table(build_expr) -> Column:
        cases = [
            when(col("table_name") == n, build_expr(df.columns))
            for n, df in tables.items()
        ]
        return coalesce(*cases)

    def decode_violations(names: list[str]) -> Column:
        masks = {
            name: shiftright("hits", names.index(name) * len(ValueKind))
            for name in sorted(names)
        }
        return names_of_true_conditions(
            {name: mask % 2 ** len(ValueKind) > 0 for name, mask in masks.items()}
        )

    targets = materialize(
        inventory.select("*", table_name)
        .where(col("table_name").isin(*tables))
        .select(
            "table_catalog", "table_name", dispatch_by_table(_refused).alias("refused")
        )
    )
    mask_counts = union_all(
        _count_kind_masks(df).withColumn("table_name", lit(n))
        for n, df in tables.items()
    )
    violations = col("mix").bitwiseAND(col("refused"))
    join_keys = ["table_name", "refused"]
    rejection_counts = (
        join_lookup(
            targets.select(*join_keys).distinct(),
            materialize(mask_counts),
            ["table_name"],
            "refused",
        )
        .groupBy(*join_keys)
        .agg(
            zeroifnull(F.sum("count")).alias("n_rows"),
            zeroifnull(F.sum(when(violations != 0, col("count")))).alias("n_refused"),
            bit_or(violations).alias("hits"),
        )
        .withColumn("refusing_columns", dispatch_by_table(decode_violations))
    )
    return join_lookup(
        targets, materialize(rejection_counts), join_keys, "table_catalog"
    ).drop("refused", "hits")


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and, without loading it, count the rows each database would reject."""
    star = build_registry_star(read_registry(spark, data_dir))
    return count_rejected_rows(star, catalog_inventory(spark, data_dir))
