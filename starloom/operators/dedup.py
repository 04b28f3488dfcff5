"""Deduplication and top-N selection by key.

Every task reduces its own rows before the shuffle, so a skewed key covering a third of the table
costs no more than any other. Key matching is null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct


def get_distinct_keys(
    df: DataFrame, keys: Sequence[str], order_by: str, *aggs: Column
) -> DataFrame:
    """Return the distinct keys, each with its minimum `order_by` value.

    `aggs` are additional aggregates computed over all rows for each key.
    """
    return df.groupBy(*keys).agg(F.min(order_by).alias(order_by), *aggs)


def get_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    order_by: str,
    *aggs: Column
) -> DataFrame:
    """Like `get_distinct_keys`, but add the attributes of each key's first row, including nulls.

    `order_by` must be unique within a key.
    """
    if not attributes:
        return get_distinct_keys(df, keys, order_by, *aggs)
    first = min_by(struct(*attributes), order_by).alias("_first")
    return (
        get_distinct_keys(df, keys, order_by, first, *aggs)
        .select("*", "_first.*")
        .drop("_first")
    )


def get_last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the keys, `order_by` columns and attributes of each key's last row. Nulls sort first.

    The combination of `order_by` columns must be unique within a key.
    """
    last = F.max(struct(*order_by, *attributes))
    return df.groupBy(*keys).agg(last.alias("_last")).select(*keys, "_last.*")


def get_unambiguous_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key`, dropping any key whose rows have conflicting values."""
    attributes = struct(*[name for name in df.columns if name != key])
    return (
        df.groupBy(key)
        .agg(F.min(attributes).alias("_least"), F.max(attributes).alias("_greatest"))
        .where(col("_least") == col("_greatest"))
        .select(key, "_least.*")
    )


def get_top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For n up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark keeps only n rows
    per group in each task before the shuffle, so the window never processes a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)
