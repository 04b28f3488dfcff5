"""Single-pass, bounded-memory sketches for distinct counts, quantiles and frequent values."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    inline,
    kll_sketch_agg_double,
    spark_partition_id,
)

# 2^14 registers give a standard error of 0.8 percent in at most 16 KB.
DISTINCT_SKETCH_BITS = 14
# Gives a maximum rank error of about 0.07 percent in a sketch of about 100 KB.
QUANTILE_SKETCH_SIZE = 4096
MERGE_GROUPS = 512


def merge_group_key() -> Column:
    """Return a grouping key for a two-stage merge, so that no single task merges every sketch."""
    return spark_partition_id() % MERGE_GROUPS


def distinct_sketch(hashed: Column) -> Column:
    """Aggregate 64-bit hashes into a mergeable HyperLogLog sketch; nulls are not counted."""
    return hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)


def quantile_sketch(value: Column) -> Column:
    """Aggregate doubles into a mergeable KLL sketch; nulls are not counted."""
    return kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE)


def frequent_values(
    df: DataFrame, exprs: Mapping[str, Column], min_share: float, tracked: int
) -> DataFrame:
    """Estimate which values of each expression occur in at least `min_share` of the rows.

    Returns name, value, est_rows and share; null counts as a value. All expressions must have the
    same type. Each task keeps `tracked` counters per expression, and the error in a share is less
    than 3.5 / `tracked`.
    """
    aliases = {name: f"_value{index}" for index, name in enumerate(exprs)}
    sketches = [
        expr(f"approx_top_k_accumulate({alias}, {tracked})").alias(name)
        for name, alias in aliases.items()
    ]
    k = min(tracked, math.ceil(2 / min_share))
    top_k = expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {k})")
    return (
        df.select(
            merge_group_key().alias("_group"),
            *[exprs[n].alias(a) for n, a in aliases.items()],
        )
        .groupBy("_group")
        .agg(count("*").alias("_n_rows"), *sketches)
        .unpivot("_n_rows", list(aliases), "name", "sketch")
        .groupBy("name")
        .agg(F.sum("_n_rows").alias("_n_rows"), top_k.alias("leaders"))
        .select("name", "_n_rows", inline("leaders").alias("value", "est_rows"))
        .withColumn("share", col("est_rows") / col("_n_rows"))
        .where(col("share") >= min_share)
        .drop("_n_rows")
    )
