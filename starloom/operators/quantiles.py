"""Exact medians for groups of any size. Spark's own `median` keeps a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.operators.joins import join_lookup
from starloom.operators.numbering import add_running_total


def grouped_median(
    counts: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    frequency_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the median of each group from non-null values and their frequencies.

    For an even count, the median is the mean of the two middle values.
    """
    value_counts = counts.groupBy(*group_by, value_col).agg(
        F.sum(frequency_col).alias("_n")
    )
    cumulative = add_running_total(
        value_counts, "_through", col("_n"), group_by, [value_col]
    )
    totals = cumulative.groupBy(*group_by).agg(F.sum("_n").alias("_total"))
    # Each value covers the ranks (prior_count, running_count]. One or two values span the midpoint.
    running_count = col("_through")
    total = col("_total")
    prior_count = running_count - col("_n")
    return (
        join_lookup(cumulative, totals, group_by)
        .where((2 * prior_count <= total) & (2 * running_count >= total))
        .groupBy(*group_by)
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col))
    )
