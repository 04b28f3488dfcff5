"""Shared model helpers: train/test splits, features and deterministic partitioning."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnull, lit, when

TRAINING_END = date(2024, 1, 1)

MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 500_000


def assign_temporal_split(label_col: str, training_end: date) -> Column:
    """Assign "train" or "test" by the date received, or "unknown" if the label is null."""
    is_before_cutoff = col("received_at").cast("date") < lit(training_end)
    return (
        when(isnull(label_col), "unknown")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )


def indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def feature_vector(columns: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*columns))


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort by `keys` so that the layout depends only on the data.

    MLlib generates random numbers per partition, so seeded results are reproducible only if
    partitioning and row order are independent of the cluster and the input files.
    """
    n_partitions = max(MIN_PARTITIONS, math.ceil(n_rows / ROWS_PER_PARTITION))
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
