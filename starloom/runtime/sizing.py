"""DataFrame size estimates, used to skip safeguards that only large inputs need."""

import re

from pyspark.sql import DataFrame

REPARTITION_BYTES_PER_CORE = 4 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as in `explain("cost")`, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast join threshold."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimated_bytes(df) <= int(amount) * 1024 ** " kmgtp".index(unit or " ")


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input already has enough splits and is returned without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) > n_cores * REPARTITION_BYTES_PER_CORE:
        return df
    return df.repartition(n_cores, *keys)
