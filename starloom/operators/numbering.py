"""Consecutive IDs and running totals without processing a whole table or group in one task.

Rows are split into range partitions of roughly equal size. Each partition is numbered independently
and then offset by the preceding ones. Spark picks range boundaries by sampling, so the partitions
are materialized before offsets are computed: recomputation after executor loss must not move them.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from starloom.operators.joins import null_safe_join
from starloom.runtime.scratch import materialize, materialize_with_metrics

# monotonically_increasing_id() is the partition ID, followed by this many bits of row number.
ROW_NUMBER_BITS = 33


def add_surrogate_key(
    df: DataFrame, output_col: str, order_by: str, after: int = 0
) -> DataFrame:
    """Add consecutive IDs starting at `after` + 1, ordered by the unique column `order_by`."""
    position = col("_position")
    partition_id = shiftright(position, ROW_NUMBER_BITS).cast("int")
    partitioned, metrics = materialize_with_metrics(
        df.repartitionByRange(order_by)
        .sortWithinPartitions(order_by)
        .withColumn("_position", monotonically_increasing_id()),
        last_range=F.max(partition_id),
    )
    last_partition = metrics["last_range"] or 0
    # Collects only one count per shuffle partition, regardless of the number of rows.
    sizes = (
        dict(partitioned.groupBy(partition_id).count().collect())
        if last_partition
        else {}
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(last_partition)), initial=after + 1
    )
    surrogate_key = get(lit(list(offsets)), partition_id) + position % (
        1 << ROW_NUMBER_BITS
    )
    return partitioned.withColumn(output_col, surrogate_key).drop("_position")


def add_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the cumulative sum of `amount` within each group, including the current row.

    `order_by` must be unique within a group. A large group spans several range partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_ranges = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start earlier, so each partition has at most one offset.
    offsets = (
        partitioned.groupBy("_range", *group_by)
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            "_range",
            *group_by,
            F.sum("_subtotal").over(preceding_ranges).alias("_carried")
        )
        .where(col("_carried").isNotNull())
    )
    window = (
        Window.partitionBy("_range", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        null_safe_join(partitioned, broadcast(offsets), ["_range", *group_by], "left")
        .withColumn(
            output_col, F.sum(amount).over(window) + coalesce("_carried", lit(0))
        )
        .drop("_range", "_carried")
    )


def add_row_number(
    df: DataFrame,
    output_col: str,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Number each group's rows from 1, like `row_number` but for groups of any size."""
    return add_running_total(df, output_col, lit(1), group_by, order_by)
