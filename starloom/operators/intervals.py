"""Operators on date periods, stored as inclusive, non-null first_day and last_day columns.

Periods are reduced to one per key and start date before any window or array aggregation, so window
and array sizes are bounded by the number of dates, regardless of how many rows a key has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starloom.operators.joins import join_lookup
from starloom.runtime.scratch import materialize, materialize_with_count
from starloom.runtime.session import shuffle_partitions

PAIRS_PER_SLICE = 100_000


def period_length() -> Column:
    """Return the number of days in a row's period."""
    return (datediff("last_day", "first_day") + 1).cast("bigint")


def _with_running_max_end(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the longest period per key and start date, adding the latest prior end as `_reach`."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    longest = periods.groupBy(*keys, "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    return longest.withColumn("_reach", F.max("last_day").over(preceding))


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge duplicate, overlapping, nested and adjacent periods for each key."""
    after_gap = datediff("first_day", "_reach") > 1
    island_id = count_if(after_gap).over(Window.partitionBy(*keys).orderBy("first_day"))
    return (
        _with_running_max_end(periods, keys)
        .withColumn("_run", island_id)
        .groupBy(*keys, "_run")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("_run")
    )


def find_gaps(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the uncovered date ranges between each key's periods."""
    return (
        _with_running_max_end(periods, keys)
        .where(datediff("first_day", "_reach") > 1)
        .select(
            *keys,
            date_add("_reach", 1).alias("first_day"),
            date_sub("first_day", 1).alias("last_day"),
        )
    )


def clip_periods(periods: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Clip periods to the inclusive range from `start` to `end`. None leaves a side unbounded."""
    clipped = {
        "first_day": greatest("first_day", lit(start)),
        "last_day": least("last_day", lit(end)),
    }
    return periods.withColumns(clipped).where(col("first_day") <= col("last_day"))


def count_per_day(
    periods: DataFrame,
    groups: DataFrame,
    start: date,
    end: date,
    date_col: str,
    count_col: str,
) -> DataFrame:
    """Count the active periods for each row of `groups` on each day from `start` through `end`.

    The periods must already be clipped to this range. The count is a running sum of +1 at each
    period's start and -1 on the day after its end, so the cost is independent of period length.
    """
    keys = groups.columns
    running_window = Window.partitionBy(*keys).orderBy(date_col)
    deltas = array(
        struct(col("first_day").alias(date_col), lit(1).alias("_step")),
        struct(date_add("last_day", 1).alias(date_col), lit(-1).alias("_step")),
    )
    offset = explode(sequence(lit(0), lit((end - start).days)))
    date_spine = groups.withColumn("_offset", offset).select(
        *keys, date_add(lit(start), "_offset").alias(date_col), lit(0).alias("_step")
    )
    return (
        periods.select(*keys, inline(deltas))
        .unionByName(date_spine)
        .where(col(date_col) <= lit(end))
        .groupBy(*keys, date_col)
        .agg(F.sum("_step").alias("_step"))
        .select(date_col, *keys, F.sum("_step").over(running_window).alias(count_col))
    )


def find_overlaps(periods: DataFrame, keys: Sequence[str], party_col: str) -> DataFrame:
    """Return overlaps between parties per key as `keys`, party_a < party_b, first_day and last_day.

    Two periods overlap if and only if one starts within the other. Each period is therefore
    exploded into the start dates it covers for its key, then joined to the periods starting on
    those dates. Every joined pair is a real overlap, which avoids a cross join within each key.
    """
    merged = materialize(merge_periods(periods, [*keys, party_col]))
    multi_party_keys = (
        merged.groupBy(*keys)
        .agg(
            collect_set("first_day").alias("_starts"),
            (F.min(party_col) != F.max(party_col)).alias("_contested"),
        )
        .where("_contested")
    )
    covered = F.filter(
        "_starts", lambda day: day.between(col("first_day"), col("last_day"))
    )
    active = join_lookup(merged, multi_party_keys, keys, spread_by=party_col).select(
        *keys,
        col(party_col).alias("_other"),
        col("first_day").alias("_other_first"),
        col("last_day").alias("_other_last"),
        explode(covered).alias("first_day"),
    )
    # Exclude self-matches and deduplicate pairs with the same start date, which match twice.
    is_canonical = (col("_other_first") < col("first_day")) | (
        col("_other") < col(party_col)
    )
    return (
        _salted_overlap_join(
            materialize(active), merged, [*keys, "first_day"], party_col
        )
        .where(is_canonical)
        .select(
            *keys,
            least(party_col, "_other").alias("party_a"),
            greatest(party_col, "_other").alias("party_b"),
            "first_day",
            least("last_day", "_other_last").alias("last_day"),
        )
    )


def _salted_overlap_join(
    active: DataFrame, starting: DataFrame, keys: Sequence[str], party_col: str
) -> DataFrame:
    """Join periods by key and date, salting `active` and replicating `starting` for hot keys.

    The output can be far larger than the input, which Spark's skew join handling does not detect.
    """
    n_active = count("*")
    n_pairs = n_active * count_if(col("_other_first") == col("first_day"))
    hot_keys, n_hot_keys = materialize_with_count(
        active.groupBy(*keys)
        .agg(least(n_active, ceil(n_pairs / PAIRS_PER_SLICE)).alias("_n_slices"))
        .where(col("_n_slices") > 1)
    )
    if not n_hot_keys:
        return active.join(starting, keys)
    n_salts = coalesce("_n_slices", lit(1))
    salt = pmod(xxhash64("_other"), n_salts)
    salts = sequence(lit(0), n_salts - 1)
    salted = join_lookup(active, hot_keys, keys, "_other").withColumn("_slice", salt)
    replicas = join_lookup(starting, hot_keys, keys, party_col).withColumn(
        "_slice", explode(salts)
    )
    # An explicit partition count prevents AQE from coalescing the small partitions.
    salted = salted.repartition(
        shuffle_partitions(active.sparkSession), *keys, "_slice"
    )
    return salted.join(replicas.drop("_n_slices"), [*keys, "_slice"])
