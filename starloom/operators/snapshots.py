"""Operators for periodic snapshot tables: change detection, SCD Type 2 history and as-of joins.

Callers must first deduplicate to one row per key and snapshot. The windows and arrays here then
hold at most one entry per snapshot, regardless of how many rows a key had.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    get,
    inline,
    lag,
    last,
    lead,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from starloom.operators.joins import join_lookup


def build_snapshot_calendar(
    df: DataFrame, time_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number the distinct values of `time_column` chronologically for each `within` group.

    Adds snapshot_no (zero-based), last_snapshot_no and next_snapshot (null for the last snapshot).
    """
    snapshot_times = sort_array(collect_set(time_column)).alias("_times")
    return (
        df.select(*within, time_column)
        .distinct()
        .groupBy(*within)
        .agg(snapshot_times)
        .select(
            *within, "_times", posexplode("_times").alias("snapshot_no", time_column)
        )
        .withColumn("last_snapshot_no", size("_times") - 1)
        .withColumn("next_snapshot", get("_times", col("snapshot_no") + 1))
        .drop("_times")
    )


def diff_snapshots(
    df: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compare each snapshot with the previous one; the first snapshot produces no rows.

    Returns `within`, `keys`, the later `time_column`, change ("added", "removed" or "changed"),
    and the structs old and new of `value_columns`, null on the side where the key is absent.
    """
    window = Window.partitionBy(*within, *keys).orderBy("snapshot_no")
    snapshot_no = col("snapshot_no")
    state = struct(*value_columns)
    in_previous_snapshot = lag(snapshot_no).over(window) == snapshot_no - 1
    windowed_df = join_lookup(df, calendar, [*within, time_column]).withColumns(
        {
            "_before": when(in_previous_snapshot, lag(state).over(window)),
            "_stays": lead(snapshot_no).over(window).eqNullSafe(snapshot_no + 1),
        }
    )
    upsert_event = struct(
        col(time_column), col("_before").alias("old"), state.alias("new")
    )
    delete_event = struct(
        col("next_snapshot").alias(time_column),
        state.alias("old"),
        lit(None).alias("new"),
    )
    events = array(
        when((snapshot_no > 0) & ~state.eqNullSafe(col("_before")), upsert_event),
        when(col("next_snapshot").isNotNull() & ~col("_stays"), delete_event),
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        windowed_df.select(*within, *keys, inline(events))
        .where(col(time_column).isNotNull())
        .withColumn("change", change_type)
    )


def build_scd2_history(
    df: DataFrame, keys: Sequence[str], time_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, merging a key's consecutive snapshots with equal values.

    Adds version_no, valid_from, valid_to (the next version's start, or null) and last_seen.
    """
    window = Window.partitionBy(*keys).orderBy(time_column)
    state = struct(*value_columns)
    is_new_version = ~state.eqNullSafe(lag(state).over(window))
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("version_no")
    )
    return (
        df.withColumn("version_no", count_if(is_new_version).over(window))
        .groupBy(*keys, "version_no", *value_columns)
        .agg(
            F.min(time_column).alias("valid_from"),
            F.max(time_column).alias("last_seen"),
        )
        .withColumn("valid_to", next_valid_from)
        .select(
            *keys, "version_no", *value_columns, "valid_from", "valid_to", "last_seen"
        )
    )


def as_of_join(
    df: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    date_column: str,
    snapshot_date_column: str,
) -> DataFrame:
    """Join each row to its key's latest snapshot dated strictly before `date_column`.

    Each distinct key and date is looked up once, so a window holds at most two entries per
    calendar day. Rows without an earlier snapshot are kept, with nulls.
    """
    payload = struct(*[name for name in snapshots.columns if name not in keys]).alias(
        "_found"
    )
    lookup_keys = df.select(*keys, date_column).distinct()
    timeline = lookup_keys.unionByName(
        snapshots.select(*keys, col(snapshot_date_column).alias(date_column), payload),
        allowMissingColumns=True,
    ).withColumn("_is_snapshot", col("_found").isNotNull())
    window = Window.partitionBy(*keys).orderBy(date_column, "_is_snapshot")
    latest_snapshots = (
        timeline.withColumn("_found", last("_found", ignorenulls=True).over(window))
        .where(~col("_is_snapshot"))
        .select(*keys, date_column, "_found.*")
    )
    return join_lookup(df, latest_snapshots, [*keys, date_column])
