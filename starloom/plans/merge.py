"""Incremental star schema loads: existing members keep their ids and new members get new ones."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from starloom.functions.values import count_true
from starloom.operators.joins import join_lookup, anti_join
from starloom.operators.numbering import add_surrogate_key
from starloom.plans.build import (
    select_dimension_columns,
    attach_ids,
    get_first_member_rows,
)
from starloom.plans.layout import Dimension, Star
from starloom.plans.stored import (
    get_existing_ids,
    get_max_id,
    read_placeholders,
    exclude_placeholders,
)
from starloom.runtime.parallel import map_in_parallel, run_in_parallel
from starloom.runtime.scratch import materialize, materialize_with_metrics
from starloom.runtime.sizing import estimated_bytes, is_broadcastable
from starloom.sources.folder_tables import FolderTable, FolderWarehouse, new_load_id

log = logging.getLogger(__name__)

DELIVERIES_TABLE = "loaded_deliveries"


def merge_into_star(
    df: DataFrame,
    star: Star,
    order: str,
    delivery_keys: Sequence[str],
    warehouse: FolderWarehouse,
) -> DataFrame:
    """Append the deliveries not yet loaded into the warehouse, leaving existing rows unchanged.

    The `delivery_keys` columns identify a delivery. Returns the appended fact rows with `order`
    and n_new_members, the number of a row's surrogate keys that were assigned by this load.

    The fact table is committed last, and only then does a delivery count as loaded. Retrying an
    interrupted call therefore completes the load, reusing the members already inserted.
    """
    spark, load_id = df.sparkSession, new_load_id()
    fact_table = warehouse.table(star.fact_name)
    deliveries_table = warehouse.table(DELIVERIES_TABLE).create(
        df.select(*delivery_keys).schema
    )
    df = _filter_unloaded_rows(df, deliveries_table, fact_table)
    placeholders = read_placeholders(spark, warehouse.path)
    max_fact_ids = (
        fact_table.read()
        .agg(*[F.max(name).alias(name) for name in star.id_columns])
        .first()
    )

    def merge_dimension(dimension: Dimension) -> tuple[DataFrame, int]:
        table = warehouse.table(dimension.name)
        id_column = dimension.id_column
        dimension_df = table.read()
        max_id = get_max_id(id_column, dimension_df, at_least=max_fact_ids[id_column])
        existing_ids = get_existing_ids(
            exclude_placeholders(dimension_df, dimension, placeholders), dimension
        )
        members, n_new = assign_ids(df, dimension, order, existing_ids, max_id)
        if n_new:
            table.append(
                select_dimension_columns(
                    members.where(col(id_column) > max_id), dimension
                ),
                load_id,
            )
        log.info("%s: %d new members", dimension.name, n_new)
        return members, max_id

    n_deliveries, merge_results = run_in_parallel(
        spark,
        lambda: deliveries_table.append(df.select(*delivery_keys).distinct(), load_id),
        lambda: map_in_parallel(spark, merge_dimension, star.dimensions),
    )
    member_dfs, max_ids = zip(*merge_results)
    fact = attach_ids(
        df, star.dimensions, dict(zip(star.table_names, member_dfs)), order
    )
    trace_fields = [df.schema[order]]
    n_rows = fact_table.append(
        fact.select(order, *star.fact_columns), load_id, trace=trace_fields
    )
    log.info("merged %d rows of %d new deliveries", n_rows, n_deliveries)
    is_new = [col(name) > max_id for name, max_id in zip(star.id_columns, max_ids)]
    appended_df = fact_table.read([load_id], trace=trace_fields)
    return appended_df.select(
        order, *star.fact_columns, count_true(is_new).alias("n_new_members")
    )


def assign_ids(
    df: DataFrame,
    dimension: Dimension,
    order: str,
    existing_df: DataFrame,
    max_id: int,
    *aggregates: Column,
) -> tuple[DataFrame, int]:
    """Return the first row of each natural key in `df` with its id, and the number of new ids.

    Keys in `existing_df` take their id and other columns from it. New keys get ids after `max_id`
    in order of first appearance. Any additional `aggregates` are computed over all rows of a key.
    """
    id_column = dimension.id_column
    incoming_df = get_first_member_rows(df, dimension, order, *aggregates)
    if not is_broadcastable(existing_df) and estimated_bytes(
        existing_df
    ) > estimated_bytes(incoming_df):
        # Materialize for an accurate size estimate: a small batch avoids shuffling the dimension.
        incoming_df = materialize(incoming_df)
    members, metrics = materialize_with_metrics(
        join_lookup(incoming_df, existing_df, dimension.keys, keys_repeat=False),
        n_new=count_if(isnull(id_column)),
        n_known=count(id_column),
    )
    if metrics["n_new"]:
        unmatched_df = members.where(isnull(id_column)).drop(id_column)
        new_members = add_surrogate_key(unmatched_df, id_column, order, after=max_id)
        matched_df = members.where(isnotnull(id_column))
        members = (
            matched_df.unionByName(new_members) if metrics["n_known"] else new_members
        )
    return members, metrics["n_new"]


def _filter_unloaded_rows(
    df: DataFrame, deliveries_table: FolderTable, fact_table: FolderTable
) -> DataFrame:
    completed_loads = sorted(set(deliveries_table.loads()) & set(fact_table.loads()))
    if not completed_loads:
        return df
    return materialize(
        anti_join(
            df, deliveries_table.read(completed_loads), deliveries_table.schema.names
        )
    )
