"""Build a star schema from a flat table, or denormalize one back into a flat table."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, when

from starloom.functions.values import all_of, key_hash
from starloom.operators.blocks import USED_IN
from starloom.operators.dedup import get_first_per_key
from starloom.operators.joins import Lookup, SaltSource, attach
from starloom.operators.numbering import add_surrogate_key
from starloom.plans.layout import Dimension, Star
from starloom.runtime.parallel import map_in_parallel
from starloom.runtime.sizing import is_broadcastable

Tables = Mapping[str, DataFrame]
# Temporary column with the row count per natural key. Fact joins use it to pick the keys to salt.
USAGE_COUNT = "_uses"


def has_valid_key(dimension: Dimension) -> Column:
    """Return whether a row's natural key qualifies for a member in the dimension."""
    non_nullable_keys = () if dimension.null_is_member else dimension.keys
    return all_of([isnotnull(key) for key in non_nullable_keys])


def get_first_member_rows(
    rows: DataFrame, dimension: Dimension, order: str, *aggregates: Column
) -> DataFrame:
    """Return the keys, attributes and `order` of each natural key's first row, plus `USAGE_COUNT`.

    Any additional `aggregates` are computed over all rows with that key.
    """
    rows = rows.where(has_valid_key(dimension))
    usage_count = count("*").alias(USAGE_COUNT)
    return get_first_per_key(
        rows, dimension.keys, dimension.attributes, order, usage_count, *aggregates
    )


def select_dimension_columns(
    members: DataFrame, dimension: Dimension, *extra_columns: str
) -> DataFrame:
    """Select `extra_columns` followed by the dimension's columns, computing the derived ones."""
    derived = [expr(sql).alias(name) for name, sql in dimension.derived.items()]
    return members.select(
        *extra_columns,
        dimension.id_column,
        *dimension.keys,
        *dimension.attributes,
        *derived,
    )


def assign_member_ids(rows: DataFrame, dimension: Dimension, order: str) -> DataFrame:
    """Return each member's first row, with ids 1 to N assigned by the unique `order` column."""
    return add_surrogate_key(
        get_first_member_rows(rows, dimension, order), dimension.id_column, order
    )


def build_dimension(rows: DataFrame, dimension: Dimension, order: str) -> DataFrame:
    """Build a single dimension table."""
    return select_dimension_columns(
        assign_member_ids(rows, dimension, order), dimension
    )


def build_id_lookups(dimensions: Sequence[Dimension], tables: Tables) -> list[Lookup]:
    """Build a lookup from natural key to surrogate key for each dimension."""
    lookups = []
    # Key columns can be pruned after their join, so join the widest first to shrink later shuffles.
    for dimension in sorted(dimensions, key=lambda d: -len(d.keys)):
        members = tables[dimension.name]
        keys = dimension.keys
        usage_columns = [USAGE_COUNT] if USAGE_COUNT in members.columns else []
        block_columns = [USED_IN] if USED_IN in members.columns else []
        members = members.select(
            dimension.id_column, *keys, *usage_columns, *block_columns
        )
        lookups.append(Lookup(members, keys, *usage_columns))
    return lookups


def attach_ids(
    rows: DataFrame, dimensions: Sequence[Dimension], tables: Tables, order: str
) -> DataFrame:
    """Add each dimension's surrogate key to the rows. Natural keys must be unique in `tables`."""
    return attach(rows, build_id_lookups(dimensions, tables), spread_by=order)


def build_fact(rows: DataFrame, star: Star, tables: Tables, order: str) -> DataFrame:
    """Build the fact table, replacing natural keys with surrogate keys.

    Produces one fact row per input row, including duplicates. `tables` must contain every valid
    natural key in `rows`, and each natural key at most once.
    """
    rows, lookups = optimize_lookups(rows, star.dimensions, tables)
    return attach(rows, lookups, spread_by=order).select(*star.fact_columns)


def optimize_lookups(
    rows: DataFrame, dimensions: Sequence[Dimension], tables: Tables
) -> tuple[DataFrame, list[Lookup]]:
    """Return the rows and their id lookups, arranged to minimize the data shuffled by the joins.

    Broadcastable dimensions are joined first, so their keys are pruned before any shuffle. Large
    dimensions with a composite key are joined on its hash, falling back to the full key if two
    members collide. Every row's key must exist in the dimension for the hash match to be exact.
    """
    if is_broadcastable(rows):
        return rows, build_id_lookups(dimensions, tables)
    lookups = []
    for dimension in sorted(dimensions, key=lambda d: len(d.keys)):
        (lookup,) = build_id_lookups([dimension], tables)
        if not is_broadcastable(lookup.members) and _is_hash_collision_free(
            rows, lookup
        ):
            hash_column = f"_{dimension.id_column}_hash"
            hash_expr = key_hash(lookup.keys)
            rows = rows.withColumn(
                hash_column, when(has_valid_key(dimension), hash_expr)
            )
            members = lookup.members.withColumn(hash_column, hash_expr).drop(
                *lookup.keys
            )
            lookup = lookup._replace(members=members, keys=[hash_column])
        lookups.append(lookup)
    return rows, sorted(
        lookups, key=lambda lookup: not is_broadcastable(lookup.members)
    )


def _is_hash_collision_free(rows: DataFrame, lookup: Lookup) -> bool:
    members, keys, _ = lookup
    if len(keys) == 1 or rows.select(*keys).dtypes != members.select(*keys).dtypes:
        return False
    return members.groupBy(key_hash(keys)).count().where(col("count") > 1).isEmpty()


def build_star(rows: DataFrame, star: Star, order: str) -> dict[str, DataFrame]:
    """Build all star schema tables, keyed by name in load order: dimensions, then the fact table.

    The dimensions are built in parallel, each scanning only its own columns of `rows`.
    """
    star = star.fitted_to(rows)
    dimensions = star.dimensions
    member_dfs = map_in_parallel(
        rows.sparkSession, lambda d: assign_member_ids(rows, d, order), dimensions
    )
    members_by_table = dict(zip(star.table_names, member_dfs))
    tables = {
        d.name: select_dimension_columns(members_by_table[d.name], d)
        for d in dimensions
    }
    return {**tables, star.fact_name: build_fact(rows, star, members_by_table, order)}


def attach_members(
    fact: DataFrame,
    dimensions: Sequence[Dimension],
    tables: Tables,
    spread_by: SaltSource = None,
) -> DataFrame:
    """Join the dimension columns onto each fact row. Surrogate keys must be unique in `tables`."""
    return attach(
        fact, [Lookup(tables[d.name], [d.id_column]) for d in dimensions], spread_by
    )


def flatten_star(star: Star, tables: Tables, spread_by: SaltSource = None) -> DataFrame:
    """Denormalize the star schema: fact columns first, then dimension columns in load order."""
    return attach_members(tables[star.fact_name], star.dimensions, tables, spread_by)
