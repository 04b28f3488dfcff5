"""Null-safe left joins that handle data skew by salting hot keys."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starloom.functions.values import all_of, any_of, key_hash
from starloom.operators.columns import rename_columns
from starloom.operators.sketches import frequent_values
from starloom.runtime.session import shuffle_partitions
from starloom.runtime.sizing import is_broadcastable

# A key is hot if it would fill half of an average shuffle partition. This lower bound on its share
# of the rows limits the list of hot keys to about two thousand hashes per join.
MIN_HOT_KEY_SHARE = 0.0005
# Approximate budget of salt values per shuffle partition, shared by all hot keys in a join.
SALTS_PER_PARTITION = 16

SaltSource = Column | str | None


class Lookup(NamedTuple):
    """A lookup table to join on `keys`. Duplicate keys produce one output row per match.

    `frequency` optionally names a column of `members` holding the row count for each key. Hot keys
    are then read from that column, avoiding an extra scan. It is excluded from the join output.
    """

    members: DataFrame
    keys: Sequence[str]
    frequency: str | None = None


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left (outer, semi, anti) join on same-named columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if len(keys) > 1 and all(
        left.schema[k].dataType == right.schema[k].dataType for k in keys
    ):
        # Logically redundant, but lets a sort-merge join sort on one well-distributed hash first.
        conditions.insert(0, xxhash64(*keys) == xxhash64(*aliases.values()))
    joined = left.join(right.withColumnsRenamed(aliases), all_of(conditions), how)
    return joined.drop(*aliases.values())


def attach(
    rows: DataFrame, lookups: Sequence[Lookup], spread_by: SaltSource = None
) -> DataFrame:
    """Left join each lookup's non-key columns onto `rows`, with nulls for unmatched keys.

    No broadcast is forced; Spark chooses one when a side is small. If `rows` is small, a large
    lookup is first pruned with a semi join, so it is scanned but not shuffled. If both sides are
    large, one extra pass over `rows` finds the hot keys of all lookups, and only those are salted.

    The salt is derived from `spread_by`, which must be deterministic across task retries and so
    cannot be a random number. It defaults to the row's input partition ID.
    """
    if is_broadcastable(rows):
        lookups = [_prune_lookup(lookup, rows) for lookup in lookups]
        hot_keys = [{} for _ in lookups]
    else:
        hot_keys = find_hot_keys(rows, lookups)
    if any(hot_keys):
        salt_seed = spark_partition_id() if spread_by is None else F.hash(spread_by)
        # The seed is included in every shuffle, so zero it where unused to compress better.
        is_hot = [
            key_hash(lookup.keys).isin(*hot)
            for lookup, hot in zip(lookups, hot_keys)
            if hot
        ]
        rows = rows.withColumn("_lot", when(any_of(is_hot), salt_seed).otherwise(0))
    for lookup, hot in zip(lookups, hot_keys):
        members = (
            lookup.members.drop(lookup.frequency)
            if lookup.frequency
            else lookup.members
        )
        if hot:
            rows = _salted_join(rows, members, lookup.keys, hot)
        else:
            rows = null_safe_join(rows, members, lookup.keys, "left")
    return rows.drop("_lot")


def _prune_lookup(lookup: Lookup, rows: DataFrame) -> Lookup:
    if is_broadcastable(lookup.members):
        return lookup
    matched = null_safe_join(
        lookup.members, rows.select(*lookup.keys), lookup.keys, "left_semi"
    )
    return lookup._replace(members=matched)


def find_hot_keys(rows: DataFrame, lookups: Sequence[Lookup]) -> list[dict[int, float]]:
    """For each lookup, map the hash of every key that would skew its shuffle to its row share."""
    threshold = max(MIN_HOT_KEY_SHARE, 0.5 / shuffle_partitions(rows.sparkSession))
    hot_keys, to_count = [{} for _ in lookups], {}
    for index, lookup in enumerate(lookups):
        if is_broadcastable(lookup.members):
            continue
        if lookup.frequency:
            hot_keys[index] = _hot_keys_from_frequencies(lookup, threshold)
        else:
            to_count[str(index)] = key_hash(lookup.keys)
    if to_count:
        for row in frequent_values(
            rows, to_count, threshold, tracked=int(8 / threshold)
        ).collect():
            hot_keys[int(row.name)][row.value] = row.share
    return hot_keys


def _hot_keys_from_frequencies(lookup: Lookup, min_share: float) -> dict[int, float]:
    members, keys, frequency_col = lookup
    share = col(frequency_col) / members.agg(F.sum(frequency_col)).scalar()
    return dict(
        members.where(share >= min_share).select(key_hash(keys), share).collect()
    )


def _salted_join(
    rows: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, float],
) -> DataFrame:
    """Left join, salting rows by `_lot` and replicating hot members in proportion to row share."""
    salt_budget = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    salt_counts = [math.ceil(share * salt_budget) for share in hot_keys.values()]
    salts_by_hash = map_from_arrays(lit(list(hot_keys)), lit(salt_counts))

    def count_salts(hashed: Column) -> Column:
        return when(hashed.isin(*hot_keys), salts_by_hash[hashed]).otherwise(1)

    # Equal values of different types hash differently, so cast member keys to the types in `rows`.
    member_hash = key_hash(
        [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    replicas = members.withColumn(
        "_salt", explode(sequence(lit(0), count_salts(member_hash) - 1))
    )
    salted = rows.withColumn("_salt", pmod(col("_lot"), count_salts(key_hash(keys))))
    return null_safe_join(salted, replicas, [*keys, "_salt"], "left").drop("_salt")


def join_lookup(
    rows: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    spread_by: SaltSource = None,
    keys_repeat: bool = True,
) -> DataFrame:
    """Like `attach`, for one lookup. `keys_repeat=False` skips hot key detection on `rows`."""
    if not keys_repeat and not is_broadcastable(rows):
        return null_safe_join(rows, members, keys, "left")
    return attach(rows, [Lookup(members, keys)], spread_by)


def semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], spread_by: SaltSource = None
) -> DataFrame:
    """Return the rows whose key is in `other`. Keys in `other` must be unique."""
    return (
        _flag_matches(rows, other, keys, spread_by)
        .where(isnotnull("_found"))
        .drop("_found")
    )


def anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], spread_by: SaltSource = None
) -> DataFrame:
    """Return the rows whose key is not in `other`."""
    return (
        _flag_matches(rows, other, keys, spread_by)
        .where(isnull("_found"))
        .drop("_found")
    )


def _flag_matches(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], spread_by: SaltSource
) -> DataFrame:
    return join_lookup(
        rows, other.select(*keys, lit(True).alias("_found")), keys, spread_by
    )


def lookup_key(
    rows: DataFrame,
    members: DataFrame,
    key: str,
    id_column: str,
    spread_by: SaltSource = None,
) -> DataFrame:
    """Add `id_column` from `members`, joining on a single key column."""
    return lookup_composite_key(rows, members, [key], id_column, spread_by)


def lookup_composite_key(
    rows: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    id_column: str,
    spread_by: SaltSource = None,
) -> DataFrame:
    """Add `id_column` from `members`, joining on all of `keys`."""
    return join_lookup(rows, members.select(*keys, id_column), keys, spread_by)


def join_with_suffix(
    rows: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    suffix: str = "_y",
    spread_by: SaltSource = None,
) -> DataFrame:
    """Left join `members`, appending `suffix` to its non-key columns that also exist in `rows`."""
    suffixed_names = {name: name + suffix for name in rows.columns if name not in keys}
    return join_lookup(rows, rename_columns(members, suffixed_names), keys, spread_by)
