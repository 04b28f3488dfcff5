"""Bucketed joins that avoid shuffling wide rows.

A shuffle join moves every full row once per large lookup table. Here the rows are materialized
once, in blocks of consecutive rows, and lookup members are matched to each block's distinct keys.
Only keys and members are shuffled, and even a hot key appears at most once per block.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
)

from starloom.functions.values import all_of, key_hash
from starloom.operators.dedup import get_distinct_keys
from starloom.operators.joins import Lookup, null_safe_join
from starloom.runtime.scratch import scratch_path
from starloom.runtime.session import (
    WRITE_DEFAULTS,
    shuffle_partitions,
    temporary_defaults,
)
from starloom.runtime.sizing import estimated_bytes, is_broadcastable
from starloom.runtime.storage import Storage

# Internal columns: a row ID that is unique even for duplicate rows, and its high bits (block ID).
POSITION, BLOCK = "_stored_at", "_block"
# Internal lookup column: the distinct IDs of the blocks that contain the member's key.
USED_IN = "_used_in"
# Internal lookup column: the hash of the join key, used to match members to blocks.
KEY_HASH = "_key_hash"
# A block holds up to 131,072 consecutive rows from one task.
BLOCK_BITS = 17
# Well below the size of a block, so that few blocks have to share a bucket and its task.
BYTES_PER_BUCKET = 2 << 20
# Lets a join on block and key treat both sides as co-partitioned by block alone.
JOIN_DEFAULTS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class Blocks:
    """Materialized rows with their `POSITION`, bucketed by `BLOCK`. Key matching is null-safe."""

    rows: DataFrame
    n_buckets: int

    def distinct_keys(self, keys: Sequence[str], order_by: str) -> DataFrame:
        """Return each block's distinct keys with the `order_by` and `POSITION` of their first row.

        The result is partitioned by key, ready for aggregation across blocks.
        """
        position = min_by(POSITION, order_by).alias(POSITION)
        return get_distinct_keys(
            self.rows, [BLOCK, *keys], order_by, position
        ).repartition(*keys)

    def attach(self, lookups: Sequence[Lookup]) -> DataFrame:
        """Left join each lookup's non-key columns onto the rows, with nulls for unmatched keys.

        Members with `USED_IN` are routed directly to those blocks, skipping the scan for keys.
        """
        rows = self.rows
        for members, keys, frequency_col in lookups:
            members = members.drop(frequency_col) if frequency_col else members
            if is_broadcastable(members):
                rows = null_safe_join(
                    rows, members.drop(USED_IN, KEY_HASH), keys, "left"
                )
            else:
                rows = self._join(
                    rows, self._members_by_block(members, keys), keys, "left"
                )
        return rows.drop(POSITION, BLOCK)

    def fetch(self, row_refs: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join the stored `columns` onto `row_refs` by `POSITION`, with nulls where unmatched."""
        rows = self.rows.select(BLOCK, POSITION, *columns)
        return self._join(rows, _with_block(row_refs), [POSITION], "right").drop(
            POSITION, BLOCK
        )

    def _members_by_block(self, members: DataFrame, keys: Sequence[str]) -> DataFrame:
        if USED_IN in members.columns:
            return members.withColumn(BLOCK, explode(USED_IN)).drop(USED_IN)
        # Equal values of different types hash differently.
        same_types = self.rows.select(*keys).dtypes == members.select(*keys).dtypes
        if KEY_HASH in members.columns and same_types:
            # Hash collisions are harmless because `_join` compares the actual keys.
            block_keys = self.rows.select(
                BLOCK, key_hash(keys).alias(KEY_HASH)
            ).distinct()
            return block_keys.join(members.hint("shuffle_hash"), KEY_HASH).drop(
                KEY_HASH
            )
        block_keys = self.rows.select(BLOCK, *keys).distinct()
        return null_safe_join(block_keys, members.drop(KEY_HASH), keys)

    def _join(
        self, rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        aliases = {name: f"_other_{name}" for name in (BLOCK, *keys)}
        copartitioned = other.repartition(self.n_buckets, BLOCK).withColumnsRenamed(
            aliases
        )
        same_block = col(BLOCK) == col(aliases[BLOCK])
        same_key = all_of([col(key).eqNullSafe(col(aliases[key])) for key in keys])
        joined = rows.join(
            copartitioned.hint("shuffle_hash"), same_block & same_key, how
        )
        return joined.drop(*aliases.values())


@contextmanager
def in_blocks(rows: DataFrame) -> Iterator[Blocks]:
    """Materialize `rows` as `Blocks`. Joins executed inside the context do not shuffle them."""
    spark = rows.sparkSession
    n_buckets = min(_bucket_count(rows), shuffle_partitions(spark))
    indexed = _with_block(rows.withColumn(POSITION, monotonically_increasing_id()))
    with temporary_defaults(spark, WRITE_DEFAULTS):
        bucketed = _materialize_bucketed(indexed, n_buckets, BLOCK, "blocks")
    with temporary_defaults(spark, JOIN_DEFAULTS):
        yield Blocks(bucketed, n_buckets)


def in_hash_buckets(lookup: Lookup) -> Lookup:
    """Bucket a large lookup by `KEY_HASH`, so that `Blocks.attach` need not shuffle it each time.

    Each join task holds one bucket. The bucket count grows with the lookup to bound bucket size.
    """
    members = lookup.members
    hashed = key_hash(lookup.keys)
    if is_broadcastable(members):
        return lookup
    n_buckets = max(
        _bucket_count(members), members.sparkSession.sparkContext.defaultParallelism
    )
    # Repartition by bucket ID so that each bucket is written as a single file.
    members = members.repartition(pmod(F.hash(hashed), n_buckets)).withColumn(
        KEY_HASH, hashed
    )
    return lookup._replace(
        members=_materialize_bucketed(members, n_buckets, KEY_HASH, "members")
    )


def used_in_agg() -> Column:
    """Return the aggregate that builds `USED_IN` when `Blocks.distinct_keys` is grouped by key."""
    return collect_list(BLOCK).alias(USED_IN)


def _bucket_count(rows: DataFrame) -> int:
    return 2 + estimated_bytes(rows) // BYTES_PER_BUCKET


def _materialize_bucketed(
    rows: DataFrame, n_buckets: int, key: str, prefix: str
) -> DataFrame:
    """Materialize `rows` bucketed by `key`, so that joins on that column can skip the shuffle.

    Spark tracks bucketing only for catalog tables, so one is created and dropped once it is opened.
    """
    spark = rows.sparkSession
    table_name = f"{prefix}_{uuid.uuid4().hex}"
    path = scratch_path(spark)
    writer = rows.write.bucketBy(n_buckets, key)
    writer.saveAsTable(table_name, "parquet", path=Storage(spark, path).qualified(path))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _with_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn(BLOCK, shiftright(POSITION, BLOCK_BITS))
