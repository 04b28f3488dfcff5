"""Deduplication, filtering and sampling of rows by id."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    map_from_arrays,
    max_by,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from starloom.runtime.scratch import materialize_with_count

# A hash table of this many ids takes about 32 MB on each executor.
MAX_BROADCAST_IDS = 1_000_000


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_by_id(rows: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Drop null ids and keep the row with the greatest `order_column` value for each id.

    The duplicate check reads only the id column. If all ids are unique, the rows are not shuffled.
    """
    non_null_rows = rows.where(col(id_column).isNotNull())
    if (
        non_null_rows.groupBy(id_column)
        .agg(count("*").alias("n"))
        .where("n > 1")
        .isEmpty()
    ):
        return non_null_rows
    row_struct = struct(*map(_quoted_column, rows.columns))
    max_row = max_by(row_struct, struct(col(order_column), to_json(row_struct)))
    return (
        non_null_rows.groupBy(id_column).agg(max_row.alias("chosen")).select("chosen.*")
    )


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select doc_id (cast to long) and text, deduplicated by doc_id."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is in the single-column DataFrame `ids`."""
    return _join_on_ids(rows, ids, "left_semi")


def exclude_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is not in the single-column DataFrame `ids`."""
    return _join_on_ids(rows, ids, "left_anti")


def _join_on_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join to `ids`, broadcasting it when small enough to avoid shuffling wide rows."""
    ids, n_ids = materialize_with_count(ids)
    join_ids = broadcast(ids) if n_ids <= MAX_BROADCAST_IDS else ids
    return rows.join(join_ids, ids.columns, how).select(
        *map(_quoted_column, rows.columns)
    )


def bounded_sample(
    rows: DataFrame, id_column: str, limit: int, seed: int = 0
) -> DataFrame:
    """Return a deterministic random sample of at most `limit` rows without a full-table sort."""
    id_hash = xxhash64(lit(seed), id_column)
    return (
        rows.where(_is_sample_candidate(id_hash, rows.count(), limit))
        .orderBy(id_hash, id_column)
        .limit(limit)
    )


def stratified_sample(
    rows: DataFrame,
    id_column: str,
    limit: int,
    group_column: str,
    group_sizes: Mapping[Any, int],
) -> DataFrame:
    """Return a `bounded_sample` per value of `group_column`, given row counts in `group_sizes`.

    Rows are prefiltered map-side, so a large group is never shuffled in full.
    """
    id_hash = xxhash64(lit(0), id_column)
    n_rows = map_from_arrays(lit(list(group_sizes)), lit(list(group_sizes.values())))[
        col(group_column)
    ]
    rank = row_number().over(
        Window.partitionBy(group_column).orderBy(id_hash, id_column)
    )
    candidates = rows.where(_is_sample_candidate(id_hash, n_rows, limit)).withColumn(
        "_place", rank
    )
    return candidates.where(col("_place") <= limit).drop("_place")


def _is_sample_candidate(id_hash: Column, n_rows: Column | int, limit: int) -> Column:
    """Return a predicate on a 64-bit hash that selects about 2 * `limit` of `n_rows` rows."""
    return (id_hash / 2.0**64 + 0.5) * n_rows <= 2 * limit + 50


def join_sample_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Add the text to a `bounded_sample` of doc_ids, without shuffling the documents."""
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
