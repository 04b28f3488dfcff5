"""Pairwise comparison of two sets of rows per cell, using bounded-size tiles to handle skew."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from starloom.llm.execution import prepare_session, release_worker_memory

TILE_KEY = ("cell", "left_block", "right_block")


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare` per tile, covering each left/right row pair within a cell exactly once.

    Both inputs must have the columns cell, id, left_blocks and right_blocks. The last two give the
    number of blocks on each side of the cell. Only rows are shuffled, never pairs; `compare` is
    expected to reduce its tile. Either of its input tables may be empty.
    """
    prepare_session(left.sparkSession)

    def compare_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        release_worker_memory()
        return compare(left_rows, right_rows)

    left_tiles = _replicate_across_tiles(left, own="left", other="right").groupBy(
        *TILE_KEY
    )
    right_tiles = _replicate_across_tiles(right, own="right", other="left").groupBy(
        *TILE_KEY
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(compare_tile, schema)


def _replicate_across_tiles(rows: DataFrame, own: str, other: str) -> DataFrame:
    """Hash each row to a block on its own side and replicate it for every block on the other."""
    payload_columns = [
        name
        for name in rows.columns
        if name not in ("cell", "left_blocks", "right_blocks")
    ]
    other_block_ids = sequence(lit(0), col(f"{other}_blocks").cast("int") - 1)
    return rows.select(
        col("cell").cast("long").alias("cell"),
        pmod(xxhash64("id"), col(f"{own}_blocks")).cast("int").alias(f"{own}_block"),
        explode(other_block_ids).alias(f"{other}_block"),
        *[col(name).alias(name) for name in payload_columns],
    )
