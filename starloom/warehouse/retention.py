"""Move fact rows with old cut-off dates into a self-contained archive star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit

from starloom.operators.columns import union_all
from starloom.operators.joins import join_lookup, semi_join, anti_join
from starloom.plans.layout import Dimension
from starloom.plans.stored import get_valid_members
from starloom.registry.layout import FACT, STAR, TIME
from starloom.runtime.parallel import map_in_parallel
from starloom.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    output_folder,
)
from starloom.sources.folder_swaps import FolderSwaps
from starloom.sources.folder_tables import LOAD_PREFIX, FolderWarehouse, new_load_id
from starloom.sources.tables import position_in_file, table_path
from starloom.warehouse.loads import copy_warehouse

LIVE, ARCHIVE = "live", "archive"


def move_old_periods(spark: SparkSession, root: str, keep_from: date) -> int:
    """Move fact rows with a cut-off date before `keep_from` from `root`/live to `root`/archive.

    A fact row is archived only if its time id is valid. Dimension members referenced only by old
    facts are moved, those referenced by both old and retained facts are copied, and the rest stay.
    Rows are added to the archive before they are removed from the live warehouse, and neither side
    ever gains orphaned facts. An interrupted move is completed by the next call. Returns the
    number of fact rows moved.
    """
    swaps = FolderSwaps(spark, root)
    live = FolderWarehouse(spark, f"{root}/{LIVE}")
    swaps.finish()
    live_tables = live.read_all(STAR.table_names)
    schemas = {name: df.schema for name, df in live_tables.items()}
    archive = FolderWarehouse(spark, f"{root}/{ARCHIVE}").create(schemas)
    fact_df, metrics = materialize_with_metrics(
        _flag_old_facts(live_tables, keep_from), n_old=count_if("is_old")
    )
    if not metrics["n_old"]:
        return 0

    def split_dimension(dimension: Dimension) -> tuple[DataFrame, DataFrame]:
        archived_df = archive.read(dimension.name)
        return _split_members(
            live_tables[dimension.name], archived_df, dimension, fact_df
        )

    dims_to_archive, dims_to_retain = zip(
        *map_in_parallel(spark, split_dimension, STAR.dimensions)
    )
    old_facts, retained_facts = (
        fact_df.where(c).drop("is_old") for c in ("is_old", "NOT is_old")
    )
    tables_to_archive = dict(zip(STAR.table_names, [*dims_to_archive, old_facts]))
    tables_to_retain = {FACT: retained_facts} | dict(
        zip(STAR.table_names, dims_to_retain)
    )
    with swaps.change() as transaction:
        load_id = new_load_id()
        for tier, tables in ((ARCHIVE, tables_to_archive), (LIVE, tables_to_retain)):
            staging = FolderWarehouse(spark, transaction.staged(tier)).create(schemas)
            writes = [(staging.table(name), df) for name, df in tables.items()]
            map_in_parallel(
                spark, lambda write: write[0].append(write[1], load_id), writes
            )
            for name in tables:
                for old_load_id in live.table(name).loads() if tier == LIVE else ():
                    transaction.retire(
                        f"{table_path(tier, name)}/{LOAD_PREFIX}{old_load_id}"
                    )
                transaction.publish(f"{table_path(tier, name)}/{LOAD_PREFIX}{load_id}")
    return metrics["n_old"]


def _flag_old_facts(tables: dict[str, DataFrame], keep_from: date) -> DataFrame:
    """Return the fact table with an is_old flag for cut-off dates before `keep_from`."""
    old_ids = (
        get_valid_members(tables[TIME.name], TIME)
        .where(col("fecha_corte") < lit(keep_from))
        .select(TIME.id_column, lit(True).alias("is_old"))
    )
    flagged_df = join_lookup(
        tables[FACT], materialize(old_ids), [TIME.id_column], position_in_file()
    )
    return flagged_df.fillna({"is_old": False})


def _split_members(
    members: DataFrame, archived_df: DataFrame, dimension: Dimension, fact_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the dimension rows to add to the archive and those to retain in the live warehouse."""
    join_keys = [dimension.id_column]
    references = fact_df.groupBy(*join_keys).agg(
        bool_or("is_old").alias("by_old"), bool_and("is_old").alias("only_by_old")
    )
    flagged_df = join_lookup(
        members, materialize(references.where("by_old")), join_keys, position_in_file()
    )
    required_df = flagged_df.where("by_old").select(members.columns)
    archived_ids = archived_df.select(join_keys).distinct()
    # Skip members that an earlier move already copied to the archive.
    to_archive_df = anti_join(required_df, archived_ids, join_keys).union(
        semi_join(required_df, archived_ids, join_keys).exceptAll(archived_df)
    )
    return to_archive_df, flagged_df.where("only_by_old IS NOT TRUE").select(
        members.columns
    )


def archive_old_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_from: date = date(2022, 7, 1),
) -> DataFrame:
    """Split a warehouse copy into live and archive star schemas and return row counts per id.

    Fact rows are counted by time id.
    """
    root = output_folder(spark, output_dir, "retention")
    warehouses = {
        name: FolderWarehouse(spark, f"{root}/{name}") for name in (LIVE, ARCHIVE)
    }
    if not warehouses[ARCHIVE].has_table(FACT):
        copy_warehouse(spark, data_dir, warehouses[LIVE].path)
    move_old_periods(spark, root, keep_from)
    ids_df = union_all(
        warehouse.read(name).select(
            lit(name).alias("table_name"),
            col(id_column).alias("id_value"),
            lit(tier).alias("star"),
        )
        for tier, warehouse in warehouses.items()
        for name, id_column in zip(STAR.table_names, [*STAR.id_columns, TIME.id_column])
    )
    return ids_df.groupBy("table_name", "id_value").agg(
        count_if(col("star") == LIVE).alias("n_live"),
        count_if(col("star") == ARCHIVE).alias("n_archived"),
    )
