"""Three ways to load the registry into a warehouse: append, resumable and incremental."""

from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    try_element_at,
    zeroifnull,
)

from starloom.functions.numbers import to_nullable_int
from starloom.operators.columns import present_columns, union_all
from starloom.operators.counts import row_counts
from starloom.plans.load import Warehouse, load_tables
from starloom.plans.merge import merge_into_star
from starloom.plans.resume import LoadStoppedError, resume_load
from starloom.plans.stored import PLACEHOLDERS, read_placeholders
from starloom.registry.cleaning import read_registry
from starloom.registry.layout import (
    DELIVERY,
    FACT,
    ROW_ID,
    SPECIFICATIONS,
    STAR,
    VEHICLE,
    column_type,
    warehouse_schemas,
)
from starloom.registry.star import validate_and_clean, build_registry_star
from starloom.runtime.parallel import map_in_parallel
from starloom.runtime.scratch import output_folder
from starloom.runtime.storage import Storage
from starloom.sources.folder_tables import FolderWarehouse
from starloom.sources.tables import read_table

CONTROL_TOTALS = "control_totals"


def copy_warehouse(spark: SparkSession, data_dir: str, path: str) -> FolderWarehouse:
    """Copy the stored tables into a warehouse at `path` and return it. The copy is idempotent."""
    if Storage(spark, path).qualified(path) == Storage(spark, data_dir).qualified(
        data_dir
    ):
        raise ValueError(f"the warehouse in {data_dir} cannot be copied onto itself")
    warehouse = FolderWarehouse(spark, path)

    def copy_table(name: str) -> None:
        if name == PLACEHOLDERS:
            df = read_placeholders(spark, data_dir)
        else:
            df = read_table(spark, data_dir, name).select(*STAR.columns_of(name))
        if df is not None:
            warehouse.table(name).create(df.schema).append(df, load_id="copy")

    map_in_parallel(spark, copy_table, [*STAR.table_names, PLACEHOLDERS])
    return warehouse


def append_registry(raw_df: DataFrame, target: Warehouse) -> DataFrame:
    """Append the registry's star schema, with ids starting at 1, and return a per-table report.

    A failed table keeps none of its new rows, and the remaining tables are still loaded.
    An unreachable target raises an error before anything is built.
    """
    target.check_connection()
    report = load_tables(build_registry_star(raw_df), target).to_frame(
        raw_df.sparkSession
    )
    existing = {
        name: target.read(name) for name in STAR.table_names if target.has_table(name)
    }
    counts = row_counts(existing).collect() if existing else []
    count_map = create_map(
        *[lit(value) for name_and_count in counts for value in name_and_count]
    )
    rows_after = (
        try_element_at(count_map, "table_name").cast("bigint").alias("rows_after")
    )
    return report.select(*report.drop("error").columns, rows_after, "error")


def warehouse_append_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the registry to a warehouse copy with a NOT NULL constraint on vehicle plates."""
    target = copy_warehouse(
        spark, data_dir, output_folder(spark, output_dir, "warehouse")
    )
    target.table(VEHICLE.name).refuse_nulls("placa")
    return append_registry(read_registry(spark, data_dir), target)


def load_registry_once(
    raw_df: DataFrame,
    warehouse: FolderWarehouse,
    load_id: str,
    should_stop: Callable[[str], bool] | None = None,
) -> dict[str, int]:
    """Load the registry's star schema exactly once, regardless of interruptions and retries.

    Returns the number of the attempt that completed each table.
    """
    return resume_load(
        validate_and_clean(raw_df), STAR, ROW_ID, warehouse, load_id, should_stop
    )


def control_totals(
    warehouse: Warehouse, attempt_by_table: Mapping[str, int]
) -> DataFrame:
    """Compute row counts and id sums per table to reconcile a restarted load with a clean run.

    The sums use exact decimals because a few billion rows would overflow a 64-bit integer.
    """
    totals = []
    for name, attempt in attempt_by_table.items():
        df = warehouse.read(name)
        id_sum_per_row = sum(
            zeroifnull(column) for column in STAR.id_columns if column in df.columns
        )
        id_sum = F.sum(id_sum_per_row.cast("decimal(38,0)") * col("count"))
        totals.append(
            df.groupBy(*df.columns)
            .count()
            .agg(
                lit(name).alias("table_name"),
                lit(attempt).alias("completed_in"),
                zeroifnull(F.sum("count")).alias("n_rows"),
                count("*").alias("n_distinct_rows"),
                zeroifnull(id_sum).alias("id_sum"),
            )
        )
    return union_all(totals)


def load_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery: interrupt a load at the fact table, resume it, and return the control totals.

    The second attempt relies only on state persisted by the first. A third must be a no-op. The
    exact totals are written to the control_totals table. The returned sums are cast to bigint,
    which raises an error on overflow.
    """
    raw_df = read_registry(spark, data_dir)
    path = output_folder(spark, output_dir, "warehouse")
    warehouse = FolderWarehouse(spark, path).create(warehouse_schemas())

    def run_attempt(should_stop: Callable[[str], bool] | None = None) -> dict[str, int]:
        return load_registry_once(
            raw_df, FolderWarehouse(spark, path), "drill", should_stop
        )

    with suppress(LoadStoppedError):
        run_attempt(should_stop=lambda table: table == FACT)
    run_attempt()
    totals = control_totals(warehouse, run_attempt())
    totals_table = warehouse.table(CONTROL_TOTALS).create(totals.schema)
    totals_table.append(totals, "drill")
    checked_sum = to_nullable_int(col("id_sum"), "decimal", "id_sum")
    return totals_table.read().withColumn("id_sum", checked_sum)


def merge_registry(raw_df: DataFrame, warehouse: FolderWarehouse) -> DataFrame:
    """Merge unprocessed deliveries into the warehouse and return the appended fact rows.

    Specification columns missing from `raw_df` are set to null, as in a load without them.
    """
    present_specs = present_columns(raw_df, SPECIFICATIONS)
    missing_specs = {
        n: lit(None).cast(column_type(n))
        for n in SPECIFICATIONS
        if n not in present_specs
    }
    return merge_into_star(
        validate_and_clean(raw_df).withColumns(missing_specs),
        STAR,
        ROW_ID,
        DELIVERY,
        warehouse,
    )


def incremental_star_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the registry into a warehouse copy, assigning new ids only to new members.

    An existing key reuses its smallest valid id. New ids start after the largest id in either the
    dimension or the fact table, so they never collide with orphaned foreign keys.
    """
    warehouse = copy_warehouse(
        spark, data_dir, output_folder(spark, output_dir, "warehouse")
    )
    return merge_registry(read_registry(spark, data_dir), warehouse)
