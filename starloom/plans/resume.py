"""Resumable star schema loads that can be safely interrupted at any point."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.plans.build import build_dimension, build_fact
from starloom.plans.layout import Star
from starloom.runtime.parallel import map_in_parallel
from starloom.runtime.storage import Storage
from starloom.sources.folder_tables import FolderWarehouse

log = logging.getLogger(__name__)


class LoadStoppedError(RuntimeError):
    """Raised when a load is stopped on request. Rerun the load to complete it."""


def resume_load(
    df: DataFrame,
    star: Star,
    order: str,
    warehouse: FolderWarehouse,
    load_id: str,
    should_stop: Callable[[str], bool] | None = None,
) -> dict[str, int]:
    """Write the pending tables of `load_id` and return the attempt that completed each table.

    A table's rows and its completion marker are committed atomically by a single rename. Completed
    tables are never rebuilt or modified; the fact table takes its ids from the stored dimensions.
    Every attempt must receive the same input rows.

    `should_stop` is called with the table name before each commit. It lets a scheduler end the
    attempt cleanly, for example when its maintenance window has closed.
    """
    star = star.fitted_to(df)
    tables = {name: warehouse.table(name) for name in star.table_names}
    pending = [name for name, table in tables.items() if not table.has_load(load_id)]
    log.info(
        "load %s has %d tables left: %s", load_id, len(pending), ", ".join(pending)
    )

    def commit_table(name: str, table_df: DataFrame, attempt: int) -> None:
        def stop_if_requested() -> None:
            if should_stop and should_stop(name):
                raise LoadStoppedError(
                    f"load {load_id} was stopped while writing {name}"
                )

        tables[name].append(
            table_df, load_id, {"attempt": attempt}, before_commit=stop_if_requested
        )

    if pending:
        attempt = _begin_attempt(warehouse, load_id)
        pending_dimensions = [
            dimension for dimension in star.dimensions if dimension.name in pending
        ]
        dimension_dfs = map_in_parallel(
            df.sparkSession, lambda d: build_dimension(df, d, order), pending_dimensions
        )
        for dimension, members in zip(pending_dimensions, dimension_dfs):
            commit_table(dimension.name, members, attempt)
        stored_tables = {
            d.name: tables[d.name].read([load_id]) for d in star.dimensions
        }
        commit_table(
            star.fact_name, build_fact(df, star, stored_tables, order), attempt
        )
    return {name: table.note(load_id)["attempt"] for name, table in tables.items()}


def _begin_attempt(warehouse: FolderWarehouse, load_id: str) -> int:
    attempts_dir = f"{warehouse.path}/_attempts/{load_id}"
    storage = Storage(warehouse.spark, attempts_dir)
    attempt = len(storage.names_in(attempts_dir)) + 1
    storage.write_text(
        f"{attempts_dir}/{attempt}", warehouse.spark.sparkContext.applicationId
    )
    return attempt
