"""Vehicle changes between snapshots, independent of file arrival order.

Duplicate rows for a plate within a snapshot are resolved by keeping the smallest row_id.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, lag, when

from starloom.functions.values import differing_fields, is_identifier
from starloom.operators.snapshots import (
    diff_snapshots,
    build_scd2_history,
    as_of_join,
    build_snapshot_calendar,
)
from starloom.registry.cleaning import read_clean
from starloom.registry.layout import ROW_ID
from starloom.registry.views import LISTING_KEYS, get_listings
from starloom.runtime.scratch import materialize

VERSIONED_COLUMNS = ("ruc", "n_motor", "servicio", "clase", "combustible")
TRACKED_COLUMNS = (
    "ruc",
    "n_chasis",
    "n_motor",
    "clase",
    "combustible",
    "vigencia_hasta",
)


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each vehicle.

    A version ends when the holder, engine, service, class or fuel changes. Absence from a
    snapshot does not end a version.
    """
    df = read_clean(spark, data_dir, ROW_ID, *LISTING_KEYS, *VERSIONED_COLUMNS)
    return build_scd2_history(
        get_listings(df, VERSIONED_COLUMNS), ["placa"], "fecha_corte", VERSIONED_COLUMNS
    )


def build_change_feed(df: DataFrame) -> DataFrame:
    """Return the plates added, removed or changed in each snapshot, with the changed columns."""
    changes = diff_snapshots(
        get_listings(df, TRACKED_COLUMNS),
        build_snapshot_calendar(df.dropna(subset="placa"), "fecha_corte"),
        ["placa"],
        "fecha_corte",
        TRACKED_COLUMNS,
    )
    changed_columns = when(
        col("change") == "changed",
        differing_fields(col("old"), col("new"), TRACKED_COLUMNS),
    ).otherwise(array())
    return changes.select(
        "fecha_corte",
        "placa",
        "change",
        changed_columns.alias("changed_columns"),
        col("old.ruc").alias("old_ruc"),
        col("new.ruc").alias("new_ruc"),
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full registry snapshots to a change feed of added, removed and changed vehicles."""
    return build_change_feed(
        read_clean(spark, data_dir, ROW_ID, *LISTING_KEYS, *TRACKED_COLUMNS)
    )


def find_prior_holders(df: DataFrame) -> DataFrame:
    """As-of join each distinct permit to its plate's latest listing before the permit date."""
    permits = materialize(
        df.select("placa", "ruc", "fecha_resolucion").dropna().distinct()
    )
    holders = get_listings(df.dropna(subset="ruc"), ["ruc"]).select(
        "placa", col("fecha_corte").alias("prior_corte"), col("ruc").alias("prior_ruc")
    )
    joined_df = as_of_join(
        permits, holders, ["placa"], "fecha_resolucion", "prior_corte"
    )
    return joined_df.withColumn("changed_holder", col("prior_ruc") != col("ruc"))


def holder_at_permit_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company that last listed the vehicle before each permit was granted."""
    return find_prior_holders(
        read_clean(spark, data_dir, ROW_ID, *LISTING_KEYS, "ruc", "fecha_resolucion")
    )


def count_plate_transfers(df: DataFrame) -> DataFrame:
    """Count plate transfers per (from_ruc, to_ruc) pair, excluding placeholder plates."""
    listings = get_listings(
        df.where(is_identifier("placa") & col("ruc").isNotNull()), ["ruc"]
    )
    previous_holder = lag("ruc").over(
        Window.partitionBy("placa").orderBy("fecha_corte")
    )
    return (
        listings.select(
            *LISTING_KEYS, previous_holder.alias("from_ruc"), col("ruc").alias("to_ruc")
        )
        .where(col("from_ruc") != col("to_ruc"))
        .groupBy("from_ruc", "to_ruc")
        .agg(
            count("*").alias("n_transfers"),
            count_distinct("placa").alias("n_vehicles"),
            F.min("fecha_corte").alias("first_date"),
            F.max("fecha_corte").alias("last_date"),
        )
    )


def vehicle_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle transfers between companies, with their first and last snapshot dates."""
    return count_plate_transfers(
        read_clean(spark, data_dir, ROW_ID, *LISTING_KEYS, "ruc")
    )
