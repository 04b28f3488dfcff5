"""Vehicle entity resolution and golden records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from starloom.functions.values import count_true, is_identifier
from starloom.operators.graphs import cluster_by_shared_values
from starloom.registry.cleaning import read_clean, read_registry
from starloom.registry.layout import ROW_ID, VEHICLE
from starloom.registry.views import LISTING_KEYS
from starloom.runtime.scratch import materialize

RECORD_COLUMNS = (*VEHICLE.attributes, "combustible")
SERIAL_COLUMNS = ("n_chasis", "n_motor")


def build_golden_records(df: DataFrame) -> DataFrame:
    """Return each column's latest non-null value per plate, ordered by snapshot date and row_id.

    n_filled counts the nulls in the plate's latest row that were filled from earlier rows.
    """
    sort_key = struct("fecha_corte", ROW_ID)
    null_count = count_true([isnull(name) for name in RECORD_COLUMNS])
    latest_non_null = [
        max_by(name, when(isnotnull(name), sort_key)).alias(name)
        for name in RECORD_COLUMNS
    ]
    return (
        df.dropna(subset="placa")
        .groupBy("placa")
        .agg(*latest_non_null, max_by(null_count, sort_key).alias("n_unknown_at_last"))
        .withColumn("n_filled", col("n_unknown_at_last") - null_count)
        .drop("n_unknown_at_last")
    )


def vehicle_best_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a golden record for each vehicle, built from its latest non-null values."""
    return build_golden_records(
        read_clean(spark, data_dir, ROW_ID, *LISTING_KEYS, *RECORD_COLUMNS)
    )


def cluster_plates(df: DataFrame) -> DataFrame:
    """Cluster plates by shared chassis or engine number, ignoring placeholder values."""
    serial_keys = [
        when(is_identifier(name), concat(lit(f"{index}:"), name))
        for index, name in enumerate(SERIAL_COLUMNS)
    ]
    edges = materialize(
        df.where(is_identifier("placa"))
        .select("placa", explode(array(*serial_keys)).alias("serial"))
        .distinct()
    )
    return cluster_by_shared_values(
        edges, "placa", "serial", "cluster_placa", "n_plates"
    )


def vehicle_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plates by shared serial number to detect replated, rebuilt or cloned vehicles."""
    return cluster_plates(read_registry(spark, data_dir))
