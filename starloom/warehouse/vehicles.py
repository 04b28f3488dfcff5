"""Upsert and reconcile the vehicle dimension against the registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, max_by, struct, when

from starloom.functions.values import differing_fields
from starloom.operators.dedup import get_first_per_key
from starloom.operators.joins import join_lookup
from starloom.operators.numbering import add_surrogate_key
from starloom.plans.stored import get_max_id, get_valid_members
from starloom.registry.cleaning import read_clean
from starloom.registry.layout import FACT, ROW_ID, VEHICLE
from starloom.runtime.scratch import materialize, output_folder
from starloom.sources.folder_tables import VersionedTable
from starloom.sources.tables import read_table


def refresh_vehicles(
    registry_df: DataFrame, dimension: VersionedTable, fact_df: DataFrame
) -> DataFrame:
    """Write a new dimension version with each plate's latest attributes (SCD Type 1).

    Existing rows keep their surrogate keys. New plates get keys in order of first appearance,
    after the maximum ID in the dimension or fact table. Returns the new version with an `action`
    column (inserted, updated or unchanged).
    """
    existing_df = dimension.read()
    attributes = struct(*VEHICLE.attributes)
    updates_df = materialize(
        registry_df.where(col("placa").isNotNull())
        .groupBy("placa")
        .agg(
            F.min(ROW_ID).alias(ROW_ID),
            max_by(attributes, struct("fecha_corte", ROW_ID)).alias("latest"),
        )
    )
    latest = coalesce("latest", attributes)
    merged_df = join_lookup(
        existing_df.distinct(), updates_df.drop(ROW_ID), ["placa"]
    ).withColumns(
        {
            "latest": latest,
            "action": when(latest == attributes, "unchanged").otherwise("updated"),
        }
    )
    new_plates_df = updates_df.join(
        existing_df.select("placa").distinct(), "placa", "left_anti"
    )
    max_id = get_max_id(VEHICLE.id_column, existing_df, fact_df)
    inserted_df = add_surrogate_key(
        new_plates_df, VEHICLE.id_column, ROW_ID, after=max_id
    )
    output_columns = [VEHICLE.id_column, "placa", "latest.*"]
    refreshed_df = materialize(
        merged_df.select(*output_columns, "action").union(
            inserted_df.select(*output_columns, lit("inserted"))
        )
    )
    dimension.replace(refreshed_df.drop("action"))
    return refreshed_df


def upsert_vehicle_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically upsert registry records into a copy of the vehicle dimension."""
    dimension = VersionedTable(spark, output_folder(spark, output_dir, VEHICLE.name))
    if dimension.version() < 0:
        dimension.replace(
            read_table(spark, data_dir, VEHICLE.name).select(*VEHICLE.columns)
        )
    registry_df = read_clean(
        spark, data_dir, ROW_ID, "fecha_corte", *VEHICLE.value_columns
    )
    return refresh_vehicles(registry_df, dimension, read_table(spark, data_dir, FACT))


def compare_vehicles(registry_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Compare each plate's first cleaned registry row to its dimension row with the lowest valid ID."""

    def get_first_per_plate(
        df: DataFrame, order_column: str, struct_name: str
    ) -> DataFrame:
        deduplicated_df = get_first_per_key(
            df.dropna(subset="placa"), ["placa"], VEHICLE.attributes, order_column
        )
        return deduplicated_df.select(
            "placa", order_column, struct(*VEHICLE.attributes).alias(struct_name)
        )

    registry = col("registry")
    warehouse = col("warehouse")
    status = (
        when(warehouse.isNull(), "only_registry")
        .when(registry.isNull(), "only_warehouse")
        .when(registry == warehouse, "same")
        .otherwise("different")
    )
    mismatched_fields = when(
        registry != warehouse, differing_fields(registry, warehouse, VEHICLE.attributes)
    ).otherwise(array())
    return (
        get_first_per_plate(registry_df, ROW_ID, "registry")
        .join(
            get_first_per_plate(
                get_valid_members(dimension_df, VEHICLE), VEHICLE.id_column, "warehouse"
            ),
            "placa",
            "full",
        )
        .withColumns({"status": status, "differing": mismatched_fields})
        .drop("registry", "warehouse")
    )


def reconcile_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plate's match status between registry and dimension, with any differing attributes."""
    registry_df = read_clean(spark, data_dir, ROW_ID, *VEHICLE.value_columns)
    return compare_vehicles(registry_df, read_table(spark, data_dir, VEHICLE.name))
