"""Rollup and cube reports over the warehouse. Invalid foreign keys yield null dimension values."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping_id,
    isnotnull,
    try_divide,
    when,
)

from starloom.functions.numbers import finite_or_null
from starloom.functions.values import rollup_depth
from starloom.plans.layout import Dimension
from starloom.plans.stored import attach_valid_members
from starloom.registry.layout import COMPANY, FACT, FUEL, SPECIFICATION, TIME, VEHICLE
from starloom.sources.tables import position_in_file
from starloom.warehouse.upkeep import read_warehouse

CUBE_DIMENSIONS = ("clase", "servicio", "combustible")


def _read_facts_with_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> DataFrame:
    tables = read_warehouse(spark, data_dir)
    return attach_valid_members(tables[FACT], dimensions, tables, position_in_file())


def fleet_by_month_and_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count permits, distinct plates and distinct tax IDs by year, month and fuel, with subtotals.

    `depth` is the number of active grouping columns, which distinguishes a subtotal from a real
    null. Facts are pre-aggregated by plate and by tax ID at the finest grain before the rollup.
    """
    rollup_cols = ["anio", "mes", "combustible"]
    unpivot_cols = ["counted", "value"]
    is_plate = col("counted") == "placa"
    has_value = isnotnull("value")
    return (
        _read_facts_with_dimensions(spark, data_dir, TIME, VEHICLE, COMPANY, FUEL)
        .unpivot(rollup_cols, ["placa", "ruc"], *unpivot_cols)
        .groupBy(*unpivot_cols, *rollup_cols)
        .count()
        .groupingSets(
            [[*unpivot_cols, *rollup_cols[:depth]] for depth in range(4)],
            *unpivot_cols,
            *rollup_cols
        )
        .agg(rollup_depth(rollup_cols).alias("depth"), F.sum("count").alias("count"))
        .groupBy("depth", *rollup_cols)
        .agg(
            F.sum(when(is_plate, col("count"))).alias("n_rows"),
            count_if(is_plate & has_value).alias("n_vehicles"),
            count_if(~is_plate & has_value).alias("n_companies"),
        )
    )


def build_capacity_cube(facts_df: DataFrame) -> DataFrame:
    """Cube total payload and mean gross weight over `CUBE_DIMENSIONS` for each cut-off date.

    `rolled_up` is a bitmask of the rolled-up columns: 4 for clase, 2 for servicio and 1 for
    combustible. Facts are pre-aggregated at the finest grain, so only the aggregated rows are
    expanded into the eight grouping sets.
    """
    gross_weight = finite_or_null(col("p_bruto"))
    preaggregated_df = facts_df.groupBy("fecha_corte", *CUBE_DIMENSIONS).agg(
        count("*").alias("n_rows"),
        F.sum(finite_or_null(col("carga_util"))).alias("payload"),
        F.sum(gross_weight).alias("gross"),
        count(gross_weight).alias("n_weighed"),
    )
    grouping_sets = [
        ["fecha_corte", *dimensions]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dimensions in combinations(CUBE_DIMENSIONS, size)
    ]
    return (
        preaggregated_df.groupingSets(grouping_sets, "fecha_corte", *CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("payload").alias("total_carga_util"),
            try_divide(F.sum("gross"), F.sum("n_weighed")).alias("mean_p_bruto"),
        )
        .select(
            "fecha_corte",
            "rolled_up",
            *CUBE_DIMENSIONS,
            "n_rows",
            "total_carga_util",
            "mean_p_bruto"
        )
    )


def capacity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse's capacity cube by class, service and fuel for each cut-off date."""
    return build_capacity_cube(
        _read_facts_with_dimensions(spark, data_dir, TIME, SPECIFICATION, VEHICLE, FUEL)
    )
