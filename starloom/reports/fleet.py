"""Fleet-wide reports: age distribution, fuel mix and cohort retention."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    translate,
    trim,
    try_divide,
    when,
)

from starloom.operators.dedup import get_last_per_key
from starloom.operators.snapshots import build_snapshot_calendar
from starloom.registry.cleaning import read_clean
from starloom.registry.layout import ROW_ID
from starloom.registry.views import LISTING_KEYS, get_listings, vehicle_age
from starloom.runtime.scratch import materialize

MAIN_FUELS = ("diesel", "gasolina", "gnv", "glp")


def age_profile(df: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of vehicle age per snapshot and class.

    Percentiles are exact, computed from a histogram with one row per year of age.
    """
    group_cols = ["fecha_corte", "clase"]
    age = col("age")
    n_with_age = when(isnotnull("age"), col("count")).otherwise(0)
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        get_listings(df, ["clase", "anio_fab"])
        .groupBy(*group_cols, vehicle_age().alias("age"))
        .count()
        .withColumn("at_or_below", F.sum(n_with_age).over(group_window.orderBy(age)))
        .withColumn("total", F.sum(n_with_age).over(group_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("at_or_below") >= percent * col("total"), age))

    return histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("n_vehicles"),
        F.sum(n_with_age).alias("n_aged"),
        try_divide(F.sum(age * col("count")), F.sum(n_with_age)).alias("mean_age"),
        percentile(50).alias("median_age"),
        percentile(90).alias("p90_age"),
    )


def fleet_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet age per snapshot and vehicle class. Age statistics exclude invalid ages."""
    return age_profile(
        read_clean(spark, data_dir, ROW_ID, *LISTING_KEYS, "clase", "anio_fab")
    )


def fuel_mix(df: DataFrame) -> DataFrame:
    """Count each plate's latest row by build year and fuel, ignoring padding and ASCII case."""
    latest_df = get_last_per_key(
        df.dropna(subset="placa"),
        ["placa"],
        ["anio_fab", "combustible"],
        ["fecha_corte", ROW_ID],
    )
    trimmed_fuel = trim(coalesce("combustible", lit("")))
    fuel = col("fuel")
    return (
        latest_df.withColumn(
            "fuel", translate(trimmed_fuel, ascii_uppercase, ascii_lowercase)
        )
        .groupBy("anio_fab")
        .agg(
            count("*").alias("n_vehicles"),
            *[count_if(fuel == name).alias(f"n_{name}") for name in MAIN_FUELS],
            count_if(fuel == "").alias("n_none"),
            count_if(~fuel.isin("", *MAIN_FUELS)).alias("n_other"),
        )
    )


def fuel_mix_by_build_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vehicle counts by build year and current fuel, with one column per main fuel."""
    return fuel_mix(
        read_clean(spark, data_dir, ROW_ID, *LISTING_KEYS, "anio_fab", "combustible")
    )


def retention_cohorts(df: DataFrame) -> DataFrame:
    """Group plates into cohorts by first snapshot and compute retention at each later snapshot."""
    cohort_counts = materialize(
        df.dropna(subset="placa")
        .groupBy("placa")
        .agg(collect_set("fecha_corte").alias("cutoffs"))
        .select(
            array_min("cutoffs").alias("cohort"),
            explode("cutoffs").alias("fecha_corte"),
        )
        .groupBy("cohort", "fecha_corte")
        .agg(count("*").alias("n_listed"))
    )
    # The DataFrames below have at most one row per (cohort, snapshot) pair.
    calendar = build_snapshot_calendar(cohort_counts, "fecha_corte")
    snapshot_no = explode(sequence("snapshot_no", "last_snapshot_no"))
    cohort_grid = (
        cohort_counts.where(col("cohort") == col("fecha_corte"))
        .join(calendar, "fecha_corte")
        .select(
            "cohort",
            col("n_listed").alias("cohort_size"),
            snapshot_no.alias("snapshot_no"),
        )
        .join(calendar, "snapshot_no")
        .select("cohort", "fecha_corte", "cohort_size")
    )
    return (
        cohort_grid.join(cohort_counts, ["cohort", "fecha_corte"], "left")
        .fillna({"n_listed": 0})
        .withColumn("retention", col("n_listed") / col("cohort_size"))
    )


def fleet_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each vehicle entry cohort that is still listed in later snapshots."""
    return retention_cohorts(read_clean(spark, data_dir, *LISTING_KEYS))
