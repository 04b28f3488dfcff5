"""Permit interval analysis: active counts, expirations, coverage gaps and overlaps.

A permit is valid from fecha_resolucion through vigencia_hasta. A null end date means open-ended.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    every,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from starloom.functions.values import is_identifier
from starloom.operators.intervals import (
    clip_periods,
    count_per_day,
    find_gaps,
    merge_periods,
    period_length,
    find_overlaps,
)
from starloom.registry.cleaning import read_clean
from starloom.registry.layout import ROW_ID
from starloom.registry.views import get_permit_periods

PERMIT_COLUMNS = ("placa", "fecha_resolucion", "vigencia_hasta")
REPORTING_START = date(2023, 1, 1)
REPORTING_END = date(2024, 12, 31)


def permitted_vehicles_daily(
    spark: SparkSession,
    data_dir: str,
    first: date = REPORTING_START,
    last: date = REPORTING_END,
) -> DataFrame:
    """Count distinct plates with an active permit per day, for each service that has permits."""
    permits = get_permit_periods(
        read_clean(spark, data_dir, "servicio", *PERMIT_COLUMNS)
    )
    coverage_periods = merge_periods(
        clip_periods(permits, first, last), ["servicio", "placa"]
    )
    services = permits.select("servicio").distinct()
    return count_per_day(
        coverage_periods, services, first, last, "on_date", "n_vehicles"
    )


def permit_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps between each vehicle's permits, regardless of permit holder."""
    permits = get_permit_periods(read_clean(spark, data_dir, *PERMIT_COLUMNS))
    return find_gaps(permits, ["placa"]).select(
        "placa",
        col("first_day").alias("gap_start"),
        col("last_day").alias("gap_end"),
        period_length().alias("n_days"),
    )


def overlapping_permits(
    spark: SparkSession, data_dir: str, last: date = REPORTING_END
) -> DataFrame:
    """Return company pairs with overlapping permits for the same vehicle, through `last`."""
    df = read_clean(spark, data_dir, "ruc", *PERMIT_COLUMNS).dropna(subset="ruc")
    return (
        find_overlaps(
            clip_periods(get_permit_periods(df), None, last), ["placa"], "ruc"
        )
        .groupBy("placa", col("party_a").alias("ruc_a"), col("party_b").alias("ruc_b"))
        .agg(
            F.min("first_day").alias("first_date"),
            F.max("last_day").alias("last_date"),
            F.sum(period_length()).alias("n_days"),
        )
    )


def summarise_permit_expiry(df: DataFrame, due_days: int) -> DataFrame:
    """Count each company's plates in the latest snapshot, grouped by their last permit expiry."""
    as_of = lit(df.agg(F.max("fecha_corte").cast("string")).first()[0]).cast("date")
    latest_expiry = when(every(isnotnull("vigencia_hasta")), F.max("vigencia_hasta"))
    days_to_expiry = datediff("ends", as_of)
    return (
        df.where(col("fecha_corte") == as_of)
        .dropna(subset=["ruc", "placa"])
        .groupBy("ruc", "placa")
        .agg(latest_expiry.alias("ends"))
        .groupBy("ruc")
        .agg(
            as_of.alias("as_of"),
            count_if(days_to_expiry < 0).alias("n_expired"),
            count_if(days_to_expiry.between(0, due_days)).alias("n_due"),
            count_if(days_to_expiry > due_days).alias("n_later"),
            count_if(isnull("ends")).alias("n_open"),
            F.min(when(days_to_expiry >= 0, col("ends"))).alias("next_expiry"),
        )
    )


def permit_expiry_by_carrier(
    spark: SparkSession, data_dir: str, due_days: int = 90
) -> DataFrame:
    """Count each company's permits that have expired or will expire within `due_days`."""
    df = read_clean(spark, data_dir, "ruc", "placa", "fecha_corte", "vigencia_hasta")
    return summarise_permit_expiry(df, due_days)


def build_permit_lifecycles(df: DataFrame) -> DataFrame:
    """Aggregate listings to one row per company, non-placeholder plate and permit date.

    The permit reason comes from the earliest listing and the expiry date from the latest.
    """
    permit_keys = ["ruc", "placa", "fecha_resolucion"]
    sort_key = struct("fecha_corte", ROW_ID)
    expiry = struct("vigencia_hasta")
    first_report_date = F.min("received_at").cast("date")
    return (
        df.where(is_identifier("placa"))
        .dropna(subset=[*permit_keys, "fecha_corte"])
        .groupBy(*permit_keys)
        .agg(
            min_by("permiso_oper", sort_key).alias("permiso_oper"),
            max_by("vigencia_hasta", sort_key).alias("vigencia_hasta"),
            (F.min(expiry) != F.max(expiry)).alias("expiry_revised"),
            F.min("fecha_corte").alias("first_listed"),
            F.max("fecha_corte").alias("last_listed"),
            count_distinct("fecha_corte").alias("n_snapshots"),
            datediff(first_report_date, "fecha_resolucion").alias(
                "days_to_first_report"
            ),
        )
    )


def permit_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an accumulating snapshot fact table with one row per permit."""
    listing_columns = [ROW_ID, "received_at", "fecha_corte", "ruc", "permiso_oper"]
    return build_permit_lifecycles(
        read_clean(spark, data_dir, *listing_columns, *PERMIT_COLUMNS)
    )
