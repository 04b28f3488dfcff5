"""Company name history across registry snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from starloom.operators.snapshots import build_scd2_history
from starloom.registry.cleaning import read_clean
from starloom.registry.layout import ROW_ID


def build_name_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the company name for each tax ID.

    Each snapshot uses its most frequent spelling, with ties broken by first occurrence. A company
    rename therefore creates a new version, but a typo in a few rows does not.
    """
    snapshot_names = (
        df.dropna(subset=["ruc", "fecha_corte", "razon_social"])
        .groupBy("ruc", "fecha_corte", "razon_social")
        .agg(struct(-count("*"), F.min(ROW_ID)).alias("preference"))
        .groupBy("ruc", "fecha_corte")
        .agg(min_by("razon_social", "preference").alias("razon_social"))
    )
    return build_scd2_history(snapshot_names, ["ruc"], "fecha_corte", ["razon_social"])


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's names with their validity periods."""
    return build_name_history(
        read_clean(spark, data_dir, ROW_ID, "ruc", "fecha_corte", "razon_social")
    )
