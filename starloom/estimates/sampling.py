"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, least, lit, xxhash64

from starloom.operators.dedup import get_top_n_per_group
from starloom.operators.joins import null_safe_join
from starloom.registry.cleaning import read_registry
from starloom.registry.layout import ROW_ID


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to `size` rows per stratum, weighting each by the number of rows it represents.

    Selects the rows with the lowest hash of the unique `id_col`, so input order has no effect.
    """
    hashed_df = df.withColumn("_lot", xxhash64(lit(seed), id_col))
    sample_df = get_top_n_per_group(
        hashed_df, strata, ["_lot", id_col], size, "_place"
    ).drop("_lot", "_place")
    n_rows = count("*")
    weights = df.groupBy(*strata).agg(
        (n_rows / least(n_rows, lit(size))).alias("weight")
    )
    return null_safe_join(sample_df, weights, strata)


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample from each source file for manual review."""
    df = read_registry(spark, data_dir).select(ROW_ID, "src_file", "ruc", "placa")
    return stratified_sample(df, ["src_file"], ROW_ID, size, seed)
