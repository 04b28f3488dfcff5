"""Build the registry's five dimensions and fact table, individually or as a full star schema.

Surrogate keys run from 1 to N, ordered by each member's minimum row_id. String comparisons are
exact, and keys are matched with null-safe equality.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, isnull

from starloom.operators.counts import null_counts
from starloom.plans.build import build_dimension, build_star, flatten_star
from starloom.plans.layout import Dimension
from starloom.registry.cleaning import clean, read_registry, require_whole_numbers
from starloom.registry.layout import (
    COMPANY,
    FACT,
    FUEL,
    ROW_ID,
    SPECIFICATION,
    STAR,
    TIME,
    VEHICLE,
)
from starloom.runtime.scratch import output_folder
from starloom.sources.tables import position_in_file, write_tables

log = logging.getLogger(__name__)


def validate_and_clean(raw_df: DataFrame) -> DataFrame:
    """Return cleaned rows after validating required columns and integer values."""
    clean_df = clean(raw_df)
    STAR.require_input(clean_df)
    require_whole_numbers(raw_df)
    return clean_df


def build_registry_star(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Build the six star schema tables from the flat registry, in load order."""
    return build_star(validate_and_clean(raw_df), STAR, ROW_ID)


def observe_nulls(fact_df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an Observation that counts nulls per column on write, without an extra scan."""
    observation = Observation()
    metrics = [count_if(isnull(c)).alias(c) for c in fact_df.columns]
    return fact_df.observe(observation, *metrics), observation


def log_null_counts(counts: Mapping[str, int]) -> dict[str, int]:
    """Log and return the fact table's non-zero null counts. Nulls do not fail the load."""
    counts = {name: n_nulls for name, n_nulls in counts.items() if n_nulls}
    for name, n_nulls in counts.items():
        log.warning("%s.%s is null in %d rows", FACT, name, n_nulls)
    return counts


def _build_registry_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    raw_df = read_registry(spark, data_dir)
    dimension = dimension.fitted_to(raw_df)
    clean_df = clean(raw_df, ROW_ID, *dimension.keys, *dimension.attributes)
    return build_dimension(clean_df, dimension, ROW_ID)


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension, keyed by tax ID and name. Each spelling gets its own row."""
    return _build_registry_dimension(spark, data_dir, COMPANY)


def vehicle_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle dimension from the first row per plate. Null plates share one member."""
    return _build_registry_dimension(spark, data_dir, VEHICLE)


def specifications_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the specifications dimension, keyed by the available seat, tyre and measure columns."""
    return _build_registry_dimension(spark, data_dir, SPECIFICATION)


def fuel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fuel dimension, one row per fuel. Null is excluded and uses no surrogate key."""
    return _build_registry_dimension(spark, data_dir, FUEL)


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension by start, expiry and snapshot date, with snapshot year and month."""
    return _build_registry_dimension(spark, data_dir, TIME)


def permit_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per registry row, with row_id, five foreign keys and the permit reason."""
    clean_df = validate_and_clean(read_registry(spark, data_dir))
    return build_star(clean_df, STAR.keeping(ROW_ID), ROW_ID)[FACT]


def fact_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per fact column. Nulls outside fuel and permit reason indicate a broken join."""
    return null_counts(permit_fact(spark, data_dir).drop(ROW_ID))


def registry_to_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six star schema tables and return the written fact table, denormalized."""
    tables = build_registry_star(read_registry(spark, data_dir))
    tables[FACT], observation = observe_nulls(tables[FACT])
    written_tables = write_tables(
        spark, tables, output_folder(spark, output_dir, "star")
    )
    log_null_counts(observation.get)
    return flatten_star(STAR, written_tables, position_in_file())
