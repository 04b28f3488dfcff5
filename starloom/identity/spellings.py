"""Standardise identifier and category spellings to avoid duplicate dimension members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    map_from_entries,
    min_by,
    size,
    struct,
)

from starloom.functions.text import name_key
from starloom.operators.joins import join_lookup
from starloom.registry.cleaning import read_registry
from starloom.registry.layout import ROW_ID
from starloom.runtime.scratch import materialize, output_folder
from starloom.sources.tables import write_table

STANDARDISED_COLUMNS = (
    "ruc",
    "placa",
    "n_chasis",
    "n_motor",
    "marca",
    "tipo_servicio",
    "clase",
    "combustible",
    "motivo_habilitac",
)
CELL_KEY = ("column_name", "spelling")


def _unpivot_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot(ROW_ID, list(columns), *CELL_KEY).dropna(subset="spelling")


def spelling_map(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map variants to standard spellings, returning column_name, spelling, standard and n_rows.

    Values in a column are grouped if they differ only in case, accents, punctuation or whitespace.
    The most frequent value is the standard, with ties broken by first occurrence.
    Values with no letters or digits are never grouped.
    """
    group_keys = ["column_name", "key"]
    spellings = materialize(
        _unpivot_cells(df, columns)
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("n_rows"), F.min(ROW_ID).alias(ROW_ID))
        .withColumn("key", name_key(col("spelling")))
    ).dropna(subset="key")
    standard_spelling = min_by("spelling", struct(-col("n_rows"), ROW_ID))
    variant_groups = (
        spellings.groupBy(*group_keys)
        .agg(standard_spelling.alias("standard"), count("*").alias("n_spellings"))
        .where(col("n_spellings") > 1)
    )
    return (
        join_lookup(
            spellings, materialize(variant_groups), group_keys, spread_by="spelling"
        )
        .where(col("spelling") != col("standard"))
        .select(*CELL_KEY, "standard", "n_rows")
    )


def get_corrections_by_row(
    df: DataFrame, columns: Sequence[str], mapping_df: DataFrame
) -> DataFrame:
    """Return row_id and a `corrections` map (column name to standard) for rows that need changes.

    The lookup runs on unpivoted cells, so the wide table needs one join instead of one per column.
    """
    correction = struct("column_name", "standard")
    return (
        join_lookup(
            _unpivot_cells(df, columns),
            mapping_df.drop("n_rows"),
            CELL_KEY,
            spread_by=ROW_ID,
        )
        .dropna(subset="standard")
        .groupBy(ROW_ID)
        .agg(map_from_entries(collect_list(correction)).alias("corrections"))
    )


def standardize_spellings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the standardised registry and the spelling map applied to it.

    Returns each row's standardised identifiers and categories, and its change count (n_changed).
    """
    raw_df = read_registry(spark, data_dir)
    output_dir = output_folder(spark, output_dir, "spellings")
    mapping_df = write_table(
        spelling_map(raw_df, STANDARDISED_COLUMNS), output_dir, "spelling_map"
    )
    corrections = materialize(
        get_corrections_by_row(raw_df, STANDARDISED_COLUMNS, mapping_df)
    )
    corrected_df = raw_df.join(corrections, ROW_ID, "left").withColumns(
        {
            name: coalesce(col("corrections")[name], name)
            for name in STANDARDISED_COLUMNS
        }
    )
    registry_df = write_table(
        corrected_df.select(raw_df.columns), output_dir, "registry"
    )
    change_counts = corrections.select(ROW_ID, size("corrections").alias("n_changed"))
    result_df = registry_df.select(ROW_ID, *STANDARDISED_COLUMNS).join(
        change_counts, ROW_ID, "left"
    )
    return result_df.fillna({"n_changed": 0})
