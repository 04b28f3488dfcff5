"""Individual steps of the registry load, each runnable on its own to inspect its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.dates import format_date
from starloom.functions.values import sentinel_to_null
from starloom.operators.columns import (
    add_date_parts,
    conform_columns,
    drop_null_rows,
    rename_columns,
    select_columns,
)
from starloom.operators.counts import null_counts, row_counts
from starloom.operators.dedup import get_distinct_keys, get_first_per_key
from starloom.operators.joins import join_with_suffix, lookup_composite_key, lookup_key
from starloom.operators.numbering import add_surrogate_key
from starloom.plans.stored import (
    get_existing_ids,
    read_non_placeholder_members,
    get_valid_members,
)
from starloom.registry.cleaning import read_clean, read_registry
from starloom.registry.layout import (
    CLEAN_COLUMNS,
    COMPANY,
    DATE_COLUMNS,
    FUEL,
    INTEGER_COLUMNS,
    MANDATORY_COLUMNS,
    OPEN_END_SENTINEL,
    ROW_ID,
    SPECIFICATION,
    SPECIFICATIONS,
    STAR,
    VEHICLE,
    WAREHOUSE_NAMES,
)
from starloom.sources.tables import read_tables


def renamed_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw registry with warehouse column names."""
    return rename_columns(read_registry(spark, data_dir), WAREHOUSE_NAMES)


def vehicle_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw source columns of the vehicle dimension, in its column order."""
    return select_columns(
        renamed_registry(spark, data_dir), [ROW_ID, *VEHICLE.value_columns]
    )


def loadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw columns to load: the mandatory columns and any available specifications."""
    raw_df = read_registry(spark, data_dir)
    return conform_columns(
        raw_df, [ROW_ID, *MANDATORY_COLUMNS], optional=SPECIFICATIONS
    )


def rows_with_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a non-null fuel, which will be assigned a fuel ID."""
    return drop_null_rows(read_clean(spark, data_dir, ROW_ID, *FUEL.keys), FUEL.keys)


def expiry_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparsed expiry dates, replacing the numeric no-expiry sentinel with null."""
    raw_expiry = sentinel_to_null(col("vigencia_hasta"), OPEN_END_SENTINEL)
    return read_registry(spark, data_dir).select(
        ROW_ID, raw_expiry.alias("vigencia_hasta")
    )


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three date columns as parsed by the load."""
    return read_clean(spark, data_dir, ROW_ID, *DATE_COLUMNS)


def formatted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three date columns formatted as yyyy-MM-dd."""
    formatted_cols = {name: format_date(col(name)) for name in DATE_COLUMNS}
    return parsed_dates(spark, data_dir).withColumns(formatted_cols)


def whole_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the build year and the axle, seat and tyre counts as integers."""
    return read_clean(spark, data_dir, ROW_ID, *INTEGER_COLUMNS)


def cutoff_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's reporting year and month from its snapshot date."""
    df = read_clean(spark, data_dir, ROW_ID, "fecha_corte")
    return add_date_parts(df, "fecha_corte", "anio", "mes")


def company_first_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (tax ID, name) pair with its first row_id, which determines its surrogate key."""
    return get_distinct_keys(read_registry(spark, data_dir), COMPANY.keys, ROW_ID)


def vehicle_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per plate, as used by the vehicle dimension, with its source file."""
    attributes = ["src_file", *VEHICLE.attributes]
    df = read_clean(spark, data_dir, ROW_ID, *VEHICLE.keys, *attributes)
    return get_first_per_key(df, VEHICLE.keys, attributes, ROW_ID)


def numbered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers in ingestion order."""
    return add_surrogate_key(
        read_clean(spark, data_dir, ROW_ID, "src_file"), "row_no", ROW_ID
    )


def cleaned_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the sheet columns that contain nulls after cleaning."""
    return null_counts(read_clean(spark, data_dir, *CLEAN_COLUMNS))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the source registry and in each warehouse table."""
    return row_counts(read_tables(spark, data_dir, ["registry", *STAR.table_names]))


def stored_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing warehouse surrogate key, if any, for each row's plate."""
    existing_ids = get_existing_ids(
        read_non_placeholder_members(spark, data_dir, VEHICLE), VEHICLE
    )
    df = read_clean(spark, data_dir, ROW_ID, "placa")
    return lookup_key(df, existing_ids, "placa", VEHICLE.id_column, spread_by=ROW_ID)


def stored_specification_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing warehouse surrogate key, if any, for each row's specifications."""
    existing_ids = get_existing_ids(
        read_non_placeholder_members(spark, data_dir, SPECIFICATION), SPECIFICATION
    )
    df = read_clean(spark, data_dir, ROW_ID, *SPECIFICATIONS)
    return lookup_composite_key(
        df, existing_ids, SPECIFICATIONS, SPECIFICATION.id_column, ROW_ID
    )


def rows_beside_stored_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row's vehicle attributes to the existing warehouse values (suffixed _y)."""
    valid_df = get_valid_members(
        read_non_placeholder_members(spark, data_dir, VEHICLE), VEHICLE
    )
    existing_df = get_first_per_key(
        valid_df, VEHICLE.keys, VEHICLE.attributes, VEHICLE.id_column
    )
    df = read_clean(spark, data_dir, ROW_ID, *VEHICLE.value_columns)
    return join_with_suffix(df, existing_df, VEHICLE.keys, spread_by=ROW_ID)
