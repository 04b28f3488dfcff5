"""Record-level data quality checks for implausible values, attribute conflicts and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide

from starloom.functions.dates import parse_date
from starloom.functions.numbers import is_invalid_integer, without_nan
from starloom.functions.values import (
    any_of,
    is_identifier,
    names_of_true_conditions,
    sentinel_to_null,
)
from starloom.operators.joins import join_with_suffix, join_lookup
from starloom.operators.quantiles import grouped_median
from starloom.plans.build import build_dimension
from starloom.quality.profiling import RAW_DATE_COLUMNS
from starloom.registry.cleaning import clean, read_clean, read_registry
from starloom.registry.layout import (
    CLEAN_COLUMNS,
    DELIVERY,
    INTEGER_COLUMNS,
    MEASURES,
    OPEN_END,
    ROW_ID,
    VEHICLE,
)
from starloom.registry.views import unpivot_measures, vehicles
from starloom.runtime.scratch import materialize, output_folder
from starloom.runtime.sizing import repartition_if_small
from starloom.sources.tables import write_tables

# Scale factor and conventional threshold for the modified z-score (Iglewicz and Hoaglin).
MAD_TO_SIGMA = 0.6745
OUTLIER_SCORE = 3.5


def plausibility_rules() -> dict[str, Column]:
    """Map each quarantine reason to its condition on raw rows. Nulls fail only the first two."""
    dates = {name: parse_date(col(name)) for name in RAW_DATE_COLUMNS}
    measures = {name: without_nan(col(name)) for name in MEASURES}
    expiry_date = sentinel_to_null(dates["vigencia_hasta"], OPEN_END)
    return {
        "no_company": ~is_identifier("ruc"),
        "no_plate": ~is_identifier("placa"),
        "bad_date": any_of(
            [isnotnull(name) & parsed.isNull() for name, parsed in dates.items()]
        ),
        "ends_before_start": expiry_date < dates["fecha_resolucion"],
        "not_whole": any_of(
            [is_invalid_integer(col(name), "double") for name in INTEGER_COLUMNS]
        ),
        "not_positive": any_of([measure <= 0 for measure in measures.values()]),
        "lighter_than_empty": measures["p_bruto"] < measures["p_seco"],
    }


def split_by_plausibility(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Split rows into "accepted" (cleaned) and "quarantined" (raw, with failure reasons)."""
    rules = plausibility_rules()
    is_implausible = any_of(list(rules.values())).eqNullSafe(True)
    return {
        "accepted": clean(
            raw_df.where(~is_implausible), ROW_ID, *DELIVERY, *CLEAN_COLUMNS
        ),
        "quarantined": raw_df.where(is_implausible).withColumn(
            "reasons", names_of_true_conditions(rules)
        ),
    }


def quarantine_implausible_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined rows to separate tables and return the quarantine reasons."""
    tables = split_by_plausibility(
        repartition_if_small(read_registry(spark, data_dir), ROW_ID)
    )
    written_tables = write_tables(
        spark, tables, output_folder(spark, output_dir, "screened")
    )
    return written_tables["quarantined"].select(ROW_ID, "src_file", "reasons")


def find_conflicting_rows(df: DataFrame) -> DataFrame:
    """Return rows that differ from their plate's dimension member, with its values suffixed _y."""
    dim_cols = [f"{name}_y" for name in VEHICLE.attributes]
    mismatches = [
        ~col(src).eqNullSafe(col(dim)) for src, dim in zip(VEHICLE.attributes, dim_cols)
    ]
    dim_df = build_dimension(df, VEHICLE, ROW_ID)
    return (
        join_with_suffix(df, dim_df, VEHICLE.keys, spread_by=ROW_ID)
        .where(any_of(mismatches))
        .select(ROW_ID, *VEHICLE.columns, *dim_cols)
    )


def vehicle_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vehicle attributes lost when the dimension keeps only the first row per plate."""
    return find_conflicting_rows(
        read_clean(spark, data_dir, ROW_ID, *VEHICLE.value_columns)
    )


def find_outliers(fleet_df: DataFrame, threshold: float = OUTLIER_SCORE) -> DataFrame:
    """Return measures whose absolute modified z-score in their vehicle class exceeds `threshold`.

    If more than half of a class shares one value, the MAD is 0 and nothing is flagged.
    """
    group_cols = ["clase", "measure"]
    measures_df = unpivot_measures(
        materialize(fleet_df.dropna(subset="clase")), ["placa", "clase"]
    )
    counts = materialize(measures_df.groupBy(*group_cols, "measured").count())
    medians = materialize(
        grouped_median(counts, group_cols, "measured", "count", "class_median")
    )
    residual = col("measured") - col("class_median")
    deviations = join_lookup(counts, medians, group_cols).withColumn(
        "deviation", F.abs(residual)
    )
    mad_df = grouped_median(
        deviations, [*group_cols, "class_median"], "deviation", "count", "mad"
    )
    return (
        join_lookup(measures_df, materialize(mad_df), group_cols, spread_by="placa")
        .withColumn("score", try_divide(MAD_TO_SIGMA * residual, col("mad")))
        .where(F.abs("score") > threshold)
        .select("placa", "measure", "clase", "measured", "class_median", "score")
    )


def specification_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weight and size outliers per vehicle class, such as weights in kg instead of tonnes."""
    df = read_clean(spark, data_dir, ROW_ID, "placa", "clase", *MEASURES)
    return find_outliers(vehicles(df, ["clase", *MEASURES]))
