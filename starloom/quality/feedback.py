"""Reports for submitting offices: invalid cells, wrong units, duplicate files and redeliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    sha2,
    struct,
    when,
    zeroifnull,
)

from starloom.functions.numbers import finite_or_null, parse_number, parse_whole_number
from starloom.operators.dedup import get_distinct_keys
from starloom.operators.joins import join_lookup, semi_join
from starloom.operators.snapshots import diff_snapshots, build_snapshot_calendar
from starloom.registry.cleaning import read_clean, read_registry
from starloom.registry.layout import (
    CLEAN_COLUMNS,
    DELIVERY,
    INTEGER_COLUMNS,
    MEASURES,
    ROW_ID,
)
from starloom.registry.units import UNIT_SCALES, normalize_measure
from starloom.registry.workbooks import read_files, sheet_texts
from starloom.runtime.scratch import materialize


def workbook_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and error type of each numeric cell that blocks a workbook's load."""
    cell = col("cell")
    is_integer_column = col("column_name").isin(*INTEGER_COLUMNS)
    error_type = when(finite_or_null(parse_number(cell)).isNull(), "not_a_number").when(
        is_integer_column & parse_whole_number(cell).isNull(), "not_whole"
    )
    return (
        sheet_texts(read_files(spark, data_dir))
        .unpivot(
            ["file_path", "sheet_row"],
            [*INTEGER_COLUMNS, *MEASURES],
            "column_name",
            "cell",
        )
        .withColumn("problem", error_type)
        .dropna(subset=["cell", "problem"])
    )


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier files, whose rows would be loaded twice."""
    files = materialize(
        read_files(spark, data_dir).select(
            "file_path",
            sha2("file_bytes", 256).alias("sha256"),
            struct("modified_at", "file_path").alias("arrival"),
        )
    )
    originals = get_distinct_keys(files, ["sha256"], "arrival").select(
        "sha256", col("arrival.file_path").alias("copy_of")
    )
    return (
        join_lookup(files, originals, ["sha256"])
        .where(col("file_path") != col("copy_of"))
        .select("file_path", "copy_of", "sha256")
    )


def unit_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weights and sizes plausible only as kilograms or centimetres, with conversions."""
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            col(name).alias("measured"),
            lit(scale.wrong_unit).alias("unit"),
            normalize_measure(name).alias("repaired"),
        )
        for name, scale in UNIT_SCALES.items()
    ]
    measurements = read_registry(spark, data_dir).select(
        ROW_ID, "src_file", inline(array(*measure_structs))
    )
    return measurements.where(col("repaired") != col("measured"))


def compare_deliveries(df: DataFrame) -> DataFrame:
    """Count the rows each redelivery of a file added and dropped since the previous delivery.

    Rows are compared on all cleaned columns and duplicates are counted, so an edited row counts
    as one added and one dropped.
    """
    file_column, time_column = DELIVERY
    deliveries = build_snapshot_calendar(df, time_column, within=[file_column])
    redelivery_calendar = materialize(deliveries.where(col("last_snapshot_no") > 0))
    row_counts = (
        semi_join(df, redelivery_calendar, DELIVERY)
        .groupBy(*DELIVERY, *CLEAN_COLUMNS)
        .count()
    )
    count_delta = zeroifnull("new.count") - zeroifnull("old.count")
    totals = (
        diff_snapshots(
            row_counts,
            redelivery_calendar,
            CLEAN_COLUMNS,
            time_column,
            ["count"],
            within=[file_column],
        )
        .groupBy(*DELIVERY)
        .agg(
            F.sum(when(count_delta > 0, count_delta)).alias("n_added"),
            F.sum(when(count_delta < 0, -count_delta)).alias("n_dropped"),
        )
    )
    return (
        redelivery_calendar.where(col("snapshot_no") > 0)
        .select(*DELIVERY, (col("snapshot_no") + 1).alias("delivery_no"))
        .join(totals, list(DELIVERY), "left")
        .fillna(0)
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added and dropped row counts for each redelivered file, including unchanged ones."""
    return compare_deliveries(read_clean(spark, data_dir, *DELIVERY, *CLEAN_COLUMNS))
