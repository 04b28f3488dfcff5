"""Profile the raw registry and measure silent data loss from cleaning and deduplication."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from starloom.functions.dates import parse_date
from starloom.functions.values import key_hash
from starloom.operators.columns import column, nan_to_null, union_all
from starloom.operators.joins import semi_join
from starloom.registry.cleaning import read_clean, read_registry
from starloom.registry.layout import (
    CLEAN_COLUMNS,
    DELIVERY,
    OPEN_END,
    ROW_ID,
    SHEET_COLUMNS,
)
from starloom.runtime.scratch import materialize
from starloom.runtime.session import temporary_defaults
from starloom.runtime.sizing import repartition_if_small
from starloom.sources.tables import create_small_df

RAW_DATE_COLUMNS = ("fecha_resolucion", "vigencia_hasta", "fecha_de_corte")

# Expected functional dependencies, as (candidate key, dependent column) pairs.
EXPECTED_DEPENDENCIES = (
    ("placa", "anio_fab"),
    ("placa", "n_chasis"),
    ("placa", "n_motor"),
    ("placa", "marca"),
    ("placa", "tipo_servicio"),
    ("placa", "clase"),
    ("placa", "ruc"),
    ("ruc", "razon_social"),
    ("razon_social", "ruc"),
    ("n_chasis", "placa"),
)
# A quarter of Spark's default partition sizes: compressed rows expand greatly during aggregation.
COUNTING_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts per column, plus mode and max length for text or min/max for numbers.

    Value frequencies for all columns are counted in one scan; all statistics derive from them.
    """
    value_counts = (
        nan_to_null(df)
        .select(inline(array(*map(_to_value_struct, df.schema))))
        .groupBy("column_name", "text", "number")
        .agg(count("*").alias("n"))
    )
    # Add a zero count per column so that an empty table still yields one row per column.
    zero_counts = create_small_df(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "column_name string, n bigint",
    )
    n = col("n")
    is_not_null = col("text").isNotNull() | col("number").isNotNull()
    return (
        union_all([value_counts, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(when(~is_not_null, n)).alias("n_null"),
            count_if(is_not_null).alias("n_distinct"),
            F.max(when(is_not_null, n).otherwise(0)).alias("top_count"),
            F.min(when(is_not_null, struct(-n, "text")))["text"].alias("top_value"),
            F.max(length("text")).cast("bigint").alias("max_length"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def _to_value_struct(field: StructField) -> Column:
    """Wrap a column's value in a struct with a common schema, as either text or a number."""
    value, null = column(field.name), lit(None)
    text, number = (
        (null, value) if isinstance(field.dataType, NumericType) else (value, null)
    )
    return struct(
        lit(field.name).alias("column_name"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )


def registry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 23 raw sheet columns. NaN counts as null; empty strings do not."""
    raw_df = repartition_if_small(read_registry(spark, data_dir), ROW_ID)
    return profile_columns(raw_df.select(*SHEET_COLUMNS))


def audit_dates(raw_df: DataFrame) -> DataFrame:
    """Count null, open-ended, valid and invalid dates per source file and column."""
    text, parsed_date = col("text"), col("day")
    is_open_ended = (col("column_name") == "vigencia_hasta") & parsed_date.eqNullSafe(
        lit(OPEN_END)
    )
    valid_date = when(~is_open_ended, parsed_date)
    is_invalid = text.isNotNull() & parsed_date.isNull()

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return (
        raw_df.unpivot(
            [ROW_ID, "src_file"], list(RAW_DATE_COLUMNS), "column_name", "text"
        )
        .groupBy("src_file", "column_name", "text")
        .agg(count("*").alias("n"), F.min(ROW_ID).alias(ROW_ID))
        .withColumn("day", parse_date(text))
        .groupBy("src_file", "column_name")
        .agg(
            count_where(text.isNull()).alias("n_null"),
            count_where(is_open_ended).alias("n_open_end"),
            count_where(valid_date.isNotNull()).alias("n_valid"),
            count_where(is_invalid).alias("n_invalid"),
            F.min(valid_date).alias("min_date"),
            F.max(valid_date).alias("max_date"),
            min_by(text, when(is_invalid, col(ROW_ID))).alias("first_invalid"),
        )
    )


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many dates in each source file become null during cleaning, and why."""
    return audit_dates(read_registry(spark, data_dir))


def find_duplicates(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Return one row per group of duplicates, comparing the `subset` columns.

    Most rows are unique, so prefilter on repeated hashes and compare only those candidates.
    """
    hashed_df = df.withColumn("_hash", key_hash(subset))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().where(col("count") > 1).drop("count")
    )
    return (
        semi_join(hashed_df, duplicate_hashes, ["_hash"])
        .groupBy(*subset)
        .agg(
            F.min(ROW_ID).alias("first_row_id"),
            F.max(ROW_ID).alias("last_row_id"),
            count("*").alias("n_rows"),
            count_distinct(*DELIVERY).alias("n_deliveries"),
        )
        .where(col("n_rows") > 1)
        .drop(*subset)
    )


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that are duplicates after cleaning and would inflate fact table counts."""
    return find_duplicates(read_clean(spark, data_dir), CLEAN_COLUMNS)


def check_dependencies(
    df: DataFrame, pairs: Sequence[tuple[str, str]], order_col: str
) -> DataFrame:
    """Count functional dependency violations for each (key, attribute) pair.

    Counts keys with multiple values, and rows whose value differs from their key's first value.
    Rows with a null key are excluded; a null attribute counts as a distinct value.
    """
    df = nan_to_null(df)
    stats_df = (
        union_all(
            _count_pair_values(df, group, order_col)
            for group in _group_pairs_by_key(pairs)
        )
        .dropna(subset="key")
        .groupBy("pair_no", "key", "value")
        .agg(F.sum("n").alias("n"), F.min(order_col).alias(order_col))
        .groupBy("pair_no", "key")
        .agg(
            count("*").alias("n_values"),
            (F.sum("n") - min_by("n", order_col)).alias("n_lost"),
        )
        .groupBy("pair_no")
        .agg(
            count("*").alias("n_keys"),
            count_if(col("n_values") > 1).alias("n_conflicting_keys"),
            F.max("n_values").alias("max_values"),
            F.sum("n_lost").alias("n_rows_lost"),
        )
    )
    with temporary_defaults(df.sparkSession, COUNTING_DEFAULTS):
        stats_df = materialize(stats_df)
    pairs_df = create_small_df(
        df.sparkSession,
        [(pair_no, *pair) for pair_no, pair in enumerate(pairs)],
        "pair_no int, key_column string, attribute string",
    )
    return pairs_df.join(stats_df, "pair_no", "left").drop("pair_no").fillna(0)


def _group_pairs_by_key(
    pairs: Sequence[tuple[str, str]],
) -> list[dict[int, tuple[str, str]]]:
    """Index and group the pairs so that each group needs only one key and its attributes."""
    columns_by_key = defaultdict(set)
    groups = defaultdict(dict)
    for key, attribute in pairs:
        columns_by_key[key] |= {key, attribute}
    for pair_no, pair in enumerate(pairs):
        covering_key = next(
            key for key, names in columns_by_key.items() if names.issuperset(pair)
        )
        groups[covering_key][pair_no] = pair
    return list(groups.values())


def _count_pair_values(
    df: DataFrame, pairs: Mapping[int, tuple[str, str]], order_col: str
) -> DataFrame:
    """Return partial counts `n` and the minimum `order_col` for each pair_no, key and value.

    Keys and values are cast to strings. Rows are aggregated before being exploded into pairs, so
    each scan task holds one entry per distinct row rather than one per row and pair.
    """
    double_cols = {name for name, dtype in df.dtypes if dtype == "double"}

    def cast_to_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0; otherwise they would cast to different strings.
        return (column(name) + 0.0 if name in double_cols else column(name)).cast(
            "string"
        )

    names = dict.fromkeys(name for pair in pairs.values() for name in pair)
    aliases = {name: f"_text{index}" for index, name in enumerate(names)}
    pair_structs = [
        struct(
            lit(pair_no),
            col(aliases[key]).alias("key"),
            col(aliases[attr]).alias("value"),
        )
        for pair_no, (key, attr) in pairs.items()
    ]
    return (
        df.groupBy(
            *[cast_to_string(name).alias(alias) for name, alias in aliases.items()]
        )
        .agg(count("*").alias("n"), F.min(order_col).alias(order_col))
        .select(
            "n",
            order_col,
            inline(array(*pair_structs)).alias("pair_no", "key", "value"),
        )
    )


def key_dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the expected functional dependencies on plate, tax ID, name and chassis number."""
    raw_df = repartition_if_small(read_registry(spark, data_dir), ROW_ID)
    return check_dependencies(raw_df, EXPECTED_DEPENDENCIES, ROW_ID)
