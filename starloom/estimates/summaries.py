"""Approximate registry statistics that need a single scan and shuffle only small sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    when,
    xxhash64,
)

from starloom.functions.dates import year_of
from starloom.functions.numbers import finite_or_null
from starloom.functions.values import key_hash, rollup_depth
from starloom.operators.sketches import (
    distinct_sketch,
    frequent_values,
    merge_group_key,
    quantile_sketch,
)
from starloom.plans.build import has_valid_key
from starloom.plans.layout import Dimension
from starloom.registry.cleaning import read_clean, read_registry
from starloom.registry.layout import MEASURES, STAR
from starloom.runtime.scratch import output_folder
from starloom.sources.tables import write_table

IDENTIFIER_COLUMNS = ("ruc", "razon_social", "placa", "n_chasis", "n_motor")
PERCENTILES = (5, 25, 50, 75, 95, 99)


def _estimate_distinct_count(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def estimate_members(df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Estimate the distinct natural keys per dimension, as table_name and est_members."""
    names = [dimension.name for dimension in dimensions]
    hashes = [
        when(has_valid_key(d), key_hash(d.keys)).alias(d.name) for d in dimensions
    ]
    return (
        df.select(merge_group_key().alias("_group"), *hashes)
        .groupBy("_group")
        .agg(*[distinct_sketch(col(name)).alias(name) for name in names])
        .agg(*[_estimate_distinct_count(name).alias(name) for name in names])
        .unpivot([], names, "table_name", "est_members")
    )


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's cardinality to within a few percent, without building it."""
    return estimate_members(read_clean(spark, data_dir), STAR.dimensions)


def summarise_fleet(df: DataFrame) -> DataFrame:
    """Compute row counts and HLL sketches of plates and tax ids per cut-off date and service."""

    def build_sketch(name: str) -> Column:
        return distinct_sketch(when(isnotnull(name), xxhash64(name)))

    return (
        df.dropna(subset="fecha_corte")
        .withColumn("_group", merge_group_key())
        .groupBy("fecha_corte", "servicio", "_group")
        .agg(
            count("*").alias("n_rows"),
            build_sketch("placa").alias("vehicles"),
            build_sketch("ruc").alias("companies"),
        )
        .groupBy("fecha_corte", "servicio")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_union_agg("vehicles").alias("vehicles"),
            hll_union_agg("companies").alias("companies"),
        )
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate distinct plates and tax ids by service, year and cut-off date.

    Uses only the output of `summarise_fleet`.
    """
    levels = ["servicio", "anio", "fecha_corte"]
    return (
        summaries.withColumn("anio", year_of("fecha_corte"))
        .rollup(*levels)
        .agg(
            rollup_depth(levels).alias("depth"),
            F.sum("n_rows").alias("n_rows"),
            _estimate_distinct_count("vehicles").alias("est_vehicles"),
            _estimate_distinct_count("companies").alias("est_companies"),
        )
        .select("depth", *levels, "n_rows", "est_vehicles", "est_companies")
    )


def approx_fleet_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pre-aggregated sketches per cut-off date and service, and return their rollup."""
    df = read_clean(spark, data_dir, "fecha_corte", "servicio", "placa", "ruc")
    output_dir = output_folder(spark, output_dir, "summaries")
    return roll_up_summaries(
        write_table(summarise_fleet(df), output_dir, "fleet_summaries")
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, measures: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles over finite values.

    Returns one row per group, measure and percentile, with the exact count of finite values.
    """
    partial_aggs, merge_aggs = [], []
    for name in measures:
        value = finite_or_null(col(name))
        summary = col(name)
        partial_aggs.append(
            _summary_struct(count(value), quantile_sketch(value)).alias(name)
        )
        total = F.sum(summary["n_values"])
        sketch = kll_merge_agg_double(summary["sketch"])
        merge_aggs.append(_summary_struct(total, sketch).alias(name))
    ranks = lit([percent / 100 for percent in percentiles])
    estimates = kll_sketch_get_quantile_double("summary.sketch", ranks)
    quantiles = inline(arrays_zip(lit(list(percentiles)), estimates)).alias(
        "pct", "estimate"
    )
    return (
        df.withColumn("_group", merge_group_key())
        .groupBy(group_col, "_group")
        .agg(*partial_aggs)
        .groupBy(group_col)
        .agg(*merge_aggs)
        .unpivot(group_col, list(measures), "measure", "summary")
        .where(col("summary.n_values") > 0)
        .select(group_col, "measure", "summary.n_values", quantiles)
        .select(group_col, "measure", "pct", "n_values", "estimate")
    )


def _summary_struct(n_values: Column, sketch: Column) -> Column:
    return struct(n_values.alias("n_values"), sketch.alias("sketch"))


def approx_weight_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate weight and size percentiles per vehicle class, without interpolation."""
    df = read_clean(spark, data_dir, "clase", *MEASURES)
    return estimate_quantiles(df, "clase", MEASURES, percentiles)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find skewed join keys: identifier values, including null, in at least `share` of the rows.

    The estimation error is below 0.25 * `share`, so a threshold of 0.75 * `share` reports every
    value with a frequency of at least `share` and none below 0.5 * `share`.
    """
    key_cols = {name: col(name) for name in IDENTIFIER_COLUMNS}
    heavy_hitters = frequent_values(
        read_registry(spark, data_dir), key_cols, 0.75 * share, int(16 / share)
    )
    return heavy_hitters.drop("share").toDF("column_name", "key_value", "est_rows")
