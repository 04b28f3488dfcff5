"""Infer a star schema for a flat table from its approximate functional dependencies."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    isnotnull,
    log2,
    posexplode,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from starloom.functions.dates import parse_date
from starloom.operators.columns import column, nan_to_null, rename_columns
from starloom.plans.layout import Dimension, Star
from starloom.registry.cleaning import read_registry
from starloom.registry.layout import (
    CLEAN_COLUMNS,
    DATE_COLUMNS,
    ROW_ID,
    WAREHOUSE_NAMES,
)
from starloom.runtime.sizing import repartition_if_small
from starloom.sources.tables import create_small_df

MIN_STRENGTH = 0.85
# Minimum average number of rows per distinct value for a column to qualify as a dimension key.
MIN_ROWS_PER_VALUE = 2


class ColumnStats(NamedTuple):
    """Column profile. `strength` scores how well this column determines each other one (0 to 1)."""

    n_filled: int
    n_distinct: int
    is_numeric: bool
    strength: Mapping[str, float]


def measure_dependencies(df: DataFrame) -> dict[str, ColumnStats]:
    """Measure dependencies for all ordered column pairs in one scan, collecting one row per column.

    The strength of A -> B is the fraction of A's repeated values that map to a single value of B,
    ignoring nulls. Values are weighted by the log of their row count, so that neither one frequent
    value nor many misspellings dominate the score. B is single-valued if its min and max hashes
    are equal, a check that allows partial aggregation before the shuffle.
    """
    names = df.columns
    hash_cols = [f"hash_{index}" for index in range(len(names))]
    hash_exprs = [
        when(column(name).isNotNull(), xxhash64(column(name))) for name in names
    ]
    hashed_df = nan_to_null(df).select(*hash_exprs).toDF(*hash_cols)
    per_value = (
        hashed_df.select(
            posexplode(array(*hash_cols)).alias("column_no", "value"), *hash_cols
        )
        .dropna(subset="value")
        .groupBy("column_no", "value")
        .agg(
            count("*").alias("n"),
            *[(F.min(c) == F.max(c)).cast("int").alias(c) for c in hash_cols],
        )
    )
    weight = floor(log2("n"))
    strengths = [
        try_divide(
            F.sum(weight * col(hash_col)), F.sum(when(isnotnull(hash_col), weight))
        )
        for hash_col in hash_cols
    ]
    per_column = per_value.groupBy("column_no").agg(
        F.sum("n"), count("*"), array(*strengths)
    )
    metrics = {names[column_no]: values for column_no, *values in per_column.collect()}
    stats = {}
    for field in df.schema:
        n_filled, n_distinct, scores = metrics.get(field.name, (0, 0, []))
        strength = {
            name: s for name, s in zip(names, scores) if s and name != field.name
        }
        is_numeric = isinstance(field.dataType, NumericType)
        stats[field.name] = ColumnStats(n_filled, n_distinct, is_numeric, strength)
    return stats


def propose_star(
    stats: Mapping[str, ColumnStats], min_strength: float = MIN_STRENGTH
) -> Star:
    """Propose a star schema that can be passed directly to `build_star`.

    Keys are tried in order of increasing cardinality, so a company name is assigned to the company
    rather than to a plate number. Among mutually dependent columns, the one with the highest
    dependency score becomes the key. Other columns with repeated values each get their own
    dimension, except numeric ones, which stay in the fact table as measures.
    """
    unassigned = dict(stats)

    def get_dependents(name: str) -> list[str]:
        return [
            other
            for other in unassigned
            if stats[name].strength.get(other, 0) >= min_strength
        ]

    def score_key(name: str) -> float:
        return stats[name].n_filled * sum(
            stats[name].strength[n] for n in get_dependents(name)
        )

    eligible = [
        n
        for n, s in stats.items()
        if s.n_filled >= MIN_ROWS_PER_VALUE * s.n_distinct > 0
    ]
    dimensions = []
    for name in sorted(eligible, key=lambda name: stats[name].n_distinct):
        if name in unassigned and get_dependents(name):
            equivalents = [
                other for other in get_dependents(name) if name in get_dependents(other)
            ]
            key = max([name, *equivalents], key=score_key)
            dimensions.append(
                Dimension(f"dim_{key}", f"id_{key}", (key,), tuple(get_dependents(key)))
            )
            for assigned_col in dimensions[-1].value_columns:
                del unassigned[assigned_col]
    standalone = [
        name for name in eligible if name in unassigned and not stats[name].is_numeric
    ]
    dimensions += [
        Dimension(f"dim_{name}", f"id_{name}", (name,)) for name in standalone
    ]
    fact_cols = [name for name in unassigned if name not in standalone]
    return Star(
        tuple(dimensions), "fact", (*[d.id_column for d in dimensions], *fact_cols)
    )


def describe_proposal(df: DataFrame, min_strength: float = MIN_STRENGTH) -> DataFrame:
    """Return one row per column with its proposed table, role and supporting statistics."""
    stats = measure_dependencies(df)
    star = propose_star(stats, min_strength)
    assignments = {
        name: (
            star.fact_name,
            "measure" if col_stats.is_numeric else "detail",
            None,
            None,
        )
        for name, col_stats in stats.items()
    }
    for dimension in star.dimensions:
        (key,) = dimension.keys
        assignments[key] = (dimension.name, "key", None, None)
        for name in dimension.attributes:
            assignments[name] = (
                dimension.name,
                "attribute",
                key,
                stats[key].strength[name],
            )
    return create_small_df(
        df.sparkSession,
        [
            (name, *assignment, stats[name].n_distinct)
            for name, assignment in assignments.items()
        ],
        "column_name string, table_name string, role string,"
        " determined_by string, strength double, n_distinct bigint",
    )


def suggest_star_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the registry data and suggest dimensions, keys and attributes."""
    raw_df = repartition_if_small(read_registry(spark, data_dir), ROW_ID)
    df = rename_columns(raw_df, WAREHOUSE_NAMES).select(*CLEAN_COLUMNS)
    return describe_proposal(
        df.withColumns({n: parse_date(col(n)) for n in DATE_COLUMNS})
    )
