"""Compare approximate results against exact computations."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from starloom import estimates
from starloom.estimates.sampling import stratified_sample
from starloom.estimates.summaries import IDENTIFIER_COLUMNS, PERCENTILES
from starloom.operators.sketches import frequent_values
from starloom.registry.cleaning import read_registry
from starloom.registry.layout import MEASURES, STAR
from starloom.sql_checks import load_expected_sql
from tests.support import assert_rows, rows_of, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(data_dir):
    return run_sql(load_expected_sql("cleaned_rows"), data_dir).to_pylist()


def approx_count(n: int):
    return pytest.approx(n, rel=0.05, abs=2)


def test_dimension_sizes(spark, data_dir, rows):
    keys_by_dim = {
        d.name: {tuple(row[key] for key in d.keys) for row in rows}
        for d in STAR.dimensions
    }
    keys_by_dim["dim_combustible"].discard((None,))
    actual = dict(estimates.approx_dimension_sizes(spark, data_dir).collect())
    assert actual == {
        name: approx_count(len(keys)) for name, keys in keys_by_dim.items()
    }


def test_fleet_rollup(spark, data_dir, rows):
    groups = defaultdict(list)
    for row in rows:
        if cutoff := row["fecha_corte"]:
            levels = [row["servicio"], cutoff.year, cutoff]
            for depth in range(4):
                groups[(depth, *levels[:depth], *[None] * (3 - depth))].append(row)
    expected = {
        group: (
            len(records),
            *[
                approx_count(len({row[c] for row in records} - {None}))
                for c in ("placa", "ruc")
            ],
        )
        for group, records in groups.items()
    }
    actual = rows_of(estimates.approx_fleet_rollup(spark, data_dir))
    assert {row[:4]: row[4:] for row in actual} == expected


def test_weight_quantiles(spark, data_dir, rows):
    groups = defaultdict(list)
    for row in rows:
        for measure in MEASURES:
            if row[measure] is not None and math.isfinite(row[measure]):
                groups[row["clase"], measure].append(row[measure])
    actual = rows_of(estimates.approx_weight_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in actual) == dict.fromkeys(groups, len(PERCENTILES))
    for clase, measure, percentile, n_values, estimate in actual:
        values = sorted(groups[clase, measure])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * n_values + 1
        assert n_values == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= percentile / 100 * n_values <= max_rank + tolerance
        )


def test_heavy_keys(spark, data_dir, rows):
    exact = Counter((name, row[name]) for row in rows for name in IDENTIFIER_COLUMNS)
    actual = {
        row[:2]: row[2] for row in rows_of(estimates.approx_heavy_keys(spark, data_dir))
    }
    tolerance = 0.001 * len(rows)
    assert {key for key, n in exact.items() if n >= 2 * tolerance} <= set(actual)
    assert all(
        exact[key] >= tolerance and abs(n - exact[key]) <= tolerance
        for key, n in actual.items()
    )


def test_frequent_values_when_cardinality_far_exceeds_sketch_size(spark):
    id_col = col("id")
    value = when(id_col % 10 == 0, None).when(id_col % 50 == 1, -1).otherwise(id_col)
    result_df = frequent_values(
        spark.range(500_000), {"key": value}, min_share=0.015, tracked=1000
    )
    counts = {row.value: row.est_rows for row in result_df.collect()}
    assert counts == pytest.approx({None: 50_000, -1: 10_000}, abs=3.5 / 1000 * 500_000)


def test_audit_sample_has_expected_size_and_is_unbiased(spark, data_dir, rows):
    ids_by_file = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["row_id"]):
        ids_by_file[row["src_file"]].append(row["row_id"])
    sample = estimates.audit_sample(spark, data_dir).collect()
    sample_sizes = Counter(row.src_file for row in set(sample))
    assert sample_sizes == {
        name: min(20, len(row_ids)) for name, row_ids in ids_by_file.items()
    }
    assert all(
        row.weight == len(ids_by_file[row.src_file]) / sample_sizes[row.src_file]
        for row in sample
    )
    relative_ranks = [
        (ids_by_file[r.src_file].index(r.row_id) + 0.5) / len(ids_by_file[r.src_file])
        for r in sample
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_stratified_sample_is_independent_of_row_order(spark, odd_dir):
    raw_df = read_registry(spark, odd_dir).select("row_id", "src_file")
    expected_df = stratified_sample(raw_df, ["src_file"], "row_id", size=5, seed=1)
    result_df = stratified_sample(
        raw_df.repartition(7), ["src_file"], "row_id", size=5, seed=1
    )
    assert_rows(result_df, rows_of(expected_df))
