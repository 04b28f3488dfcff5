"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import xxhash64

from starloom.catalog import catalog_inventory
from starloom.estimates import audit_sample
from starloom.history import permit_coverage_gaps, vehicle_history
from starloom.operators import joins
from starloom.plans import build
from starloom.registry import clean_registry, permit_fact
from starloom.registry.layout import COMPANY, FACT, SPECIFICATION, TIME
from starloom.runtime.session import temporary_defaults
from starloom.sql_checks import load_expected_sql
from starloom.warehouse import load_restart
from tests.support import assert_matches_sql, shuffled_on_the_way_to


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_is_single_codegen_stage_within_jit_limit(spark, small_dir, plan_of):
    with temporary_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = plan_of(clean_registry(spark, small_dir), "codegen")
    (method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", code)
    assert int(method_size) < 8000


def test_scan_prunes_unused_columns(spark, small_dir, plan_of):
    scans = re.findall(
        "ReadSchema: (.*)", plan_of(permit_coverage_gaps(spark, small_dir))
    )
    assert scans == [
        "struct<placa:string,fecha_resolucion:string,vigencia_hasta:string>"
    ]


def test_catalog_filters_are_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(catalog_inventory(spark, small_dir))
    assert (
        "EqualTo(table_schema,public)" in plan
        and "EqualTo(table_type,BASE TABLE)" in plan
    )


def test_vehicle_history_uses_two_shuffles(spark, small_dir, plan_of):
    assert plan_of(vehicle_history(spark, small_dir), "simple").count("Exchange") == 2


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(audit_sample(spark, small_dir), "simple")
    )


def test_small_dimensions_are_broadcast_without_shuffling_fact(
    spark, small_dir, plan_of
):
    plan = plan_of(permit_fact(spark, small_dir), "simple")
    assert plan.count("BroadcastHashJoin") == 5 and "hashpartitioning" not in plan


def test_large_dimension_joins_are_salted_using_precomputed_counts(
    spark, odd_dir, as_if_large, plan_of, monkeypatch
):
    monkeypatch.delattr(joins, "frequent_values")
    plan = plan_of(permit_fact(spark, odd_dir), "simple")
    assert "_salt" in plan and "Broadcast" not in plan


def test_restarted_load_does_not_shuffle_composite_keys(spark, odd_dir, as_if_large):
    with shuffled_on_the_way_to(FACT) as shuffled_columns:
        totals_df = load_restart(spark, odd_dir)
    assert "placa" in shuffled_columns
    assert shuffled_columns.isdisjoint([*COMPANY.keys, *SPECIFICATION.keys, *TIME.keys])
    assert_matches_sql(totals_df, load_expected_sql("load_restart"), odd_dir)


def test_dimension_joins_handle_hash_collisions(
    spark, odd_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(build, "key_hash", lambda keys: xxhash64(*keys) % 2)
    assert_matches_sql(
        permit_fact(spark, odd_dir), load_expected_sql("permit_fact"), odd_dir
    )
