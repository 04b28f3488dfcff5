"""Check jobs against their reference SQL and verify that every job handles empty input."""

from pathlib import Path

import pytest

import starloom
from starloom.cli import find_jobs
from starloom.sql_checks import load_expected_sql
from tests.support import assert_matches_sql

JOBS = find_jobs()
JOBS_WITH_EXPECTED_SQL = sorted(
    {path.stem for path in Path(starloom.__file__).parent.rglob("*.sql")} & set(JOBS)
)

# These reports emit one row per table, column or check even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_dimension_sizes": 5,
    "key_dependency_check": 10,
    "load_restart": 6,
    "registry_profile": 23,
    "suggest_star_layout": 23,
    "table_row_counts": 7,
    "warehouse_append_report": 6,
    "warehouse_dimension_audit": 5,
}


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), load_expected_sql(name), small_dir)


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql_on_edge_cases_with_large_input_plan(
    spark, odd_dir, as_if_large, name
):
    assert_matches_sql(JOBS[name](spark, odd_dir), load_expected_sql(name), odd_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_handles_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
