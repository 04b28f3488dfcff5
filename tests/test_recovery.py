"""Tests that jobs that number, salt or merge rows give the same result after shuffle file loss."""

import pytest

from starloom.registry import permit_fact
from starloom.sql_checks import load_expected_sql
from starloom.warehouse import incremental_star_load, warehouse_append_report
from tests.losses import losing_shuffle_files
from tests.support import assert_matches_sql, assert_rows, rows_of


@pytest.mark.parametrize("job", [permit_fact, incremental_star_load])
def test_job_matches_expected_sql_after_shuffle_file_loss(
    spark, small_dir, as_if_large, job
):
    with losing_shuffle_files(spark):
        assert_matches_sql(
            job(spark, small_dir), load_expected_sql(job.__name__), small_dir
        )


def test_append_report_does_not_double_count_on_stage_retry(
    spark, small_dir, as_if_large
):
    expected = rows_of(warehouse_append_report(spark, small_dir))
    with losing_shuffle_files(spark):
        assert_rows(warehouse_append_report(spark, small_dir), expected)
