"""Check that jobs return the same results when lost shuffle files force recomputation."""

import pytest

from starloom.llm import jobs
from starloom.sql_checks import load_expected_sql
from tests.losses import losing_shuffle_files
from tests.support import assert_matches_sql, assert_rows, rows_of


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_passages,
        jobs.near_duplicate_documents,
        jobs.near_duplicate_embeddings,
    ],
)
def test_job_matches_reference_sql_after_shuffle_file_loss(
    spark, small_dir, as_if_large, job
):
    with losing_shuffle_files(spark):
        assert_matches_sql(
            job(spark, small_dir), load_expected_sql(job.__name__), small_dir
        )


@pytest.mark.parametrize(
    "job", [jobs.stored_token_ids, jobs.packed_pieces, jobs.embedding_neighbours]
)
def test_job_matches_baseline_after_shuffle_file_loss(
    spark, small_dir, as_if_large, job
):
    baseline_rows = rows_of(job(spark, small_dir))
    with losing_shuffle_files(spark):
        assert_rows(job(spark, small_dir), baseline_rows)
