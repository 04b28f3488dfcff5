"""Check jobs that can be expressed in SQL against their reference queries."""

import random

import pytest

from starloom.llm.jobs import (
    near_duplicate_documents,
    near_duplicate_embeddings,
    repeated_passages,
)
from starloom.sources.tables import write_table
from starloom.sql_checks import load_expected_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, embeddings, prose
from tests.support import assert_matches_sql

JOBS_WITH_EXPECTED_SQL = [
    repeated_passages,
    near_duplicate_documents,
    near_duplicate_embeddings,
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(0)
    text = prose(rng, 200, syllables="ça été où le")
    variants = [
        text,
        text.upper(),
        f"{text} fin",
        f"{text[:90]}|{text[300:400]}{text[600:700]}",
    ]
    write_table(
        documents(spark, [*EDGE_CASE_TEXTS, *variants, *EDGE_CASE_TEXTS]),
        data_dir,
        "documents",
    )
    invalid_vectors = [
        None,
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    vectors = [[1.0, 0.0], [1.0, 0.3], [1.0, 0.6], [-1.0, 0.0], *invalid_vectors]
    write_table(embeddings(spark, enumerate(2 * vectors)), data_dir, "embeddings")
    return data_dir


@pytest.mark.parametrize("job", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_reference_sql(spark, small_dir, job):
    assert_matches_sql(
        job(spark, small_dir), load_expected_sql(job.__name__), small_dir
    )


@pytest.mark.parametrize("job", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_reference_sql_on_edge_cases(spark, odd_corpus, job):
    assert_matches_sql(
        job(spark, odd_corpus), load_expected_sql(job.__name__), odd_corpus
    )
