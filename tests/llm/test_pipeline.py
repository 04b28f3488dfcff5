import random

import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from starloom.llm.execution import materialize_with_cleanup
from starloom.sources.tables import read_table, create_small_df, write_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_docs_df, prose


def add_document_metadata(docs_df):
    return docs_df.withColumns(
        {"lang": lit("aa"), "n_chars": length("text").cast("long")}
    )


def write_labels(spark, data_dir, high_quality_ids) -> str:
    labels_df = create_small_df(
        spark, [(doc_id, 1) for doc_id in high_quality_ids], "doc_id long, quality int"
    )
    write_table(labels_df, str(data_dir), "labels")
    return str(data_dir)


def run_all_stages(spark, docs_df, data_dir: str) -> list[dict]:
    """Run the stages in order and return each stage's output rows, keyed by doc_id."""
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_with_cleanup(stage(spark, docs_df, data_dir))
        results.append({row.doc_id: row for row in docs_df.collect()})
    return results


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [prose(rng, rng.randrange(80, 300)) for _ in range(200)]
    unique_text = prose(rng, 100)
    dirty_texts = {
        200: None,
        201: "1234 5678 !!!",
        202: clean_texts[0],
        203: clean_texts[1] + " kalo",
        204: f"{unique_text}.{clean_texts[2][:400]}",
        **{210 + i: prose(rng, 90).upper().replace(" ", "!! ") for i in range(30)},
    }
    docs_df = add_document_metadata(
        make_docs_df(spark, [*enumerate(clean_texts), *dirty_texts.items()])
    )
    data_dir = write_labels(spark, tmp_path, range(0, 200, 2))
    language_filtered, quality_filtered, deduplicated, passages_removed, packed = (
        run_all_stages(spark, docs_df, data_dir)
    )

    assert set(language_filtered) == {*range(200), *dirty_texts} - {200, 201}
    assert set(quality_filtered) == {*range(200), 202, 203, 204}
    assert (
        set(deduplicated) == set(passages_removed) == set(packed) == {*range(200), 204}
    )
    assert (passages_removed[204].text, passages_removed[204].n_chars) == (
        unique_text + ".",
        len(unique_text) + 1,
    )
    assert all(
        passages_removed[doc_id] == deduplicated[doc_id] for doc_id in range(200)
    )


def test_keeps_unlabelled_documents_only_in_known_languages(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        *(prose(rng, 60) for _ in range(21)),
        prose(rng, 60, syllables="θα πο λυ ξε"),
    ]
    docs_df = documents(spark, texts).withColumn("lang", when(col("doc_id") < 20, "aa"))
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path))
    assert {row.doc_id for row in filtered_df.collect()} == set(range(21))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, stage):
    long_text = prose(random.Random(1), 40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (50, long_text),
        (None, "no id"),
    ]
    docs_df = add_document_metadata(make_docs_df(spark, rows)).withColumn(
        "lang", lit(None).cast("string")
    )
    data_dir = write_labels(spark, tmp_path, [])
    retained_ids = {
        row.doc_id for row in stage(spark, docs_df, data_dir).select("doc_id").collect()
    }
    expected_dropped_ids = {
        "language_id": {0, 1, 2, 4},
        "quality_classifier": {0, 1, 2},
    }.get(name, {None})
    assert retained_ids == set(dict(rows)) - expected_dropped_ids
    assert (
        stage(spark, add_document_metadata(documents(spark, [])), data_dir).collect()
        == []
    )


def test_retains_high_quality_documents_from_stored_corpus(spark, small_dir):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, small_dir).collect()}
    labels = read_table(spark, small_dir, "labels").collect()
    positives_retained, negatives_retained = (
        [row.doc_id in packed_ids for row in labels if row.quality == q] for q in (1, 0)
    )
    assert sum(positives_retained) > 0.8 * len(positives_retained) and sum(
        negatives_retained
    ) < 0.2 * len(negatives_retained)
