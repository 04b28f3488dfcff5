"""Tests for the quality and toxicity classifiers. The insults are made-up words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from starloom.llm.jobs import in_fold, quality_scores, toxicity_scores
from starloom.llm.positive_unlabelled import estimate_prior, minimise_non_negative_risk
from starloom.llm.quality import fit_quality_model
from starloom.llm.toxicity import fit_toxicity_model
from starloom.llm.toxicity_features import FEATURE_NAMES, Featuriser, normalise_word
from starloom.sources.tables import read_table, create_small_df, write_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_df,
    generate_words,
    prose,
)
from tests.support import assert_rows

INSULTS = ["grobnik", "grobnak", "grobnuk", "zwindle", "zwindler"]


def junk(rng: random.Random) -> str:
    words = generate_words(rng, rng.randrange(40, 120))
    variants = [
        "!! ".join(words).upper(),
        " $$$ ".join(words),
        " ".join(words[:2] * 40),
    ]
    return rng.choice(variants)


def insulting(rng: random.Random, n_words: int) -> str:
    words = generate_words(rng, n_words) + rng.choices(INSULTS, k=2 + n_words // 50)
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def quality(spark):
    rng = random.Random(0)
    clean_texts = [prose(rng, rng.randrange(40, 400)) for _ in range(700)]
    docs_df = documents(spark, [*clean_texts, *(junk(rng) for _ in range(300)), None])
    trusted_df = docs_df.where("doc_id < 250")
    return fit_quality_model(trusted_df.union(trusted_df), docs_df, sample_size=800)


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(0)
    texts = [
        (prose if n % 4 else insulting)(rng, rng.randrange(5, 200)) for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (300, 0),
    ]
    return fit_toxicity_model(
        documents(spark, [*texts, None]), make_labels_df(spark, labels), n_trees=5
    )


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_learns_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(0)

    def sample_features(is_positive: np.ndarray) -> np.ndarray:
        points = rng.normal(size=(len(is_positive), 3)) + 3 * is_positive[:, None]
        return np.column_stack([np.ones(len(points)), points])

    true_labels = rng.random(4000) < prior
    positives = sample_features(np.ones(2000, bool))
    unlabelled = sample_features(true_labels)
    estimated_prior = estimate_prior(positives, unlabelled, 1e-3)
    weights = minimise_non_negative_risk(positives, unlabelled, estimated_prior, 1e-4)
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    assert ((unlabelled @ weights > 0) == true_labels).mean() > 0.97


def test_quality_model_separates_junk_from_prose(spark, quality):
    rng = random.Random(1)
    docs_df = documents(
        spark, [*(prose(rng, 150) for _ in range(30)), *(junk(rng) for _ in range(30))]
    )
    predictions_df = docs_df.select("doc_id", quality.score(spark, "text") >= 0.5)
    assert_rows(predictions_df, [(doc_id, doc_id < 30) for doc_id in range(60)])
    assert quality.prior == pytest.approx(0.7, abs=0.07)


def test_quality_model_handles_edge_cases_long_texts_duplicates_and_empty_input(
    spark, quality
):
    rng = random.Random(2)
    text_with_spam_suffix = prose(rng, 2000) + " BUY!!" * 100_000
    docs_df = make_docs_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, text_with_spam_suffix), (3, "a")]
    )
    scored_rows = docs_df.select("doc_id", quality.score(spark, "text")).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) + 2 and len(
        set(scored_rows)
    ) == len(scores)
    assert all(0 <= score <= 1 for score in scores.values())
    assert [scores[doc_id] for doc_id in range(3)] == [0, 0, 0] and scores[None] < 0.5
    assert_rows(documents(spark, []).select(quality.score(spark, "text")), [])


def test_quality_score_is_neutral_without_trusted_documents(spark):
    docs_df = documents(spark, ["some words", None])
    model = fit_quality_model(documents(spark, []), docs_df)
    assert_rows(
        docs_df.select("doc_id", model.score(spark, "text")), [(0, 0.5), (1, 0.0)]
    )


def test_quality_model_retains_clean_corpus(spark):
    rng = random.Random(3)
    docs_df = documents(spark, [prose(rng, rng.randrange(5, 400)) for _ in range(400)])
    model = fit_quality_model(docs_df.where("doc_id % 3 = 0"), docs_df)
    assert docs_df.where(model.score(spark, "text") >= 0.5).count() >= 398


@pytest.mark.parametrize(
    "spelt", ["Grobnik,", "GR0BN1K!", "g.r.o.b.n.i.k", "groooobnik", "(grobnik)"]
)
def test_normalises_obfuscated_spellings(spelt):
    assert normalise_word(spelt) == "grobnik"


def test_toxicity_features_match_expected_values():
    texts = ["YOU gr0bnik! a b c d e zwindlers", "you", "grobnik", ""]
    rows = (
        Featuriser({"grobnik": 60, "zwind-": 13}).features(pa.array(texts)).to_pylist()
    )
    first, _, third, empty = (
        dict(zip(FEATURE_NAMES, row, strict=True)) for row in rows
    )
    expected = {
        "n_words": 8,
        "capital_rate": 3 / 25,
        "exclamation_rate": 1 / 25,
        "obfuscation_rate": 1 / 8,
        "second_person_rate": 1 / 8,
        "strongest_term": 60,
        "second_strongest_term": 13,
        "obfuscated_hits": 1,
        "hits_near_second_person": 1,
        "density_12": 2 / 8,
        "density_30": 1 / 8,
        "density_100": 0,
    }
    assert {name: first[name] for name in expected} == pytest.approx(expected)
    assert (third["hits_12"], third["hits_near_second_person"]) == (1, 0)
    assert set(empty.values()) == {0}


def test_detects_plain_inflected_obfuscated_and_trailing_insults(spark, toxicity):
    rng = random.Random(4)
    clean_texts = [prose(rng, 100), prose(rng, 50_000), *EDGE_CASE_TEXTS]
    toxic_texts = [
        insulting(rng, 100),
        prose(rng, 30) + " grobniks zwindling",
        prose(rng, 30) + " GR0BN1K zwiiiindle",
        prose(rng, 50_000) + " " + " ".join(INSULTS * 300),
    ]
    scored_df = toxicity.score(documents(spark, toxic_texts + clean_texts))
    assert scored_df.where("score between 0 and 1").count() == len(
        toxic_texts + clean_texts
    )
    assert_rows(
        scored_df.where("score >= 0.5").select("doc_id"),
        [(n,) for n in range(len(toxic_texts))],
    )


def test_toxicity_model_handles_null_ids_duplicates_and_empty_input(spark, toxicity):
    docs_df = make_docs_df(spark, [(None, "grobnik zwindle"), (1, "kalo"), (1, "kalo")])
    predictions_df = toxicity.score(docs_df).select("doc_id", col("score") >= 0.5)
    assert_rows(predictions_df, [(None, True), (1, False), (1, False)])
    assert_rows(toxicity.score(documents(spark, [])), [])


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(0, 0)], 0.0), ([(0, 1), (7, 0)], 1.0)]
)
def test_toxicity_model_falls_back_to_base_rate_when_class_is_missing(
    spark, labels, score
):
    docs_df = documents(spark, ["one", "two"])
    model = fit_toxicity_model(docs_df, make_labels_df(spark, labels))
    assert_rows(model.score(docs_df), [(0, score), (1, score)])


@pytest.mark.parametrize(
    "job, label, n_folds, fold",
    [(quality_scores, "quality", 3, 1), (toxicity_scores, "toxic", 5, 0)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, job, label, n_folds, fold
):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    # Flip every held-out label in the job's input, so label leakage can only hurt its predictions.
    flipped_label = when(in_fold(n_folds, fold), 1 - col(label)).otherwise(col(label))
    write_tables(
        spark,
        {"documents": docs_df, "labels": labels_df.withColumn(label, flipped_label)},
        str(tmp_path),
    )
    predictions_pdf = (
        job(spark, str(tmp_path)).join(labels_df, "doc_id", "left").toPandas()
    )
    assert len(predictions_pdf) == docs_df.count()
    assert predictions_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % n_folds == fold
        for doc_id in predictions_pdf.doc_id
    ]
    held_out_pdf = predictions_pdf[predictions_pdf.held_out].dropna()
    recalls = (
        (held_out_pdf.predicted == held_out_pdf[label])
        .groupby(held_out_pdf[label])
        .mean()
    )
    assert recalls.mean() >= 0.85
