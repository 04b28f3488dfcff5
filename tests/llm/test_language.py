import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from starloom.llm.jobs import document_languages
from starloom.llm.language import (
    MULTILINGUAL_VOCABULARY,
    LanguageModel,
    Lattice,
    fit_language_model,
)
from starloom.llm.pieces import PieceIndex
from starloom.llm.tokens import resolve_tokenizer_path
from starloom.sources.tables import read_table, create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_docs_df, prose
from tests.support import assert_rows

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b"bb"]
# Three synthetic languages.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch ung ei ter ö", "cc": "да ни ко ру"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefix_matches
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def fit(spark, rows, **options):
    vocabulary_path = resolve_tokenizer_path(MULTILINGUAL_VOCABULARY)
    return fit_language_model(
        create_small_df(spark, rows, LABELLED_SCHEMA), vocabulary_path, **options
    )


def identify(model, docs_df):
    return docs_df.select(
        "doc_id", model.identify(docs_df.sparkSession, "text").alias("found")
    ).select("doc_id", "found.*")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labelled_texts = [
        (prose(rng, 40, syllables=syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    ]
    rows = [(doc_id, *example) for doc_id, example in enumerate(labelled_texts)]
    return fit(
        spark,
        [*rows, rows[0], (100, None, "aa"), (101, "x", None), (None, "y", "zz")],
        docs_per_language=10,
    )


def test_forward_algorithm_sums_all_segmentations():
    words = ["a", "ABab", "babbaba"]
    counts = np.array([1, 2, 5])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(b" " + word.lower().encode())
        weights = [math.prod(probabilities[path]) for path in paths]
        likelihoods.append(sum(weights))
        for path, weight in zip(paths, weights):
            np.add.at(expected_counts, path, count * weight / sum(weights))

    lattice = Lattice(PieceIndex(PIECES), pa.array(words))
    log_probs = np.log(probabilities)
    assert np.exp(lattice.log_likelihoods(log_probs[:, None])[:, 0]) == pytest.approx(
        likelihoods
    )
    assert lattice.expected_uses(log_probs, counts) == pytest.approx(expected_counts)


def test_identifies_short_and_long_texts_without_truncation(spark, model):
    rng = random.Random(1)
    short_texts = [
        prose(rng, 3, syllables=syllables).upper() for syllables in SYLLABLES.values()
    ]
    mixed_language_text = (
        prose(rng, 10_000) + " " + prose(rng, 60_000, syllables=SYLLABLES["bb"])
    )
    unspaced_text = prose(rng, 30_000, syllables=SYLLABLES["cc"]).replace(" ", "")
    predictions_df = identify(
        model, documents(spark, [*short_texts, mixed_language_text, unspaced_text])
    )
    assert_rows(
        predictions_df.where("score > 0.99").drop("score"),
        enumerate(["aa", "bb", "cc", "bb", "cc"]),
    )


def test_unseen_language_scores_near_zero(spark, model):
    rng = random.Random(2)
    # One text in a fourth synthetic language, and one in "aa" that contains a single word of it.
    unseen_text = prose(rng, 30, syllables="θα πο λυ ξε")
    predictions_df = identify(
        model, documents(spark, [unseen_text, prose(rng, 30) + " θαπο"])
    )
    unseen_row, mixed_row = predictions_df.orderBy("doc_id").collect()
    assert unseen_row.language in SYLLABLES and unseen_row.score < 0.001
    assert mixed_row.language == "aa" and mixed_row.score > 0.999


def test_score_is_posterior_over_known_and_unknown_languages():
    learned_probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2)
    priors = [3, 5]
    model = LanguageModel(
        PieceIndex(PIECES), ["x", "y"], np.log(priors), np.log(learned_probs.T)
    )
    texts = ["a", "abab bb", "babbaba ab a"]
    for text, prediction in zip(
        texts, model.identify_batch(pa.array(texts)).to_pylist()
    ):
        joint = np.array([*priors, 1.0])
        for lang_index, piece_probs in enumerate(
            [*learned_probs, np.full(len(PIECES), 1 / len(PIECES))]
        ):
            for word in text.encode().split():
                joint[lang_index] *= sum(
                    math.prod(piece_probs[path])
                    for path in enumerate_segmentations(b" " + word)
                )
        assert prediction["language"] == "xy"[joint[:2].argmax()]
        assert prediction["score"] == pytest.approx(
            joint[:2].max() / joint.sum(), rel=1e-4
        )


def test_texts_without_letters_are_undetermined(spark, model):
    for doc_id, language, score in identify(
        model, documents(spark, EDGE_CASE_TEXTS)
    ).collect():
        if any(map(str.isalpha, EDGE_CASE_TEXTS[doc_id] or "")):
            assert language in SYLLABLES and 0 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_handles_null_ids_duplicates_and_empty_input(spark, model):
    docs_df = make_docs_df(spark, [(None, "kalomi"), (1, "дани"), (1, "дани")])
    assert_rows(
        identify(model, docs_df).drop("score"), [(None, "aa"), (1, "cc"), (1, "cc")]
    )
    assert_rows(identify(model, documents(spark, [])), [])


def test_breaks_ties_alphabetically_and_returns_undetermined_without_labels(spark):
    docs_df = documents(spark, ["same words"])
    tied_model = fit(spark, [(1, "same words", "y"), (2, "same words", "x")])
    assert tuple(identify(tied_model, docs_df).first()) == (0, "x", pytest.approx(0.5))
    assert_rows(identify(fit(spark, []), docs_df), [(0, "und", 0.0)])


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    predictions_df = document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    n_held_out, accuracy = (
        predictions_df.where("held_out").agg(F.count("*"), avg(is_correct)).first()
    )
    assert n_held_out > 150 and accuracy >= 0.98
