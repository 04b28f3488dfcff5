"""A text quality classifier trained only on trusted documents and unlabelled text.

Features are statistics that apply to any space-delimited language: character classes, word shapes,
and repetition of words, bigrams and lines. These are computed on the cluster. The model is fitted
on the statistics of a bounded sample (see `positive_unlabelled`) and then applied to every text in
one pass without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from starloom.llm.arrays import (
    flatten_lists,
    to_list_array,
    to_numpy,
    reduce_rows,
    sorted_distinct,
)
from starloom.llm.execution import make_arrow_udf, sanitise_text
from starloom.llm.positive_unlabelled import (
    estimate_prior,
    minimise_non_negative_risk,
    sigmoid,
)
from starloom.llm.rows import bounded_sample, select_texts_by_id, join_sample_texts
from starloom.llm.words import CharacterClass, Words, count_character_classes

SHORT_WORD, LONG_WORD = 3, 25
# Each standardised statistic is expanded into hinge features at plus and minus these z-scores.
HINGE_KNOTS = (1.0, 3.0)
MIN_DEVIATION, MAX_DEVIATIONS = 0.05, 8.0


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per text, each a ratio between 0 and 1."""
    words = Words.of(texts)
    class_counts = count_character_classes(words.distinct)
    lengths = class_counts.sum(axis=1)
    n_letters = (
        class_counts[:, CharacterClass.SMALL] + class_counts[:, CharacterClass.CAPITAL]
    )
    shape_flags = np.column_stack(
        [
            (n_letters > 0) & (n_letters <= SHORT_WORD),
            lengths >= LONG_WORD,
            n_letters == 0,
            class_counts[:, CharacterClass.CAPITAL] > 0,
        ]
    )
    char_counts = words.totals(class_counts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    word_feature_counts = np.column_stack(
        [words.totals(shape_flags.astype(np.float32)), *_count_word_repetitions(words)]
    )
    return np.column_stack(
        [
            char_counts / np.maximum(1, char_counts.sum(axis=1, keepdims=True)),
            word_feature_counts / np.maximum(1, words.counts)[:, None],
            _count_duplicates(lines.codes, lines.offsets) / np.maximum(1, lines.counts),
            lines.counts / np.maximum(1, np.maximum(lines.counts, words.counts)),
            1 / np.sqrt(1 + words.counts),
        ]
    )


def _count_duplicates(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(offsets) - np.diff(sorted_distinct(values, offsets)[1])


def _count_word_repetitions(words: Words) -> list[np.ndarray]:
    """Count duplicate words, consecutive duplicate words and duplicate bigrams in each text."""
    prev_codes = np.roll(words.codes, 1).astype(np.int64)
    prev_codes[words.offsets[:-1][words.counts > 0]] = -1
    return [
        _count_duplicates(words.codes, words.offsets),
        reduce_rows(np.add, words.codes == prev_codes, words.offsets),
        _count_duplicates(prev_codes << 32 | words.codes, words.offsets),
    ]


@dataclass(frozen=True)
class _Features:
    """Standardises statistics against the trusted texts and expands them into hinge features."""

    typical: np.ndarray
    deviation: np.ndarray

    @classmethod
    def around(cls, trusted_stats: np.ndarray) -> "_Features":
        low, median, high = np.quantile(trusted_stats, [0.16, 0.5, 0.84], axis=0)
        return cls(median, np.maximum(MIN_DEVIATION, (high - low) / 2))

    def of(self, stats: np.ndarray) -> np.ndarray:
        z_scores = (stats - self.typical) / self.deviation
        clipped = np.clip(z_scores, -MAX_DEVIATIONS, MAX_DEVIATIONS)
        hinge_features = [
            np.maximum(0, sign * clipped - knot)
            for knot in HINGE_KNOTS
            for sign in (1, -1)
        ]
        intercept = np.full((len(stats), 1), MAX_DEVIATIONS)
        return np.hstack([intercept, *hinge_features], dtype=np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. `prior` is the fraction of high-quality texts in the training corpus."""

    prior: float
    features: _Features | None = None
    weights: np.ndarray | None = None

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Score the whole text from 0 to 1, where 0.5 or more indicates high quality.

        A null or blank text scores 0. An untrained model scores every other text 0.5.
        """
        return make_arrow_udf(spark, self.score_batch, "double")(sanitise_text(text))

    def score_batch(self, texts: pa.Array) -> pa.Array:
        logits = np.zeros(len(texts))
        if self.features:
            logits += (
                self.features.of(compute_text_statistics(texts)) * self.weights
            ).sum(axis=1)
        return pa.array(
            sigmoid(logits) * to_numpy(pc.match_substring_regex(texts, r"[^\s\v]"))
        )


def fit_quality_model(
    trusted_df: DataFrame,
    unlabelled_df: DataFrame,
    sample_size: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model on at most `sample_size` documents from each input, without negative labels.

    `unlabelled_df` should be drawn from the corpus to be scored, and may include the trusted texts.
    `prior` is estimated unless provided. If either input is empty, an untrained model is returned.
    Rows with a null id are dropped, and rows are deduplicated by id, keeping the maximum text.
    """
    trusted_stats = _sample_statistics(trusted_df, sample_size, seed=1)
    unlabelled_stats = _sample_statistics(unlabelled_df, sample_size, seed=2)
    if not (trusted_stats.size and unlabelled_stats.size):
        return QualityModel(0.5 if prior is None else prior)
    return fit_from_statistics(trusted_stats, unlabelled_stats, prior)


def fit_from_statistics(
    trusted_stats: np.ndarray, unlabelled_stats: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Fit a model as in `fit_quality_model`, from samples of `compute_text_statistics` output."""
    features = _Features.around(trusted_stats)
    positives = features.of(trusted_stats)
    unlabelled = features.of(unlabelled_stats)
    l2_penalty = 0.001 + 2 / len(positives)
    if prior is None:
        prior = estimate_prior(positives, unlabelled, l2_penalty)
    weights = minimise_non_negative_risk(positives, unlabelled, prior, l2_penalty)
    return QualityModel(prior, features, weights)


def _statistics_lists(texts: pa.Array) -> pa.Array:
    stats = compute_text_statistics(texts)
    return to_list_array(stats.ravel(), stats.shape[1] * np.arange(len(texts) + 1))


def _sample_statistics(docs: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    texts = select_texts_by_id(docs)
    sample_df = bounded_sample(texts.select("doc_id"), "doc_id", sample_size, seed=seed)
    stats_udf = make_arrow_udf(docs.sparkSession, _statistics_lists, "array<double>")
    stats_df = join_sample_texts(texts, sample_df).select(
        "doc_id", stats_udf(sanitise_text("text")).alias("all")
    )
    values, offsets = flatten_lists(stats_df.toArrow().sort_by("doc_id")["all"])
    return values.reshape(-1, offsets[1]) if len(values) else values
