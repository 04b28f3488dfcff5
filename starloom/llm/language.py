"""Language identification using unigram models marginalised over segmentations.

Each language has its own distribution over the pieces of one public byte-level vocabulary. The
likelihood of a word is the sum, over all segmentations, of the product of the piece probabilities,
computed with the forward algorithm. A text's likelihood is the product over its words. The
probabilities are learned by expectation maximisation (EM); the vocabulary itself is fixed.

A uniform background model represents all languages not seen in training. It is never predicted,
but it lowers the posterior of the known languages when it fits a text better than they do.
"""

import base64
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, lit, split

from starloom.llm.arrays import (
    batch_slices_by_size,
    flatten_bytes,
    to_numpy,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
)
from starloom.llm.execution import (
    Batches,
    make_arrow_udf,
    map_batches,
    sanitise_text,
    materialize_with_cleanup,
)
from starloom.llm.pieces import NO_PIECE, PieceIndex, iter_symbol_positions
from starloom.llm.rows import stratified_sample, join_sample_texts
from starloom.llm.words import WordCache, Words, arrow_to_matrix, matrix_to_arrow

UNDETERMINED = "und"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The model is broadcast, and takes 200 KB per language.
MAX_LANGUAGES = 1000
# Longer runs without whitespace are scored in chunks of this many bytes.
PART_BYTES = 256
LATTICE_CELLS = 2 << 20
# Smoothing weights: interpolate each language with the mean of all languages and with the uniform
# distribution, so that unseen pieces get a small non-zero probability.
POOLED_SHARE, UNIFORM_SHARE = 0.02, 0.001
WORD_START = -1


class Lattice:
    """Segmentation lattice for a batch of words, each lower-cased and prefixed with a space."""

    def __init__(self, index: PieceIndex, words: pa.Array):
        normalised = pc.binary_replace_slice(pc.utf8_lower(words), 0, 0, " ")
        content, offsets = flatten_bytes(normalised)
        n_parts = -(-np.diff(offsets) // PART_BYTES)
        part_starts = np.repeat(offsets[:-1], n_parts) + PART_BYTES * concat_ranges(
            0, n_parts
        )
        self._index = index
        self._first_parts = lengths_to_offsets(n_parts)
        self._offsets = np.append(part_starts, len(content))
        self._longest = index.longest_endings(content, self._offsets)

    def _arcs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (source, end, piece) arcs. Positions index the last byte of a prefix."""
        for prefix_length, ends in iter_symbol_positions(self._offsets):
            pieces = self._longest[ends]
            while len(ends):
                lengths = self._index.lengths[pieces]
                yield np.where(
                    lengths == prefix_length, WORD_START, ends - lengths
                ), ends, pieces
                pieces = self._index.shorter[pieces]
                ends = ends[pieces != NO_PIECE]
                pieces = pieces[pieces != NO_PIECE]

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        shape = (len(self._longest) + 1, *log_probabilities.shape[1:])
        log_alpha = np.full(shape, -np.inf, log_probabilities.dtype)
        log_alpha[WORD_START] = 0
        for sources, ends, pieces in self._arcs():
            arc_scores = log_alpha.take(sources, axis=0) + log_probabilities.take(
                pieces, axis=0
            )
            log_alpha[ends] = np.logaddexp(log_alpha.take(ends, axis=0), arc_scores)
        return log_alpha

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute word-by-language log-likelihoods from piece-by-language log-probabilities."""
        part_scores = self._forward(log_probabilities)[self._offsets[1:] - 1]
        return reduce_rows(np.add, part_scores, self._first_parts)

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one language's model, weighted by `word_counts`."""
        log_alpha = self._forward(log_probabilities)
        node_counts = np.zeros(len(log_alpha))
        piece_counts = np.zeros(len(log_probabilities))
        node_counts[self._offsets[1:] - 1] = np.repeat(
            word_counts, np.diff(self._first_parts)
        )
        for sources, ends, pieces in reversed(list(self._arcs())):
            arc_weights = np.exp(
                log_alpha[sources] + log_probabilities[pieces] - log_alpha[ends]
            )
            arc_counts = node_counts[ends] * arc_weights
            node_counts[sources] += arc_counts
            np.add.at(piece_counts, pieces, arc_counts)
        return piece_counts


class LanguageModel:
    """Fitted classifier with a prior and a column of piece probabilities for each language."""

    def __init__(
        self,
        index: PieceIndex,
        languages: Sequence[str],
        log_priors: np.ndarray,
        log_probabilities: np.ndarray,
    ):
        self.languages = list(languages)
        # The last column is the background model, with a prior equivalent to one document.
        self._index = index
        self._log_priors = np.append(log_priors, 0)
        uniform = np.full(len(log_probabilities), -np.log(len(log_probabilities)))
        self._log_probabilities = np.column_stack([log_probabilities, uniform]).astype(
            np.float32
        )
        self._cache = WordCache(self._score_words)

    def identify(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of the whole text's most likely `language` and its posterior, `score`.

        The result is `und` with score 0 if the text is null or has no letters, or if the model has
        no languages. Text in an unknown language is assigned a known one with a score near 0.
        Ties go to the language that sorts first.
        """
        result_type = "struct<language: string, score: double>"
        return make_arrow_udf(spark, self.identify_batch, result_type)(
            sanitise_text(text)
        )

    def identify_batch(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = to_numpy(pc.match_substring_regex(texts, r"\p{L}"))
        if self.languages:
            words = Words.of(texts.filter(has_letter))
            word_scores = arrow_to_matrix(self._cache.values_of(words.distinct))
            text_scores = [
                words.totals(column.astype(np.float64)) for column in word_scores.T
            ]
            log_joint = np.column_stack(text_scores) + self._log_priors
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            predictions[has_letter] = log_joint[:, :-1].argmax(axis=1)
            scores[has_letter] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["language", "score"]
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        scores = np.empty((len(words), len(self._log_priors)), np.float32)
        cells_per_word = (to_numpy(pc.binary_length(words)).astype(np.int64) + 1) * len(
            self._log_priors
        )
        for batch_slice in batch_slices_by_size(cells_per_word, LATTICE_CELLS):
            lattice = Lattice(self._index, words[batch_slice])
            scores[batch_slice] = lattice.log_likelihoods(self._log_probabilities)
        return matrix_to_arrow(scores)


def read_vocabulary(path: str) -> list[bytes]:
    """Read a file with one base64 piece per line, adding any missing single-byte pieces."""
    lines = Path(path).read_bytes().splitlines()
    pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    return list(
        dict.fromkeys([*filter(None, pieces), *(bytes([byte]) for byte in range(256))])
    )


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary_path: str,
    docs_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on doc_id, text and lang, sampling at most `docs_per_language` rows per language.

    Priors are computed from all labelled rows, deduplicated by id and language. Rows with a null
    id or language are ignored. Word counting and every E-step run on the cluster.
    """
    spark = labelled_docs.sparkSession
    index = PieceIndex(read_vocabulary(vocabulary_path))
    labels = materialize_with_cleanup(
        labelled_docs.select("doc_id", col("lang").cast("string")).dropna().distinct()
    )
    doc_counts = dict(sorted(labels.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    languages = list(doc_counts)
    n_pieces = len(index.lengths)
    log_probabilities = np.full((n_pieces, len(languages)), -np.log(n_pieces))
    if languages:
        sample = stratified_sample(
            labels, "doc_id", docs_per_language, "lang", doc_counts
        )
        word_counts = materialize_with_cleanup(
            _count_words(join_sample_texts(labelled_docs, sample), languages)
        )
        broadcast_index = spark.sparkContext.broadcast(index)
        for _ in range(iterations):
            log_probabilities = _smoothed_log_probabilities(
                _expected_piece_counts(word_counts, broadcast_index, log_probabilities)
            )
    log_priors = np.log(np.array(list(doc_counts.values()), np.float64))
    return LanguageModel(index, languages, log_priors, log_probabilities)


def _count_words(sample: DataFrame, languages: list[str]) -> DataFrame:
    language_id = array_position(lit(languages), col("lang")) - 1
    word = explode(split(sanitise_text("text"), r"\s+"))
    return (
        sample.withColumn("language", language_id)
        .select("language", word.alias("word"))
        .where(col("word") != "")
        .groupBy("language", "word")
        .count()
    )


def _expected_piece_counts(
    word_counts: DataFrame, index: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one E-step, collecting at most one count per piece and language to the driver."""
    broadcast_log_probabilities = word_counts.sparkSession.sparkContext.broadcast(
        log_probabilities
    )
    e_step = partial(_piece_counts_in_batches, index, broadcast_log_probabilities)
    totals = (
        map_batches(word_counts, e_step, "piece long, language long, uses double")
        .groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    piece_counts = np.zeros_like(log_probabilities)
    piece_counts[to_numpy(totals["piece"]), to_numpy(totals["language"])] = to_numpy(
        totals["uses"]
    )
    return piece_counts


def _piece_counts_in_batches(
    index: Broadcast, log_probabilities: Broadcast, batches: Batches
) -> Batches:
    for batch in batches:
        language_ids = to_numpy(batch["language"])
        for language_id in np.unique(language_ids):
            language_batch = batch.filter(language_ids == language_id)
            lattice = Lattice(index.value, language_batch["word"])
            word_counts = to_numpy(language_batch["count"])
            piece_counts = lattice.expected_uses(
                log_probabilities.value[:, language_id].copy(), word_counts
            )
            piece_ids = np.flatnonzero(piece_counts)
            yield pa.record_batch(
                {
                    "piece": piece_ids,
                    "language": np.full(len(piece_ids), language_id),
                    "uses": piece_counts[piece_ids],
                }
            )


def _smoothed_log_probabilities(piece_counts: np.ndarray) -> np.ndarray:
    unsmoothed = piece_counts / np.maximum(piece_counts.sum(axis=0), 1)
    smoothing = POOLED_SHARE * unsmoothed.mean(
        axis=1, keepdims=True
    ) + UNIFORM_SHARE / len(piece_counts)
    return np.log((1 - POOLED_SHARE - UNIFORM_SHARE) * unsmoothed + smoothing)
