"""The dense features by which toxicity is judged, computed for a batch of texts inside a task."""

import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    to_list_array,
    to_numpy,
    reduce_rows,
    offsets_to_row_indices,
)
from starloom.llm.words import (
    CharacterClass,
    WordCache,
    Words,
    arrow_to_matrix,
    matrix_to_arrow,
    count_character_classes,
)

# Second-person pronouns of English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = frozenset(
    "you your yours yourself youre u ur "
    "tu toi te ton ta tes vous votre vos "
    "du dich dir dein deine euch euer "
    "tú ti tus usted ustedes vosotros".split()
)
# Digits and signs that stand in for letters.
LEETSPEAK_TRANSLATION = str.maketrans("013457@$", "oieastas")
NOT_A_LETTER = re.compile(r"[\W\d_]+")
STRETCHED = re.compile(r"(.)\1{2,}")
OBFUSCATED_WORD_PATTERN = r"\p{L}[0-9@$*#_.]+\p{L}"
# A word also counts as its beginnings of these lengths, which lets a stem match its inflections.
STEM_LENGTHS = (4, 5, 6, 7)
# Densities are measured for the terms with at least this much evidence, in nats.
EVIDENCE_TIERS = (12, 30, 100, 400)
# Insults come several to a text and chance words once, but no one text may make a term toxic.
MAX_MENTIONS = 3
PROXIMITY_WINDOW_WORDS = 4

FEATURE_NAMES = (
    "n_words",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "symbol_rate",
    "obfuscation_rate",
    "second_person_rate",
    "strongest_term",
    "second_strongest_term",
    "evidence_density",
    "obfuscated_hits",
    "hits_near_second_person",
    *(
        f"{measure}_{tier}"
        for tier in EVIDENCE_TIERS
        for measure in ("hits", "density")
    ),
)


def normalise_word(word: str) -> str:
    """A word without case, punctuation, lookalike signs or stretched letters."""
    word = word.lower().strip(".,")
    if not word.isalpha():
        word = NOT_A_LETTER.sub("", word.translate(LEETSPEAK_TRANSLATION))
    return STRETCHED.sub(r"\1", word) if STRETCHED.search(word) else word


def extract_terms(plain: str) -> list[str]:
    """What a lexicon may list for a plainly spelt word: itself, and its stems with a hyphen."""
    return [
        plain,
        *[plain[:length] + "-" for length in STEM_LENGTHS if length <= len(plain)],
    ]


def term_mentions(texts: pa.Array) -> pa.Array:
    """For each text, its distinct terms and how often it has each, up to `MAX_MENTIONS`."""
    words = Words.of(texts)
    by_word = [
        extract_terms(normalise_word(word)) for word in words.distinct.to_pylist()
    ]
    terms = Words.of_lists(pa.array(by_word, pa.list_(pa.string())))
    codes, offsets = words.joined(to_list_array(terms.codes, terms.offsets))
    pairs, counts = np.unique(
        offsets_to_row_indices(offsets) << 32 | codes, return_counts=True
    )
    fields = [
        terms.distinct.take(pairs.astype(np.int32)),
        np.minimum(counts, MAX_MENTIONS),
    ]
    first_pairs = np.searchsorted(pairs >> 32, np.arange(len(offsets)))
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["term", "mentions"]), first_pairs
    )


class Featuriser:
    """Computes `FEATURE_NAMES`, given a lexicon of terms and the evidence that each is toxic."""

    def __init__(self, lexicon: Mapping[str, float]):
        self._lexicon = dict(lexicon)
        self._beginnings = {term[: STEM_LENGTHS[0]] for term in lexicon}
        self._cache = WordCache(self._describe_words)

    def _evidence(self, plain: str) -> float:
        if plain[: STEM_LENGTHS[0]] not in self._beginnings:
            return 0
        return max(self._lexicon.get(term, 0) for term in extract_terms(plain))

    def _describe_words(self, words: pa.Array) -> pa.Array:
        spelt = words.to_pylist()
        plain = [normalise_word(word) for word in spelt]
        runs = map(STRETCHED.search, spelt)
        is_stretched = np.array(
            [run is not None and run[1].isalpha() for run in runs], bool
        )
        columns = [
            [self._evidence(word) for word in plain],
            is_stretched
            | to_numpy(pc.match_substring_regex(words, OBFUSCATED_WORD_PATTERN)),
            [word in SECOND_PERSON_PRONOUNS for word in plain],
        ]
        return matrix_to_arrow(np.column_stack(columns).astype(np.float32))

    def features(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        described = arrow_to_matrix(self._cache.values_of(words.distinct))
        evidence, is_obfuscated, is_second_person = described.T
        kinds = words.totals(count_character_classes(words.distinct))
        rates = kinds / np.maximum(1, kinds.sum(axis=1, keepdims=True))
        n_words = np.maximum(1, words.counts)

        hits = np.flatnonzero((evidence > 0).take(words.codes))
        hit_offsets = hits.searchsorted(words.offsets)
        strengths = evidence[words.codes[hits]].astype(np.float64)
        pronouns = np.flatnonzero((is_second_person > 0).take(words.codes))

        def per_text(by_hit: np.ndarray) -> np.ndarray:
            return reduce_rows(np.add, by_hit, hit_offsets)

        columns = [
            words.counts,
            *rates[
                :,
                [
                    CharacterClass.CAPITAL,
                    CharacterClass.EXCLAMATION,
                    CharacterClass.PUNCTUATION,
                    CharacterClass.SYMBOL,
                ],
            ].T,
            words.totals(is_obfuscated > 0) / n_words,
            np.diff(pronouns.searchsorted(words.offsets)) / n_words,
            *_top_two_per_row(strengths, hit_offsets),
            per_text(strengths) / n_words,
            per_text(is_obfuscated[words.codes[hits]]),
            per_text(
                _is_near(
                    hits, pronouns, words.offsets, offsets_to_row_indices(hit_offsets)
                )
            ),
        ]
        for tier in EVIDENCE_TIERS:
            n_hits = per_text(strengths >= tier)
            columns += [n_hits, n_hits / n_words]
        matrix = np.column_stack(columns).astype(np.float64)
        return to_list_array(
            matrix.ravel(), len(FEATURE_NAMES) * np.arange(len(texts) + 1)
        )


def _top_two_per_row(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each row's greatest and second greatest value, or zero."""
    ascending = np.append(
        values[np.lexsort((values, offsets_to_row_indices(offsets)))], 0
    )
    ends = offsets[1:]
    return [
        ascending[np.where(np.diff(offsets) >= rank, ends - rank, -1)]
        for rank in (1, 2)
    ]


def _is_near(
    positions: np.ndarray, others: np.ndarray, offsets: np.ndarray, text_no: np.ndarray
) -> np.ndarray:
    """Whether one of the sorted `others` is within a few words of each position, in its text."""
    first = np.maximum(positions - PROXIMITY_WINDOW_WORDS, offsets[text_no])
    end = np.minimum(positions + PROXIMITY_WINDOW_WORDS + 1, offsets[text_no + 1])
    return others.searchsorted(end) > others.searchsorted(first)
