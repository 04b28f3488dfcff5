"""Dictionary-encoded tokenisation, so word-level values are computed once per distinct word."""

import unicodedata
from collections.abc import Callable
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    to_numpy,
    lengths_to_offsets,
    reduce_rows,
)

CACHE_BYTES = 48 << 20
# Unicode punctuation characters that are rare in prose and are treated as symbols.
SYMBOLIC_MARKS = "#%&*@\\_/{}[]"


class Words(NamedTuple):
    """A batch of tokenised texts: text i consists of distinct[codes[offsets[i]:offsets[i + 1]]]."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The texts must not be null."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, token_lists: pa.Array) -> "Words":
        """Dictionary-encode lists of tokens, dropping empty strings."""
        encoded = pc.dictionary_encode(token_lists.flatten())
        codes = to_numpy(encoded.indices)
        offsets = lengths_to_offsets(to_numpy(pc.list_value_length(token_lists)))
        empty = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
        if len(empty):
            codes = np.delete(codes, empty)
            offsets = offsets - np.searchsorted(empty, offsets)
        return cls(encoded.dictionary, codes, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum over each text's words, given one value or row of values per distinct word."""
        return reduce_rows(np.add, word_values.take(self.codes, axis=0), self.offsets)

    def joined(self, lists_by_word: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the lists for each text's words, given one list per distinct word."""
        values, offsets = flatten_lists(lists_by_word.take(self.codes))
        return values, offsets[self.offsets]


class WordCache:
    """Caches an expensive per-word function, evicting the least frequently used half when full."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = self._values = None
        self._uses = np.zeros(0, np.int32)

    def values_of(self, words: pa.Array) -> pa.Array:
        """Return each word's value, computing it on a cache miss. `words` must be distinct."""
        if self._words is None:
            self._words, self._values = words[:0], self._compute(words[:0])
        input_indices = to_numpy(
            pc.index_in(self._words, value_set=words).fill_null(-1)
        )
        hit_slots = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(words), -1)
        slots[input_indices[hit_slots]] = hit_slots
        miss_indices = np.flatnonzero(slots < 0)
        slots[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        self._uses[hit_slots] += 1
        self._add(words.take(miss_indices))
        values = self._values.take(slots)
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            self._forget_half()
        return values

    def _add(self, words: pa.Array) -> None:
        self._values = pa.concat_arrays([self._values, self._compute(words)])
        self._words = pa.concat_arrays([self._words, words])
        self._uses = np.concatenate([self._uses, np.zeros(len(words), np.int32)])

    def _forget_half(self) -> None:
        top_slots = np.sort(
            np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        )
        self._words, self._values = self._words.take(top_slots), self._values.take(
            top_slots
        )
        self._uses = self._uses[top_slots] // 2


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one entry per row, for storage in a `WordCache`."""
    return pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), matrix.shape[1])


def arrow_to_matrix(rows: pa.Array) -> np.ndarray:
    return to_numpy(rows.flatten()).reshape(-1, rows.type.list_size)


class CharacterClass(IntEnum):
    """Character classes. Caseless letters and combining marks count as lowercase (`SMALL`)."""

    SMALL = 0
    CAPITAL = 1
    DIGIT = 2
    PUNCTUATION = 3
    EXCLAMATION = 4
    SYMBOL = 5


def _classify_character(character: str) -> CharacterClass:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return CharacterClass.CAPITAL if category == "Lu" else CharacterClass.SMALL
    if category[0] == "N":
        return CharacterClass.DIGIT
    if character in "!?":
        return CharacterClass.EXCLAMATION
    is_punctuation = category[0] == "P" and character not in SYMBOLIC_MARKS
    return CharacterClass.PUNCTUATION if is_punctuation else CharacterClass.SYMBOL


def count_character_classes(words: pa.Array) -> np.ndarray:
    """Return a matrix of character counts with a row per word and a column per `CharacterClass`."""
    content, _ = flatten_bytes(words)
    code_points = np.frombuffer(content.tobytes().decode().encode("utf-32-le"), "<i4")
    unique_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.int8)
    class_lookup[unique_points] = [
        _classify_character(chr(point)) for point in unique_points
    ]
    row_offsets = np.arange(len(words)) * len(CharacterClass)
    flat_indices = (
        np.repeat(row_offsets, to_numpy(pc.utf8_length(words)))
        + class_lookup[code_points]
    )
    counts = np.bincount(flat_indices, minlength=len(words) * len(CharacterClass))
    return counts.reshape(-1, len(CharacterClass)).astype(np.float32)
