"""Fixed-depth suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle and Manzini, 2018).

A trigger is a fixed-width, content-defined string. Triggers split a text into phrases, each running
from one trigger through the next. Phrase suffixes longer than a trigger are prefix-free: none is a
proper prefix of another. Corpus suffixes are therefore ordered by their phrase suffixes in the
dictionary of distinct phrases, with ties broken by the parse suffixes that follow. Each distinct
phrase is sorted once, regardless of how often it occurs.

Here a string is a trigger if its minimum rolling hash is at its first or last position. Unlike a
modulo test on the hash, this bounds the distance between triggers. A phrase suffix then always lies
within the first `depth` bytes of the corpus suffix, so suffixes that share those bytes have the
same closing trigger, and the sort can be partitioned by trigger.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    flatten_bytes,
    mix64,
    to_numpy,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
    gather_binary_slices,
    gather_windows,
)

GRAM_BYTES = 4
GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
STRING_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIN_DEPTH = 12


def max_gap(depth: int) -> int:
    """Return the maximum distance between the starts of two consecutive triggers."""
    return (depth - GRAM_BYTES) // 2


def trigger_width(depth: int) -> int:
    return max_gap(depth) + GRAM_BYTES


class Parse(NamedTuple):
    """Phrase occurrences in a batch of texts stored in one contiguous byte buffer.

    An occurrence covers the `n_suffixes` suffixes from `start` on that are at least `depth` bytes
    long and begin before its closing trigger. Suffixes that may be equal share the same `key`.
    """

    text_no: np.ndarray
    start: np.ndarray
    length: np.ndarray
    n_suffixes: np.ndarray
    key: np.ndarray

    def where(self, selector: np.ndarray) -> "Parse":
        return Parse(*(column[selector] for column in self))

    def suffix_by_suffix(self, content: np.ndarray, depth: int) -> "Parse":
        """Explode into one occurrence per suffix, keyed by the hash of its first `depth` bytes."""
        exploded = self.where(np.repeat(np.arange(len(self.start)), self.n_suffixes))
        suffix_offsets = concat_ranges(0, self.n_suffixes)
        starts = exploded.start + suffix_offsets
        keys = _hash_substrings(content, starts, depth)
        return Parse(
            exploded.text_no,
            starts,
            exploded.length - suffix_offsets,
            np.ones_like(starts),
            keys,
        )


def parse_phrases(content: np.ndarray, offsets: np.ndarray, depth: int) -> Parse:
    """Split texts into phrases, each keyed by the hash of its closing trigger."""
    triggers = _find_triggers(content, depth)
    text_indices = offsets_to_row_indices(np.searchsorted(triggers, offsets))
    starts = np.maximum(np.append(0, triggers)[:-1], offsets[text_indices])
    n_suffixes = np.minimum(triggers, offsets[text_indices + 1] - depth + 1) - starts
    width = trigger_width(depth)
    parse = Parse(text_indices, starts, triggers + width - starts, n_suffixes, triggers)
    parse = parse.where(n_suffixes > 0)
    return parse._replace(key=_hash_substrings(content, parse.key, width))


def _byte_ngram_values(content: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of the byte n-gram at each position as an integer of type `dtype`."""
    n_positions = len(content) - np.dtype(dtype).itemsize + 1
    if n_positions <= 0:
        return np.empty(0, dtype)
    return np.ndarray(n_positions, dtype, content, strides=(1,))


def _find_triggers(content: np.ndarray, depth: int) -> np.ndarray:
    if len(content) < depth:
        return np.empty(0, np.int64)
    gap = max_gap(depth)
    hashes = rolling_min = _byte_ngram_values(content, "<u4") * GRAM_MULTIPLIER
    window_size = 1
    while window_size <= gap:
        shift = min(window_size, gap + 1 - window_size)
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
        window_size = window_size + shift
    return np.flatnonzero(
        (rolling_min == hashes[:-gap]) | (rolling_min == hashes[gap:])
    )


def _hash_substrings(content: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    words = _byte_ngram_values(content, "<u8")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, width - 8, 8), width - 8]:
        hashes = (
            hashes ^ hashes >> np.uint64(32) ^ words[starts + offset]
        ) * STRING_MULTIPLIER
    return mix64(hashes)


class SuffixOrder(NamedTuple):
    """Suffixes in ascending order of their first `depth` bytes.

    Each suffix starts at byte offset `skipped` within its `occurrence`. `is_new` is true if it
    differs from the previous suffix in those first `depth` bytes.
    """

    occurrence: np.ndarray
    skipped: np.ndarray
    is_new: np.ndarray


def sort_suffixes(
    excerpts: pa.Array, phrase_lengths: np.ndarray, depth: int
) -> SuffixOrder:
    """Sort the occurrences' suffixes by combining the dictionary and parse suffix arrays.

    An occurrence's excerpt is its phrase plus the right context, up to `depth` bytes after the
    start of its last suffix.
    """
    content, offsets = flatten_bytes(excerpts)
    n_suffixes = np.diff(offsets) - depth + 1
    phrase_ends = offsets[:-1] + phrase_lengths
    phrases = gather_binary_slices(content, offsets[:-1], phrase_lengths)
    right_contexts = gather_binary_slices(
        content, phrase_ends, offsets[1:] - phrase_ends
    )

    dictionary_ranks = _dictionary_suffix_ranks(phrases, n_suffixes)
    parse_ranks, prefix_classes = _parse_suffix_ranks(right_contexts)
    occurrence = np.repeat(np.arange(len(excerpts)), n_suffixes)
    suffix_offsets = concat_ranges(0, n_suffixes)
    order = np.argsort(dictionary_ranks * len(excerpts) + parse_ranks[occurrence])

    occurrence = occurrence[order]
    suffix_offsets = suffix_offsets[order]
    context_lengths = depth - (phrase_lengths[occurrence] - suffix_offsets)
    is_run_start = run_start_mask(
        dictionary_ranks[order],
        prefix_classes[parse_ranks[occurrence], context_lengths],
    )
    return SuffixOrder(occurrence, suffix_offsets, is_run_start)


def _dictionary_suffix_ranks(phrases: pa.Array, n_suffixes: np.ndarray) -> np.ndarray:
    """Return the dense rank of each covered phrase suffix in the dictionary's suffix array."""
    encoded = pc.dictionary_encode(phrases)
    phrase_ids = to_numpy(encoded.indices)
    content, offsets = flatten_bytes(encoded.dictionary)
    n_phrase_suffixes = np.zeros(len(encoded.dictionary), np.int64)
    np.maximum.at(n_phrase_suffixes, phrase_ids, n_suffixes)
    starts = concat_ranges(offsets[:-1], n_phrase_suffixes)
    phrase_suffixes = gather_binary_slices(
        content, starts, np.repeat(offsets[1:], n_phrase_suffixes) - starts
    )
    ranks = to_numpy(pc.rank(phrase_suffixes, tiebreaker="dense")).astype(np.int64)
    return ranks[
        concat_ranges(lengths_to_offsets(n_phrase_suffixes)[phrase_ids], n_suffixes)
    ]


def _parse_suffix_ranks(right_contexts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's rank in the parse suffix array, and prefix equivalence classes.

    Phrases are prefix-free, so phrase sequences sort in the same order as their underlying text.
    Two ranks have the same class in column n if and only if their first n bytes are equal.
    """
    suffix_array = to_numpy(pc.sort_indices(right_contexts)).astype(np.int64)
    ranks = np.empty_like(suffix_array)
    ranks[suffix_array] = np.arange(len(suffix_array))
    content, offsets = flatten_bytes(right_contexts.take(suffix_array))
    width = int(np.diff(offsets).max(initial=1))
    windows = gather_windows(content, offsets[:-1], width)
    prefix_classes = np.zeros((len(right_contexts), width + 1), np.int32)
    prefix_differs = np.logical_or.accumulate(windows[1:] != windows[:-1], axis=1)
    np.cumsum(prefix_differs, axis=0, out=prefix_classes[1:, 1:])
    return ranks, prefix_classes
