"""Word shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017).

A sketch has t bins. In each of the first t rounds, every element of the set is hashed to a bin and
a value; in round t + i, every element goes to bin i. A bin keeps the minimum value from the first
round that fills it, and iteration stops once all bins are filled. No bin stays empty, the cost is
about O(n + t log t) for a set of size n, and the fraction of bins in which two sketches agree is
concentrated around the Jaccard similarity as tightly as with t independent MinHash functions.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from starloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    sorted_distinct,
)
from starloom.llm.words import Words

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
EMPTY_BIN = np.uint64(2**64 - 1)
ROUND_BITS = 16
SKETCH_TYPE = "struct<n_shingles: long, fingerprint: binary, buckets: array<long>>"


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct `width`-word shingles, and their offsets.

    ASCII letters are lowercased. A text with fewer than `width` words produces one shingle, and a
    text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))
    # Zero-pad each text to complete short shingles and stop shingles from spanning texts.
    padded = np.insert(hashes[words.codes], np.repeat(words.offsets[1:], width - 1), 0)
    shingle_hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        shingle_hashes *= MULTIPLIER
        shingle_hashes += padded[shift : shift + len(shingle_hashes)]
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    return sorted_distinct(
        shingle_hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts)
    )


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return a row of `n_bins` values for each set. Only empty sets have `EMPTY_BIN` values."""
    sizes = np.diff(offsets)
    sketches = np.full((len(sizes), n_bins), EMPTY_BIN)
    seeds = mix64(np.arange(1, 2 * n_bins + 1, dtype=np.uint64) * MULTIPLIER)
    unfilled, round_idx = np.flatnonzero(sizes), 0
    while len(unfilled):
        hashes = mix64(
            elements[concat_ranges(offsets[unfilled], sizes[unfilled])]
            ^ seeds[round_idx]
        )
        if round_idx < n_bins:
            bins = hashes.astype(np.uint32).astype(np.int64) * n_bins >> 32
        else:
            bins = round_idx - n_bins
        # Store the round in the high bits so later rounds never overwrite a filled bin.
        values = np.uint64(round_idx << 64 - ROUND_BITS) | hashes >> np.uint64(
            ROUND_BITS
        )
        flat_idx = np.repeat(unfilled * n_bins, sizes[unfilled]) + bins
        np.minimum.at(sketches.reshape(-1), flat_idx, values)
        unfilled = unfilled[(sketches[unfilled] == EMPTY_BIN).any(axis=1)]
        round_idx = round_idx + 1
    return sketches


class Sketcher(NamedTuple):
    """Shingling and LSH banding parameters for sketching texts."""

    shingle_words: int
    n_bands: int
    bins_per_band: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float, shingle_words: int
    ) -> "Sketcher":
        """Choose enough bands to keep the false negative rate at `threshold` within `miss_rate`."""
        bins_per_band = 5 if threshold >= 0.7 else 2
        band_miss_rate = 1 - threshold**bins_per_band
        n_bands = (
            math.ceil(math.log(miss_rate) / math.log(band_miss_rate))
            if band_miss_rate
            else 1
        )
        if n_bands * bins_per_band >= 1 << ROUND_BITS - 1:
            raise ValueError("the threshold is too low for a sketch")
        return cls(shingle_words, n_bands, bins_per_band)

    def shingles(self, texts: pa.Array) -> pa.Array:
        elements, offsets = compute_shingle_sets(texts, self.shingle_words)
        return to_list_array(elements.view(np.int64), offsets)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set size, 128-bit set fingerprint and LSH bucket per band."""
        elements, offsets = compute_shingle_sets(texts, self.shingle_words)
        sketches = compute_similarity_sketches(
            elements, offsets, self.n_bands * self.bins_per_band
        )
        buckets = np.tile(np.arange(self.n_bands, dtype=np.uint64), (len(texts), 1))
        for bin_idx in range(self.bins_per_band):
            buckets = mix64(
                buckets * MULTIPLIER + sketches[:, bin_idx :: self.bins_per_band]
            )
        fingerprint_halves = [
            reduce_rows(np.add, mix64(x), offsets) for x in (elements, ~elements)
        ]
        row_offsets = np.arange(len(texts) + 1)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(offsets)),
                to_binary_array(
                    np.column_stack(fingerprint_halves).ravel(), 2 * row_offsets
                ),
                to_list_array(
                    buckets.ravel().view(np.int64), self.n_bands * row_offsets
                ),
            ],
            ["n_shingles", "fingerprint", "buckets"],
        )
