"""Vectorised matching of subword pieces from a fixed vocabulary against a batch of words."""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

from starloom.llm.arrays import lengths_to_offsets, concat_ranges

NO_PIECE = -1


class PieceIndex:
    """A trie of reversed pieces, each a sequence of symbol ids, stored as a sorted edge array.

    To enumerate the pieces that end at a position, start at the longest match and follow the
    suffix links in `shorter` until `NO_PIECE`. An empty piece never matches.
    """

    def __init__(self, vocab: Sequence[Sequence[int]]):
        symbols = np.fromiter(chain.from_iterable(vocab), np.int64)
        self.lengths = np.array([len(piece) for piece in vocab])
        self._n_symbols = int(symbols.max()) + 1
        edges, node_to_piece_id = {}, {}
        for piece_id, piece in enumerate(vocab):
            node = 0
            for symbol in reversed(piece):
                node = edges.setdefault(node * self._n_symbols + symbol, len(edges) + 1)
            node_to_piece_id[node] = piece_id
        keys = sorted(edges)
        self._keys = np.array([*keys, np.iinfo(np.int64).max])
        self._targets = np.array([edges[key] for key in keys])
        self._pieces = np.array(
            [node_to_piece_id.get(edges[key], NO_PIECE) for key in keys], np.int32
        )
        self.shorter = self._longest(
            symbols, lengths_to_offsets(self.lengths)[1:] - 1, self.lengths - 1
        )

    def longest_endings(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each position, without crossing word boundaries."""
        return self._longest(
            symbols, np.arange(len(symbols)), concat_ranges(1, np.diff(offsets))
        )

    def _longest(
        self, symbols: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        matches = np.full(len(ends), NO_PIECE, np.int32)
        active = np.flatnonzero(max_lengths > 0)
        nodes, depth = np.zeros(len(active), np.int64), 0
        while len(active):
            keys = nodes * self._n_symbols + symbols[ends[active] - depth]
            edges = self._keys.searchsorted(keys)
            has_edge = self._keys[edges] == keys
            active = active[has_edge]
            edges = edges[has_edge]
            depth = depth + 1
            piece_ids = self._pieces[edges]
            is_piece = piece_ids != NO_PIECE
            matches[active[is_piece]] = piece_ids[is_piece]
            can_extend = max_lengths[active] > depth
            active = active[can_extend]
            nodes = self._targets[edges[can_extend]]
        return matches


def iter_symbol_positions(offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For k = 1, 2, ..., yield k and the position of the k-th symbol of every word that has one."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    n_longer = len(lengths) - np.cumsum(np.bincount(lengths))
    for symbol_index, n_words in enumerate(n_longer[:-1].tolist()):
        yield symbol_index + 1, starts[:n_words] + symbol_index
