"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from one state that accepts any sequence of single symbols, and applies a gadget
for each merge (u, v) in priority order:

1. For each state with an outgoing arc u, add an arc uv with the same target as v.
2. Redirect arcs u to a new copy of their target state that has no arc v.

All arcs with the same label share a target, so the tables store one target per token and the
forbidden labels per state. Columns are assigned so that each token is adjacent to the tokens that
extend it. Step 1 then changes no rows, and each row is a short list of forbidden column ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np

from starloom.llm.arrays import lengths_to_offsets, reduce_rows
from starloom.llm.pieces import PieceIndex, iter_symbol_positions

START_STATE = 0
# Token IDs of u, v and the merged token uv.
Merge = tuple[int, int, int]


class MergeAutomaton:
    """BPE DFA compiled from single-symbol tokens and merge rules in priority order."""

    def __init__(self, symbols: Sequence[int], merges: Sequence[Merge]):
        token_symbols = _expand_token_symbols(symbols, merges)
        self._n_tokens = max(token_symbols) + 1
        columns, rows = _apply_gadgets(symbols, merges)
        self._pieces = PieceIndex(
            [
                token_symbols[token] if token in rows else ()
                for token in range(self._n_tokens)
            ]
        )
        states = {b"": START_STATE}
        self._columns, self._targets = np.zeros((2, self._n_tokens), np.int64)
        for token, row in rows.items():
            self._columns[token] = columns[token]
            self._targets[token] = states.setdefault(row.tobytes(), len(states))
        index_dtype = np.min_scalar_type(len(states) * self._n_tokens)
        self._barred = np.concatenate(
            [
                np.frombuffer(row, np.intc).astype(index_dtype) + state * self._n_tokens
                for row, state in states.items()
            ]
        )

    def has_arcs(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an outgoing arc for the corresponding token."""
        flat_indices = (states * self._n_tokens + self._columns[tokens]).astype(
            self._barred.dtype
        )
        return self._barred.searchsorted(flat_indices, "right") & 1 == 0

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words, returning flat token IDs and per-word offsets.

        Each word prefix matches exactly one path from the start state. Its last arc is found among
        the tokens ending at that position, and tokens are recovered by backtracking from the end.
        """
        lengths = self._pieces.lengths
        last_token = self._pieces.longest_endings(symbols, offsets)
        for prefix_length, ends in iter_symbol_positions(offsets):
            while len(ends):
                ends = ends[lengths[last_token[ends]] < prefix_length]
                tokens = last_token[ends]
                states = self._targets[last_token[ends - lengths[tokens]]]
                ends = ends[~self.has_arcs(states, tokens)]
                last_token[ends] = self._pieces.shorter[last_token[ends]]
        is_token_end = np.zeros(len(symbols), bool)
        starts, ends = offsets[:-1], offsets[1:] - 1
        while (is_active := ends >= starts).any():
            starts, ends = starts[is_active], ends[is_active]
            is_token_end[ends] = True
            ends = ends - lengths[last_token[ends]]
        return last_token[is_token_end], lengths_to_offsets(
            reduce_rows(np.add, is_token_end, offsets)
        )


def _expand_token_symbols(
    symbols: Sequence[int], merges: Sequence[Merge]
) -> dict[int, tuple[int, ...]]:
    token_symbols = {symbol: (symbol,) for symbol in symbols}
    for left, right, merged in merges:
        if (
            left not in token_symbols
            or right not in token_symbols
            or merged in token_symbols
        ):
            raise ValueError("each merge must make a new token from two earlier ones")
        token_symbols[merged] = token_symbols[left] + token_symbols[right]
    return token_symbols


def _apply_gadgets(
    symbols: Sequence[int], merges: Sequence[Merge]
) -> tuple[dict[int, int], dict[int, array]]:
    """Return each token's column index and the transition table row of its target state.

    A token whose parts can never be adjacent has no row. Until a merge is applied, the column of
    uv lies in [start[u], end[u]), so any range that forbids u also forbids uv.
    """
    widths = {}
    for left, _, merged in reversed(merges):
        widths[left] = widths.get(left, 1) + widths.get(merged, 1)
    start, end, n_columns = {}, {}, 0
    for symbol in symbols:
        start[symbol] = n_columns
        end[symbol] = n_columns = n_columns + widths.get(symbol, 1)
    rows = dict.fromkeys(symbols, array("i"))
    for left, right, merged in merges:
        if (
            left in rows
            and right in rows
            and bisect_right(rows[left], start[right]) % 2 == 0
        ):
            rows[merged] = rows[right]
            rows[left] = _add_forbidden_range(rows[left], start[right], end[right])
        end[merged] = end[left]
        start[merged] = end[left] = end[left] - widths.get(merged, 1)
    return start, rows


def _add_forbidden_range(row: array, start: int, end: int) -> array:
    """Return a copy of `row`, a list of forbidden range boundaries, with [start, end) merged in."""
    lo = bisect_left(row, start)
    hi = bisect_right(row, end)
    bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return row[:lo] + array("i", bounds) + row[hi:]
