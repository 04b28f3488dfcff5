"""Pack documents into training sequences using the minimum bin slack heuristic.

A document longer than a sequence is split into full-length chunks and one remainder; any other
document is a single chunk. Bin packing runs on the histogram of chunk lengths, whose size is bounded
by the sequence capacity regardless of corpus size. Chunks are then indexed by length in a
distributed sort, and each chunk's position is computed from its index.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    stack,
    struct,
)

from starloom.llm.arrays import (
    flatten_bytes,
    to_list_array,
    to_numpy,
    lengths_to_offsets,
    concat_ranges,
)
from starloom.llm.execution import make_arrow_udf, materialize_with_cleanup
from starloom.llm.rows import select_texts_by_id, filter_by_ids
from starloom.llm.tokens import ID_TYPE, slice_token_ids, n_ids, token_ids
from starloom.operators.numbering import add_surrogate_key

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


class PackingPattern(NamedTuple):
    """A pattern shared by `repeats` bins, each holding counts[length] chunks of every length."""

    counts: Mapping[int, int]
    repeats: int

    @property
    def fill(self) -> int:
        return sum(length * count for length, count in self.counts.items())


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Compute packing patterns that cover all chunks in a {length: count} histogram.

    Each bin takes the longest remaining chunk and the multiset of other chunks that minimises
    slack. The pattern is then repeated as often as the remaining counts allow.
    """
    remaining, patterns = +Counter(histogram), []
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        counts = _solve_subset_sum(lengths, remaining, capacity - longest) + Counter(
            [longest]
        )
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in counts.items())
        for length, count in counts.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                lengths.remove(length)
        patterns.append(PackingPattern(dict(counts), repeats))
    return patterns


def _solve_subset_sum(
    lengths: list[int], available: Mapping[int, int], target: int
) -> Counter:
    """Solve bounded subset sum, returning the chunk counts with the largest total up to `target`.

    Bit s of `reachable` is set if some chunks sum to exactly s. Long chunks are tried first, which
    saves the short ones for the last gaps.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, target)]):
        remaining = min(available[length], target // length)
        group_size = 1
        while remaining:
            count = min(group_size, remaining)
            steps.append((length, count, reachable))
            reachable = (reachable | reachable << length * count) & target_mask
            remaining = remaining - count
            group_size = 2 * group_size
        if reachable >> target:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


class _Layout:
    """Maps each chunk to its starting token offset in the concatenation of all sequences."""

    def __init__(self, patterns: list[PackingPattern], capacity: int, max_slack: int):
        underfilled = [
            pattern for pattern in patterns if capacity - pattern.fill > max_slack
        ]
        underfilled_tokens = sum(
            pattern.fill * pattern.repeats for pattern in underfilled
        )
        self.cuts = math.ceil(underfilled_tokens / capacity) < sum(
            pattern.repeats for pattern in underfilled
        )
        runs, position = defaultdict(list), 0
        for pattern in sorted(patterns, key=lambda pattern: -pattern.fill):
            should_concat = self.cuts and capacity - pattern.fill > max_slack
            stride = pattern.fill if should_concat else capacity
            start = position
            for length, count in sorted(pattern.counts.items(), reverse=True):
                runs[length].append(
                    (count * pattern.repeats, start, stride, count, length)
                )
                start += count * length
            position += stride * pattern.repeats
        sorted_runs = [run for length in sorted(runs) for run in runs[length]]
        self._runs = np.array(sorted_runs, np.int64).reshape(-1, 5)
        self._first_numbers = lengths_to_offsets(self._runs[:, 0])

    def positions(self, chunk_indices: pa.Array) -> pa.Array:
        """Return global token offsets for `chunk_indices` (zero-based, shortest chunk first)."""
        chunk_indices = to_numpy(chunk_indices)
        run_indices = np.searchsorted(self._first_numbers, chunk_indices, "right") - 1
        _, start, stride, count, length = self._runs[run_indices].T
        bin_index, slot = np.divmod(
            chunk_indices - self._first_numbers[run_indices], count
        )
        return pa.array(start + bin_index * stride + slot * length)


@dataclass(frozen=True)
class PackingResult:
    """The result of `pack_documents`."""

    capacity: int
    _placed: DataFrame
    _content: DataFrame

    def pieces(self) -> DataFrame:
        """Return one metadata row per chunk, without shuffling token ids.

        `start` is the chunk's token offset in its document, and `offset` is that in its sequence.
        `doc_tokens` is the document's length, and `ids_crc32` the checksum of the chunk's ids.
        """
        return self._placed.select(*PIECE_COLUMNS)

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return training rows: sequence_id, input_ids, and the doc_ids and lengths of the chunks.

        A sequence is padded to the capacity unless its length is a power of two.
        """
        chunk_tokens = slice_token_ids(
            "ids", col("start") - col("cut_at"), col("length")
        )
        chunk = struct("offset", "doc_id", "length", chunk_tokens.alias("ids"))
        grouped_df = (
            self._placed.join(self._content, ["doc_id", "cut_at"])
            .groupBy("sequence_id")
            .agg(sort_array(collect_list(chunk)).alias("pieces"))
        )
        padder = _Padder(self.capacity, pad_id)
        pad_udf = make_arrow_udf(
            grouped_df.sparkSession, padder.input_ids, "array<int>"
        )
        return grouped_df.select(
            "sequence_id",
            pad_udf("pieces.ids").alias("input_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )


class _Padder(NamedTuple):
    capacity: int
    pad_id: int

    def input_ids(self, chunks: pa.Array) -> pa.Array:
        content, byte_offsets = flatten_bytes(chunks.flatten())
        chunk_offsets = lengths_to_offsets(to_numpy(chunks.value_lengths()))
        lengths = np.diff(byte_offsets[chunk_offsets]) // ID_TYPE.itemsize
        offsets = lengths_to_offsets(
            np.where(lengths & (lengths - 1), self.capacity, lengths)
        )
        ids = np.full(offsets[-1], self.pad_id, np.int32)
        ids[concat_ranges(offsets[:-1], lengths)] = content.view(ID_TYPE)
        return to_list_array(ids, offsets)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    max_slack_ratio: float = 0.01,
) -> PackingResult:
    """Tokenise all documents and assign each token to exactly one position in a sequence.

    Some length distributions pack poorly, such as many chunks just over half the capacity.
    Sequences more than `max_slack_ratio` empty are therefore concatenated, and their chunks split
    at sequence boundaries, if that reduces the sequence count. A ratio of 1 disables this.

    A null or empty text becomes the single token `end_id`. Chunks of equal length are placed in
    doc_id order. Empty input produces no chunks. Rows with a null id are dropped, and rows are
    deduplicated by id, keeping the maximum text.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = docs.sparkSession
    ids = token_ids(spark, "text", tokenizer_path, end_id)
    chunks_df = materialize_with_cleanup(
        _split_documents(
            select_texts_by_id(docs).select("doc_id", ids.alias("ids")), capacity
        )
    )
    histogram = dict(chunks_df.groupBy("length").count().collect())
    patterns = minimum_slack_patterns(histogram, capacity)
    layout = _Layout(patterns, capacity, int(max_slack_ratio * capacity))

    keyed_df = chunks_df.drop("ids").withColumn(
        "order", struct("length", "doc_id", "cut_at")
    )
    indexed_df = add_surrogate_key(keyed_df, "number", "order", after=-1)
    position = make_arrow_udf(spark, layout.positions, "long")("number")
    placements_df = indexed_df.withColumn("position", position).select(
        "doc_id",
        "cut_at",
        col("cut_at").alias("start"),
        "length",
        "ids_crc32",
        "doc_tokens",
        expr(f"position div {capacity}").alias("sequence_id"),
        (col("position") % capacity).alias("offset"),
    )
    tokens_df = chunks_df.select("doc_id", "cut_at", "ids")
    if layout.cuts:
        placements_df = _split_at_window_boundaries(
            materialize_with_cleanup(placements_df), tokens_df, capacity
        )
    return PackingResult(capacity, placements_df, tokens_df)


def _split_documents(tokenised_df: DataFrame, capacity: int) -> DataFrame:
    """Split each document into chunks of `capacity` tokens and a remainder."""
    starts = sequence(lit(0).cast("long"), n_ids("ids") - 1, lit(capacity).cast("long"))
    return (
        tokenised_df.select(
            "*", n_ids("ids").alias("doc_tokens"), explode(starts).alias("cut_at")
        )
        .withColumn("ids", slice_token_ids("ids", col("cut_at"), lit(capacity)))
        .withColumns({"length": n_ids("ids"), "ids_crc32": crc32("ids")})
    )


def _split_at_window_boundaries(
    placements_df: DataFrame, tokens_df: DataFrame, capacity: int
) -> DataFrame:
    """Split chunks that cross a sequence boundary, moving the overflow to the next sequence."""
    remaining_capacity = capacity - col("offset")
    zero = lit(0).cast("long")
    overflow_df = placements_df.where(col("length") > remaining_capacity)
    parts = stack(
        lit(2),
        *(zero, remaining_capacity, col("sequence_id"), col("offset")),
        *(
            remaining_capacity,
            col("length") - remaining_capacity,
            col("sequence_id") + 1,
            zero,
        ),
    ).alias("skipped", "length", "sequence_id", "offset")
    split_df = (
        overflow_df.join(
            filter_by_ids(tokens_df, overflow_df.select("doc_id")), ["doc_id", "cut_at"]
        )
        .select("doc_id", "cut_at", "doc_tokens", "ids", parts)
        .withColumn("start", col("cut_at") + col("skipped"))
        .withColumn(
            "ids_crc32", crc32(slice_token_ids("ids", col("skipped"), col("length")))
        )
    )
    return placements_df.where(col("length") <= remaining_capacity).unionByName(
        split_df.select(placements_df.columns)
    )
