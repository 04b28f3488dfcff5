"""Static range asymmetric numeral systems (rANS) coding of token ids.

A block's ids are distributed round-robin across interleaved coders (lanes), which advance in
lockstep and share one stream of 32-bit words. Decoding a block requires only the frequency table.
The block layout is as follows, with all fields little-endian:

    header       "SLR1", checksum of the table (u32), number of ids (u64), lanes (u32)
    checkpoints  per segment: word offset (u32), checksum of its ids (u32), a state per lane (u64)
    words        u32 each
    trailer      checksum of all preceding bytes (u32)

A segment holds `SEGMENT_STEPS` ids per lane. Its checkpoint allows it to be decoded independently.
"""

import math
import struct
import zlib
from functools import cached_property

import numpy as np

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.tokens import ID_TYPE

MAGIC = b"SLR1"
HEADER = struct.Struct("<4sIQI")
TRAILER = struct.Struct("<I")
MAX_LANES, SEGMENT_STEPS = 1024, 512
WORD_TYPE = np.dtype("<u4")
WORD_BITS = np.uint64(32)
# Each state stays in [2^32, 2^64), so renormalising it reads or writes at most one word per step.
STATE_LOWER_BOUND = np.uint64(1 << 32)


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Token ids in ascending order, with positive frequencies that sum to a power of two."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self.ids = ids.astype(ID_TYPE)
        self.frequencies = frequencies.astype("<u8")
        self.bits = np.uint64(max(0, int(frequencies.sum()).bit_length() - 1))
        self.first_slots = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        self.checksum = zlib.crc32(self.ids.tobytes() + self.frequencies.tobytes())

    @classmethod
    def from_counts(cls, ids: np.ndarray, counts: np.ndarray) -> "FrequencyTable":
        """Quantise counts to an average of at least 16 slots per id, with a minimum of one each."""
        n_slots = 1 << max(16, len(ids).bit_length() + 4)
        frequencies = 1 + (counts / max(1, counts.sum()) * (n_slots - len(ids))).astype(
            np.int64
        )
        if len(ids):
            frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(ids, frequencies)

    @cached_property
    def symbol_at_slot(self) -> np.ndarray:
        return np.arange(len(self.ids), dtype=np.int32).repeat(
            self.frequencies.astype(np.int64)
        )

    @cached_property
    def _symbol_of_id(self) -> np.ndarray:
        symbols = np.full(int(self.ids.max(initial=0)) + 2, -1, np.intp)
        symbols[self.ids] = np.arange(len(self.ids))
        return symbols

    def symbols(self, ids: np.ndarray) -> np.ndarray:
        """Return the index of each token id in the table."""
        symbols = self._symbol_of_id.take(ids, mode="clip")
        if symbols.min(initial=0) < 0:
            raise ValueError("the frequency table lacks one of the ids")
        return symbols


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode token ids as a block. rANS is last in, first out, so the steps run in reverse."""
    n_lanes = min(MAX_LANES, max(1, math.ceil(len(ids) / SEGMENT_STEPS)))
    symbols = table.symbols(ids)
    steps = np.append(symbols, np.repeat(symbols[:1], -len(ids) % n_lanes)).reshape(
        -1, n_lanes
    )
    checkpoints = np.zeros(
        math.ceil(len(steps) / SEGMENT_STEPS), _checkpoint_dtype(n_lanes)
    )
    states = np.full(n_lanes, STATE_LOWER_BOUND)
    renorm_shift = np.uint64(64) - table.bits
    n_slots = np.uint64(1) << table.bits
    words = [b""] * len(steps)
    for step in reversed(range(len(steps))):
        frequencies = table.frequencies.take(steps[step])
        (renorm_lanes,) = (states >> renorm_shift >= frequencies).nonzero()
        words[step] = states[renorm_lanes].astype(WORD_TYPE).tobytes()
        states[renorm_lanes] >>= WORD_BITS
        # Equivalent to quotient * n_slots + remainder, but avoids the cost of a modulo.
        states += states // frequencies * (n_slots - frequencies)
        states += table.first_slots.take(steps[step])
        if step % SEGMENT_STEPS == 0:
            segment_tokens = ids[
                step * n_lanes : (step + SEGMENT_STEPS) * n_lanes
            ].astype(ID_TYPE)
            checkpoints[step // SEGMENT_STEPS] = (0, zlib.crc32(segment_tokens), states)
    n_words = np.array([len(part) for part in words], np.int64) // WORD_TYPE.itemsize
    checkpoints["first_word"] = lengths_to_offsets(n_words)[:-1:SEGMENT_STEPS]
    header = HEADER.pack(MAGIC, table.checksum, len(ids), n_lanes)
    body = b"".join([header, checkpoints.tobytes(), *words])
    return body + TRAILER.pack(zlib.crc32(body))


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return the block's token ids in [start, end), decoding only the segments in that range."""
    body = memoryview(block)[: -TRAILER.size]
    trailer = block[-TRAILER.size :]
    if len(body) < HEADER.size or TRAILER.pack(zlib.crc32(body)) != trailer:
        raise CorruptBlockError("the block's checksum is wrong")
    magic, table_checksum, n_ids, n_lanes = HEADER.unpack_from(body)
    if (magic, table_checksum) != (MAGIC, table.checksum):
        raise CorruptBlockError("the block was not written with this frequency table")
    segment_size = n_lanes * SEGMENT_STEPS
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(n_lanes), math.ceil(n_ids / segment_size), HEADER.size
    )
    words = np.frombuffer(body[HEADER.size + checkpoints.nbytes :], WORD_TYPE)
    end = n_ids if end is None else min(end, n_ids)
    segments = [
        _decode_segment(
            checkpoints[index],
            words,
            min(segment_size, n_ids - index * segment_size),
            table,
        )
        for index in range(start // segment_size, math.ceil(end / segment_size))
    ]
    return np.concatenate([np.empty(0, ID_TYPE), *segments])[start % segment_size :][
        : end - start
    ]


def _decode_segment(
    checkpoint: np.void, words: np.ndarray, n_ids: int, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"]
    word_offset = int(checkpoint["first_word"])
    steps = np.empty((math.ceil(n_ids / len(states)), len(states)), np.int64)
    slot_mask = np.uint64((1 << int(table.bits)) - 1)
    for symbols in steps:
        slots = states & slot_mask
        symbols[:] = table.symbol_at_slot.take(slots.view(np.int64))
        states = table.frequencies.take(symbols) * (states >> table.bits)
        states += slots - table.first_slots.take(symbols)
        (renorm_lanes,) = (states < STATE_LOWER_BOUND).nonzero()
        states[renorm_lanes] = (
            states[renorm_lanes] << WORD_BITS
            | words[word_offset : word_offset + len(renorm_lanes)]
        )
        word_offset += len(renorm_lanes)
    ids = table.ids.take(steps.ravel()[:n_ids])
    if zlib.crc32(ids) != checkpoint["checksum"]:
        raise CorruptBlockError(
            "a segment does not decode to the ids that were written"
        )
    return ids
