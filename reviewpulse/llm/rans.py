"""A static range asymmetric numeral system (Duda, 2013) with interleaved lanes (Giesen, 2014).

Id ``n`` of a block belongs to lane ``n % lanes``. All lanes advance in one vectorised step and
share one stream of 32-bit words. The block layout is little-endian:

    header       "rANS", id count (u64), lanes (u32), steps per segment (u32), CRC-32 of the table
    checkpoints  per segment: stream offset (u64), CRC-32 of its ids, lane states (u64 each)
    stream       32-bit words
    CRC-32       of all preceding bytes

A checkpoint stores the full decoder state, so each segment can be decoded independently.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

PRECISION_BITS = 20
MAX_LANES = 1024
STEPS_PER_SEGMENT = 512

_MAGIC = b"rANS"
_HEADER = "<4sQIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_TOTAL = 1 << PRECISION_BITS
# States stay in [2**31, 2**63), so renormalisation never needs more than one word.
_STATE_LOWER_BOUND = 1 << 31
_WORD_BITS = 32


class CorruptBlockError(ValueError):
    """A block is damaged, or was written with another frequency table."""


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


@dataclass(frozen=True)
class FrequencyTable:
    """Quantised frequencies per id, summing to ``2 ** PRECISION_BITS`` slots."""

    frequencies: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalise per-id counts so that every observed id gets at least one slot."""
        is_observed = counts > 0
        if np.count_nonzero(is_observed) > _TOTAL:
            raise ValueError(f"a table has room for {_TOTAL} distinct ids")
        scaled_counts = (
            counts / max(counts.sum(), 1) * (_TOTAL - np.count_nonzero(is_observed))
        )
        frequencies = scaled_counts.astype(np.int64) + is_observed
        frequencies[counts.argmax()] += _TOTAL - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @cached_property
    def _first_slots(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def _slot_owners(self) -> np.ndarray:
        ids = np.arange(len(self.frequencies), dtype=np.int32)
        return np.repeat(ids, self.frequencies.astype(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids`` as one block. rANS is last-in, first-out, so encoding runs in reverse."""
        if len(ids) and (ids.min() < 0 or not self.frequencies[ids].all()):
            raise ValueError("an id has no slot in the frequency table")
        n_lanes = int(np.clip(len(ids) // STEPS_PER_SEGMENT, 1, MAX_LANES))
        segment_size = n_lanes * STEPS_PER_SEGMENT
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(n_lanes))
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        words = []
        for segment_index in reversed(range(len(checkpoints))):
            segment = ids[
                segment_index * segment_size : (segment_index + 1) * segment_size
            ]
            for start in reversed(range(0, len(segment), n_lanes)):
                step_ids = segment[start : start + n_lanes]
                words.append(self._push(states[: len(step_ids)], step_ids))
            checkpoints[segment_index] = (
                sum(map(len, words)),
                ids_crc32(segment),
                states,
            )
        checkpoints["place"] = sum(map(len, words)) - checkpoints["place"]
        header = struct.pack(
            _HEADER,
            _MAGIC,
            len(ids),
            n_lanes,
            STEPS_PER_SEGMENT,
            ids_crc32(self.frequencies),
        )
        block = b"".join([header, checkpoints.tobytes(), *reversed(words)])
        return block + zlib.crc32(block).to_bytes(4, "little")

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return a block's ids in ``[start, stop)``, decoding only the overlapping segments."""
        body = memoryview(block)[:-4]
        crc = int.from_bytes(block[-4:], "little")
        if len(body) < _HEADER_BYTES or zlib.crc32(body) != crc:
            raise CorruptBlockError("the block's checksum does not match its bytes")
        magic, n_ids, n_lanes, n_steps, table_crc = struct.unpack_from(_HEADER, body)
        if magic != _MAGIC or table_crc != ids_crc32(self.frequencies):
            raise CorruptBlockError(
                "the block was not written with this frequency table"
            )
        segment_size = n_lanes * n_steps
        stop = n_ids if stop is None else min(stop, n_ids)
        n_segments = -(-n_ids // segment_size)
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(n_lanes), n_segments, _HEADER_BYTES
        )
        stream = np.frombuffer(body[_HEADER_BYTES + checkpoints.nbytes :], "<u4")
        ids = np.empty(n_ids, np.int32)
        for segment_index in range(start // segment_size, -(-stop // segment_size)):
            segment = ids[
                segment_index * segment_size : (segment_index + 1) * segment_size
            ]
            self._decode_segment(checkpoints[segment_index], stream, segment)
        return ids[start:stop]

    def _push(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Encode one id into each state in place; return the words emitted by renormalisation."""
        frequencies = self.frequencies.take(ids)
        overflow_lanes = np.flatnonzero(states >> (63 - PRECISION_BITS) >= frequencies)
        words = states[overflow_lanes].astype("<u4")
        states[overflow_lanes] >>= _WORD_BITS
        quotients, remainders = np.divmod(states, frequencies)
        states[:] = (
            (quotients << PRECISION_BITS) + remainders + self._first_slots.take(ids)
        )
        return words

    def _decode_segment(
        self, checkpoint: np.void, stream: np.ndarray, out: np.ndarray
    ) -> None:
        states = checkpoint["states"].copy()
        offset = int(checkpoint["place"])
        for start in range(0, len(out), len(states)):
            states = states[: len(out) - start]
            slots = states & (_TOTAL - 1)
            ids = out[start : start + len(states)] = self._slot_owners.take(
                slots.view(np.int64)
            )
            states = self.frequencies.take(ids) * (states >> PRECISION_BITS)
            states += slots - self._first_slots.take(ids)
            underflow_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            states[underflow_lanes] = (states[underflow_lanes] << _WORD_BITS) | stream[
                offset : offset + len(underflow_lanes)
            ]
            offset += len(underflow_lanes)
        if ids_crc32(out) != checkpoint["crc"]:
            raise CorruptBlockError("a segment's checksum does not match its ids")


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype([("place", "<u8"), ("crc", "<u4"), ("states", "<u8", (n_lanes,))])
