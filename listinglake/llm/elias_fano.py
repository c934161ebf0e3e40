"""Elias-Fano encoding of a sorted sequence, using about 2 + log2(range / count) bits per value.

The low bits of all values are packed contiguously. Value ``i`` sets bit ``i + high bits`` of a
second bit vector, so selecting the ``i``-th set bit recovers its high bits. A 32-bit cumulative
count per 512 bits of that vector narrows each select to one block.
"""

from __future__ import annotations

import struct

import numpy as np

from listinglake.llm.arrays import sizes_to_offsets

# Header fields: first value, value count, low bits per value, block count.
_HEADER = struct.Struct("<qIBI")
_BLOCK_BITS = 512


def encode_ascending(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing sequence of signed 64-bit integers."""
    offsets = (values - values[:1]).view(np.uint64)
    width = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
    offset_bytes = offsets.astype("<u8").view(np.uint8).reshape(-1, 8)
    lows = np.unpackbits(offset_bytes, axis=1, count=width, bitorder="little")
    bit_positions = (offsets >> width).astype(np.int64) + np.arange(len(values))
    highs = np.zeros((bit_positions[-1] // _BLOCK_BITS + 1, _BLOCK_BITS), bool)
    highs.flat[bit_positions] = True
    parts = (
        sizes_to_offsets(highs.sum(axis=1))[:-1].astype("<u4"),
        np.packbits(highs, bitorder="little"),
        np.packbits(lows, bitorder="little"),
    )
    header = _HEADER.pack(values[0], len(values), width, len(highs))
    return header + b"".join(part.tobytes() for part in parts)


class EliasFano:
    """Random-access reader for the sequence encoded in the first ``size`` bytes of ``data``."""

    def __init__(self, data: bytes) -> None:
        self._first, self._count, self._width, n_blocks = _HEADER.unpack_from(data)
        sizes = [
            4 * n_blocks,
            n_blocks * _BLOCK_BITS // 8,
            -(-self._count * self._width // 8),
        ]
        body = np.frombuffer(data, np.uint8, sum(sizes), _HEADER.size)
        counts, highs, self._lows = np.split(body, np.cumsum(sizes[:2]))
        self._ones_before = counts.view("<u4")
        self._highs = highs.reshape(n_blocks, -1)
        self.size = _HEADER.size + len(body)

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based indices."""
        block = np.searchsorted(self._ones_before, indices, "right") - 1
        ranks = indices - self._ones_before[block]
        byte, ranks = _locate_set_bits(np.bitwise_count(self._highs[block]), ranks)
        bits = np.unpackbits(
            self._highs[block, byte][:, None], axis=1, bitorder="little"
        )
        bit, _ = _locate_set_bits(bits, ranks)
        values = (block * _BLOCK_BITS + byte * 8 + bit - indices) << self._width
        for shift in range(self._width):
            pos = indices * self._width + shift
            values |= ((self._lows[pos >> 3] >> (pos & 7)) & 1) << shift
        return values + self._first

    def count_below(self, values: np.ndarray, or_equal: bool = False) -> np.ndarray:
        """Count the stored values below each of ``values``, using binary search on ``select``."""
        is_below = np.less_equal if or_equal else np.less
        counts = np.zeros(len(values), np.int64)
        for shift in reversed(range(self._count.bit_length())):
            candidates = np.minimum(counts + (1 << shift), self._count)
            counts = np.where(
                is_below(self.select(candidates - 1), values), candidates, counts
            )
        return counts


def _locate_set_bits(
    popcounts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the column holding the set bit of the given rank, and its local rank."""
    preceding = popcounts.cumsum(axis=1, dtype=np.int16) <= ranks[:, None]
    return preceding.sum(axis=1), ranks - (popcounts * preceding).sum(
        axis=1, dtype=np.int64
    )
