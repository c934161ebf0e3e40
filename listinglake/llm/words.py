"""Vectorized word tokenization. A word is a run of non-whitespace bytes (not 9 to 13 or 32)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from listinglake.llm.arrays import mix64

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
LOWER_CASE = bytes(range(256)).lower()

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    ``edges`` holds each word's start and end byte offsets in ``data``. ``bounds`` holds the index
    of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the bytes of each word."""
        return slice_bytes(self.data, self.edges).take(np.arange(0, len(self.edges), 2))

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each half-open range of word indices."""
        spans = zip(self.edges[2 * starts], self.edges[2 * ends - 1], strict=True)
        return pa.array(
            [self.data[start:stop].tobytes() for start, stop in spans], pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        starts = self.edges[0::2]
        sizes = self.edges[1::2] - starts
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = chunks[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
        hashes = mix64(hashes + sizes.view(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = chunks[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] :][: sizes[index]]
            )
        return hashes


def split_words(texts: pa.Array, translation: bytes | None = None) -> Words:
    """Tokenize ``texts`` after applying the optional byte ``translation``; nulls yield no words."""
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    joined, offsets = text_bytes(pc.binary_join_element_wise(filled, empty, space))
    # The padding lets the last word be read eight bytes at a time.
    padded = b"".join([joined, b" " * 8])
    data = np.frombuffer(
        padded.translate(translation) if translation else padded, np.uint8
    )
    edges = np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
    return Words(data, edges, np.searchsorted(edges, offsets) // 2)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 32) | (data - 9 < 5)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets; nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def slice_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive ``bounds``."""
    if len(bounds) < 2:
        return pa.array([], pa.large_binary())
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` word hashes."""
    return mix64(
        _reduce_windows(
            hashes,
            size,
            lambda a, b, shift: a * pow(_HASH_MULTIPLIER, shift, 1 << 64) + b,
        )
    )


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``size`` values."""
    return _reduce_windows(values, size, lambda a, b, _: np.minimum(a, b))


def _reduce_windows(
    values: np.ndarray, size: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window by doubling, calling ``combine(left, right, right_length)``."""
    reduced, length = values, 1
    for bit in f"{size:b}"[1:]:
        reduced = combine(reduced[:-length], reduced[length:], length)
        length = 2 * length
        if bit == "1":
            reduced = combine(reduced[:-1], values[length:], 1)
            length = length + 1
    return reduced
