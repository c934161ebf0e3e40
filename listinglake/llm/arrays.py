"""Executor-side NumPy helpers shared by several operators."""

from __future__ import annotations

import struct

import numpy as np
import zstandard

_ARRAY_HEADER = struct.Struct("<BI")


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key changes value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total length."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Expand consecutive group sizes into a group id for each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, fastest if key and index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - index_bits):
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64)
    packed <<= index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def pack(*arrays: np.ndarray) -> bytes:
    """Compress non-negative integer arrays, each as byte planes of its narrowest dtype."""
    parts = []
    for values in arrays:
        width = np.min_scalar_type(values.max(initial=0)).itemsize
        planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
        parts += [_ARRAY_HEADER.pack(width, len(values)), planes.tobytes()]
    return zstandard.compress(b"".join(parts), 1)


def unpacked_size(packet: bytes) -> int:
    """Return the uncompressed byte size of ``pack`` output; repetitive arrays expand greatly."""
    return zstandard.frame_content_size(packet)


def unpack(packet: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack``, reinterpreting values as signed 64-bit integers."""
    data = zstandard.decompress(packet)
    offset = 0
    arrays = []
    while offset < len(data):
        width, size = _ARRAY_HEADER.unpack_from(data, offset)
        offset += _ARRAY_HEADER.size
        planes = np.frombuffer(data, np.uint8, width * size, offset).reshape(
            width, size
        )
        arrays.append(
            np.stack(planes, axis=1).view(f"<u{width}").ravel().astype(np.int64)
        )
        offset += width * size
    return arrays
