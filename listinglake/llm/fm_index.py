"""A compressed FM-index over one shard, with search vectorized across passages.

The Burrows-Wheeler transform is stored in a frequency-balanced wavelet tree, using less than two
bits per word above its entropy. The text and suffix array are discarded after construction.
Matching statistics follow Ohlebusch, Gog and Kügel (SPIRE 2010): extend a match to the left by
backward search and, on a mismatch, fall back to the enclosing LCP interval and retry.
"""

from __future__ import annotations

import numpy as np

from listinglake.llm.arrays import sizes_to_offsets
from listinglake.llm.suffix_array import build_lcp_array, build_suffix_array


class FmIndex:
    """An FM-index over ``text`` (see ``suffix_array``).

    ``text`` must contain every symbol from 0 to its maximum. ``doc_indices`` gives the document
    index at each position.
    """

    def __init__(self, text: np.ndarray, doc_indices: np.ndarray) -> None:
        suffix_array = build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._owners = _RangeMinTree(doc_indices[suffix_array])
        lcp = np.append(build_lcp_array(text, suffix_array), 0)
        self._shared = _RangeMinTree(lcp)
        self._shared_reversed = _RangeMinTree(lcp[::-1])
        first_docs = np.minimum.reduceat(
            doc_indices[suffix_array], sizes_to_offsets(np.bincount(text))[:-1]
        )
        self._first_owners = np.append(first_docs, np.iinfo(np.int64).max)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, doc_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position.

        Passage ``p`` is ``symbols[offsets[p]:offsets[p + 1]]`` and only matches documents with an
        index below ``doc_limits[p]``. Symbols beyond the indexed alphabet never match.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        starts, pos = offsets[:-1], offsets[1:] - 1
        length = np.zeros_like(pos)
        intervals = np.stack([length, length + self._size])
        while (active := pos >= starts).any():
            if not active.all():
                starts = starts[active]
                pos = pos[active]
                doc_limits = doc_limits[active]
                length = length[active]
                intervals = intervals[:, active]
            known = self._first_owners.take(symbols[pos], mode="clip") < doc_limits
            extended = self._transform.extend(symbols[pos] * known, intervals)
            matched = known & (extended[0] < extended[1])
            matched[matched] = self._owners.any_below(
                *extended[:, matched], doc_limits[matched]
            )
            length += matched
            intervals = np.where(matched, extended, intervals)
            if (retry := np.flatnonzero(known & ~matched)).size:
                length[retry], intervals[:, retry] = self._enclosing(
                    *intervals[:, retry]
                )
            length[~known] = 0
            intervals[:, length == 0] = [[0], [self._size]]
            match_lengths[pos] = length
            pos = pos - (matched | ~known)
        return match_lengths

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        length = np.maximum(self._shared.values[low], self._shared.values[high])
        limit = np.maximum(length, 1)
        low = self._size - self._shared_reversed.next_below(self._size - low, limit)
        return length, np.stack([low, self._shared.next_below(high, limit)])


class WaveletTree:
    """A wavelet tree stored as one bit vector. Each node splits its symbols at the weighted median.

    Edge ``2 * node + bit`` points to a child node or a leaf (-1). The edge's base plus the rank of
    that bit gives the position in the child's bits or, at a leaf, the row in the sorted sequence.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        offsets = sizes_to_offsets(np.bincount(sequence, minlength=2))
        low = np.array([0])
        high = np.array([len(offsets) - 1])
        bits, splits, children, bases = [], [], [], []
        num_nodes = zeros_before = ones_before = 0
        while low.size:
            split = np.searchsorted(offsets, (offsets[low] + offsets[high]) / 2).clip(
                low + 1, high - 1
            )
            zeros = offsets[split] - offsets[low]
            ones = offsets[high] - offsets[split]
            bit = sequence >= np.repeat(split, zeros + ones)
            ranks = _interleave(
                sizes_to_offsets(zeros)[:-1], sizes_to_offsets(ones)[:-1]
            )
            ranks += np.tile([zeros_before, ones_before], len(low))
            num_nodes += len(low)
            zeros_before = zeros_before + zeros.sum()
            ones_before = ones_before + ones.sum()

            # The next level stores all internal left children, then all internal right children.
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            internal = high - low > 1
            sizes = np.concatenate([zeros, ones])
            starts = (
                zeros_before + ones_before + sizes_to_offsets(sizes * internal)[:-1]
            )
            child = np.where(internal, num_nodes + np.cumsum(internal) - 1, -1)
            bits.append(bit)
            splits.append(split)
            children.append(_interleave(*np.split(child, 2)))
            bases.append(
                _interleave(*np.split(np.where(internal, starts, offsets[low]), 2))
                - ranks
            )
            sequence = np.concatenate([sequence.compress(~bit), sequence.compress(bit)])
            sequence = sequence[np.repeat(internal, sizes)]
            low = low[internal]
            high = high[internal]
        self._splits = np.concatenate(splits)
        self._children = np.concatenate(children)
        self._bases = np.concatenate(bases)
        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self.words))

    def extend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Run one backward search step (LF mapping).

        For each symbol, return the count of smaller symbols plus its rank at the given rows.
        """
        result = np.empty_like(rows)
        query_ids = np.arange(len(symbols))
        node = np.zeros_like(query_ids)
        while query_ids.size:
            bit = symbols >= self._splits[node]
            edge = 2 * node + bit
            word_idx = rows >> 6
            ones = self._ones_before.take(word_idx)
            ones += np.bitwise_count(
                self.words.take(word_idx) & _LOW_BITS.take(rows & 63)
            )
            rows = self._bases[edge] + np.where(bit, ones, rows - ones)
            node = self._children[edge]
            if (done := np.flatnonzero(node < 0)).size:
                result[:, query_ids[done]] = rows.take(done, axis=1)
                active = np.flatnonzero(node >= 0)
                query_ids = query_ids[active]
                symbols = symbols[active]
                node = node[active]
                rows = rows.take(active, axis=1)
        return result


_LOW_BITS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)
_FAN_OUT = 32
_SLOTS = np.arange(_FAN_OUT, dtype=np.uint8)


class _RangeMinTree:
    """A tree of block minima over non-negative values.

    Values are stored in the smallest dtype that fits, followed by a 0 sentinel.
    """

    def __init__(self, values: np.ndarray) -> None:
        downcast = values.astype(np.min_scalar_type(int(values.max()) + 1))
        self.values = np.pad(downcast, (0, _FAN_OUT - len(values) % _FAN_OUT))
        self._blocks = self.values.reshape(-1, _FAN_OUT)
        self._above = (
            _RangeMinTree(self._blocks.min(axis=1)) if len(self._blocks) > 1 else None
        )

    def next_below(self, starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the first index at or after each start whose value is below its limit.

        Limits must be at least 1.
        """
        block, slot = np.divmod(starts, _FAN_OUT)
        dtype = self.values.dtype
        limits = limits.clip(max=np.iinfo(dtype).max).astype(dtype)[:, None]
        hits = (self._blocks.take(block, axis=0) < limits) & (
            _SLOTS >= slot.astype(np.uint8)[:, None]
        )
        if (missed := np.flatnonzero(~hits.any(axis=1))).size:
            block[missed] = self._above.next_below(block[missed] + 1, limits[missed, 0])
            hits[missed] = self._blocks[block[missed]] < limits[missed]
        return block * _FAN_OUT + hits.argmax(axis=1)

    def any_below(
        self, starts: np.ndarray, stops: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each range contains a value below its limit. Ranges must be non-empty."""
        found = self.values[starts] < limits
        if (pending := np.flatnonzero(~found & (stops - starts > 1))).size:
            found[pending] = (
                self.next_below(starts[pending], limits[pending]) < stops[pending]
            )
        return found


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.stack([even, odd], axis=1).ravel()
