"""Suffix array construction and search over one shard's words.

A text is an array of positive integer symbols, with a 0 sentinel terminating each passage.
Sentinels never compare equal, so matches cannot cross passage boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from listinglake.llm.arrays import run_start_mask, stable_argsort


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order, using prefix doubling on rows still tied."""
    suffix_array = stable_argsort(text)
    rank = np.empty(len(text), np.int64)
    rows = np.arange(len(text))
    suffixes = suffix_array
    keys = text[suffix_array]
    is_group_start = run_start_mask(keys) | (keys == 0)
    prefix_len = 1
    while rows.size:
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * len(text) + rank[suffixes + prefix_len]
        key_order = stable_argsort(keys)
        suffix_array[rows] = suffixes = suffixes[key_order]
        is_group_start = run_start_mask(keys[key_order])
        prefix_len *= 2
    return suffix_array


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Only adjacent suffixes preceded by different symbols are compared. Every other match ends where
    the previous text position's match ends (Karkkainen, Manzini and Puglisi, CPM 2009).
    """
    preceding = text[suffix_array - 1]
    rows = np.flatnonzero(run_start_mask(preceding) | (preceding == 0))[1:]
    starts = suffix_array[rows]
    prev_starts = suffix_array[rows - 1]
    match_ends = np.arange(len(text))
    n_compared = 0
    while starts.size:
        offsets = np.arange(n_compared, 2 * n_compared + 1)
        symbols = text.take(starts[:, None] + offsets, mode="clip")
        mismatch = (
            symbols != text.take(prev_starts[:, None] + offsets, mode="clip")
        ) | (symbols == 0)
        ended = mismatch.any(axis=1)
        match_ends[starts[ended]] += n_compared + mismatch[ended].argmax(axis=1)
        starts = starts[~ended]
        prev_starts = prev_starts[~ended]
        n_compared = 2 * n_compared + 1
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def search_suffixes(
    text: np.ndarray, suffix_array: np.ndarray, patterns: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Binary-search every suffix of ``patterns``, encoded like ``text``, one symbol at a time.

    Yields each match length from 1 up, the start positions in ``patterns`` that still match, and
    for each position the half-open range of matching rows in ``suffix_array``.
    """
    starts = np.flatnonzero(patterns)
    low = np.zeros_like(starts)
    high = np.full_like(starts, len(text))
    length = 0
    while starts.size:
        symbols = patterns[starts + length]
        low = _lower_bound(text[length:], suffix_array, low, high, symbols)
        high = _lower_bound(text[length:], suffix_array, low, high, symbols + 1)
        found = (low < high) & (symbols > 0)
        starts = starts[found]
        low = low[found]
        high = high[found]
        length = length + 1
        yield length, starts, low, high


def _lower_bound(
    text: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    symbols: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while active.size:
        mid = (low[active] + high[active]) >> 1
        is_less = text[suffix_array[mid]] < symbols[active]
        low[active[is_less]] = mid[is_less] + 1
        high[active[~is_less]] = mid[~is_less]
        active = active[low[active] < high[active]]
    return low
