"""The array structures that tasks build, each against its plain definition."""

from __future__ import annotations

import math
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listinglake.llm.arrays import sizes_to_offsets, pack, stable_argsort, unpack
from listinglake.llm.bpe import Merges
from listinglake.llm.corpus import rebatch_by_size
from listinglake.llm.elias_fano import EliasFano, encode_ascending
from listinglake.llm.fm_index import FmIndex, WaveletTree
from listinglake.llm.suffix_array import build_lcp_array, build_suffix_array
from listinglake.llm.words import split_words, window_hashes, window_minima
from tests.llm.support import words_of

no_deadline = settings(deadline=None, database=None)
passages = st.lists(st.lists(st.integers(1, 4), max_size=40), min_size=1, max_size=6)


@no_deadline
@given(st.lists(st.none() | st.text("ab \n\x00\x1cé", max_size=90)))
def test_words_are_found_and_hashed_by_their_bytes(texts):
    texts = [*texts, "z" * 70, "z" * 71 + " " + "z" * 70]
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@no_deadline
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 12))
def test_sliding_windows(values, size):
    array = np.array(values, np.uint64)
    windows = [tuple(values[at : at + size]) for at in range(len(values) - size + 1)]
    assert window_minima(array, size).tolist() == [min(window) for window in windows]
    hashes = window_hashes(array, size).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


@no_deadline
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 5)))
def test_packing_and_ordering(values):
    array = np.array(values, np.int64)
    assert [part.tolist() for part in unpack(pack(array, array[:1]))] == [
        values,
        values[:1],
    ]
    assert stable_argsort(array).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )


def test_blocks_keep_groups_whole_across_batches():
    keys = [number // 7 for number in range(100)]
    table = pa.table({"key": keys, "text": ["x" * 10] * 100})
    cut = [
        block["key"].to_pylist()
        for block in rebatch_by_size(table.to_batches(9), 300, ["key"])
    ]
    assert sum(cut, []) == keys
    assert sum(len(set(block)) for block in cut) == len(set(keys))
    assert max(map(len, cut)) <= 14


@no_deadline
@given(passages)
def test_suffixes_are_sorted_and_compared(parts):
    text = np.array([symbol for part in parts for symbol in (*part, 0)])
    distinct_ends = [
        symbol or at - len(text) for at, symbol in enumerate(text.tolist())
    ]
    order = sorted(range(len(text)), key=lambda at: distinct_ends[at:])
    assert build_suffix_array(text).tolist() == order
    pairs = zip(order, order[1:], strict=False)
    shared = [
        len(commonprefix([distinct_ends[a:], distinct_ends[b:]])) for a, b in pairs
    ]
    assert build_lcp_array(text, np.array(order)).tolist() == [0, *shared]


@no_deadline
@given(
    passages,
    st.lists(st.tuples(st.lists(st.integers(1, 5), max_size=30), st.integers(0, 7))),
)
def test_matching_statistics_see_only_earlier_documents(parts, streamed):
    parts = [*parts, [1, 2, 3, 4]]
    streamed = [*streamed, *((part, number + 1) for number, part in enumerate(parts))]
    text = np.array([symbol for part in parts for symbol in (*part, 0)])
    index = FmIndex(
        text, np.repeat(np.arange(len(parts)), [len(part) + 1 for part in parts])
    )
    found = index.matching_statistics(
        np.array([symbol for pattern, _ in streamed for symbol in pattern]),
        sizes_to_offsets(np.array([len(pattern) for pattern, _ in streamed])),
        np.array([reader for _, reader in streamed]),
    )
    expected = []
    for pattern, reader in streamed:
        earlier = b"\0".join(map(bytes, parts[:reader]))
        for start in range(len(pattern)):
            rest = bytes(pattern[start:])
            expected.append(
                max(size for size in range(len(rest) + 1) if rest[:size] in earlier)
            )
    assert found.tolist() == expected


def test_a_wavelet_tree_ranks_in_little_more_than_the_entropy():
    generator = np.random.default_rng(1)
    _, sequence, counts = np.unique(generator.zipf(1.4, 20_000), False, True, True)
    tree = WaveletTree(sequence)
    symbols = generator.choice(sequence, 200)
    rows = generator.integers(0, 20_001, (2, 200))
    for symbol, places, ranks in zip(
        symbols, rows.T, tree.extend(symbols, rows).T, strict=True
    ):
        smaller = (sequence < symbol).sum()
        assert ranks.tolist() == [
            smaller + (sequence[:place] == symbol).sum() for place in places
        ]
    entropy = -(counts * np.log2(counts / 20_000)).sum()
    assert tree.words.nbytes * 8 < entropy + 20_000


@no_deadline
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), min_size=1))
def test_elias_fano_restores_and_searches_any_ascending_values(values):
    array = np.sort(np.array(values, np.int64))
    code = EliasFano(encode_ascending(array) + b"what follows")
    assert code.select(np.arange(len(code))).tolist() == array.tolist()
    assert code.count_below(array).tolist() == np.searchsorted(array, array).tolist()
    assert (
        code.count_below(array, True).tolist()
        == np.searchsorted(array, array, "right").tolist()
    )


def test_elias_fano_takes_near_minimal_space():
    sizes = np.random.default_rng(2).integers(1, 2000, 50_000)
    sizes[777] = 10_000_000
    bounds = sizes_to_offsets(sizes)
    code = EliasFano(encode_ascending(bounds))
    assert code.size * 8 / len(bounds) < math.log2(sizes.mean()) + 2.2
    assert (code.select(np.arange(len(bounds))) == bounds).all()


@pytest.mark.parametrize("copies", [1, 100])
def test_the_leftmost_pair_of_the_lowest_rank_merges_first(copies):
    a, b, aa, ab, aab = range(5)
    merges = Merges([(a, a, aa), (a, b, ab), (aa, b, aab)])
    symbols = [a, a, a, b, a, a, b, a, a]
    sizes = [4, 3, 0, 1, 1]
    merged = merges.apply(np.array(symbols * copies), np.array(sizes * copies))
    assert merged[merged >= 0].tolist() == [aa, ab, aab, a, a] * copies
