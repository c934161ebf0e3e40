"""Shuffle per-token data to token hash buckets as compressed packets.

One row per token would be several times the size of the text, so each block is split into one
packet per bucket. If there are too many buckets to keep packets large, the block is split by bucket
range instead, and each subsequent shuffle merges a range's packets and splits them more finely.
Counts are partially aggregated at each stage, so no task receives a frequent word's counts from
every block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from listinglake.llm.arrays import (
    sizes_to_offsets,
    mix64,
    pack,
    concat_ranges,
    run_bounds,
    stable_argsort,
    unpack,
    unpacked_size,
)
from listinglake.tasks import Batches, Columns, map_batches

PACKET_SCHEMA = "bucket int, packet binary"
_FAN_OUT = 256
_BUNDLE_BYTES = 4 << 20


@dataclass(frozen=True)
class Buckets:
    """Hash partitioning of tokens into ``count`` buckets, grouped into ranges of ``span``."""

    count: int
    span: int = 1

    def coarsest(self) -> Buckets:
        """Return the bucket ranges used for the first split of a block."""
        span = 1
        while span * _FAN_OUT < self.count:
            span *= _FAN_OUT
        return replace(self, span=span)

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the bucket range id of each token."""
        return (tokens.view(np.uint64) % self.count // self.span).view(np.int64)


@dataclass(frozen=True)
class Counts:
    """Counts of preceding states, with ``sizes`` entries per token in ascending state order."""

    tokens: np.ndarray
    sizes: np.ndarray
    states: np.ndarray
    counts: np.ndarray

    @classmethod
    def merged(cls, packets: Sequence[bytes]) -> Counts:
        """Deserialize the packets and sum their counts by token and state."""
        if len(packets) == 1:
            return cls(*unpack(packets[0]))
        empty = np.empty((4, 0), np.int64)
        tokens, sizes, states, counts = _concat_columns([empty, *map(unpack, packets)])
        codes, tokens = pd.factorize(tokens)
        stride = states.max(initial=0) + 1
        keys = np.repeat(codes * stride, sizes) + states
        order = stable_argsort(keys)
        starts = run_bounds(keys[order])[:-1]
        codes, states = np.divmod(keys[order[starts]], stride)
        return cls(
            tokens, np.bincount(codes), states, np.add.reduceat(counts[order], starts)
        )

    def packed(self) -> bytes:
        """Serialize the counts into a single packet."""
        return pack(self.tokens.view(np.uint64), self.sizes, self.states, self.counts)

    def split(self, buckets: Buckets) -> tuple[np.ndarray, list[bytes]]:
        """Return the ids of the non-empty bucket ranges and one packet for each."""
        range_ids, groups = _group_indices(buckets.of(self.tokens))
        starts, packets = sizes_to_offsets(self.sizes), []
        for indices in groups:
            sizes = self.sizes[indices]
            entries = concat_ranges(starts[indices], sizes)
            part = Counts(
                self.tokens[indices], sizes, self.states[entries], self.counts[entries]
            )
            packets.append(part.packed())
        return range_ids, packets


@dataclass(frozen=True)
class Occurrences:
    """Token occurrences to score, each with its document id, token and state."""

    doc_ids: np.ndarray
    tokens: np.ndarray
    states: np.ndarray

    @classmethod
    def merged(cls, packets: Sequence[bytes]) -> Occurrences:
        """Deserialize the packets and concatenate their occurrences."""
        parts = (
            (np.repeat(doc_ids, sizes), uniques[codes], states)
            for doc_ids, sizes, codes, uniques, states in map(unpack, packets)
        )
        return cls(*_concat_columns(parts))

    def split(self, buckets: Buckets) -> tuple[np.ndarray, list[bytes]]:
        """Return the ids of the non-empty bucket ranges and one packet for each."""
        range_ids, groups = _group_indices(buckets.of(self.tokens))
        packets = []
        for indices in groups:
            doc_ids = self.doc_ids[indices].view(np.uint64)
            runs = run_bounds(doc_ids)
            tokens = pd.factorize(self.tokens[indices].view(np.uint64))
            packets.append(
                pack(doc_ids[runs[:-1]], np.diff(runs), *tokens, self.states[indices])
            )
        return range_ids, packets


@dataclass(frozen=True)
class Histories:
    """Occurrences with more preceding context than their state covers, bucketed by token.

    ``words`` has a row of tokens, then one row per additional preceding word, padded with 0.
    ``notes`` has rows of integer metadata that are passed through unchanged.
    """

    states: np.ndarray
    words: np.ndarray
    notes: np.ndarray

    @classmethod
    def merged(cls, packets: Iterable[bytes]) -> Histories:
        """Deserialize the packets and concatenate their histories."""
        parts = (
            (
                states,
                words.reshape(-1, len(states)),
                np.reshape(metadata, (-1, len(states))),
            )
            for words, states, *metadata in map(unpack_values, packets)
        )
        return cls(*_concat_columns(parts))

    def keys(self) -> np.ndarray:
        """Return the partition key of each occurrence."""
        return self.words[0]

    def split(self, buckets: Buckets) -> tuple[np.ndarray, list[bytes]]:
        """Return the ids of the non-empty bucket ranges and one packet for each."""
        range_ids, groups = _group_indices(buckets.of(self.keys()))
        packets = []
        for indices in groups:
            words = self.words.take(indices, axis=1)
            metadata = self.notes.take(indices, axis=1)
            packets.append(
                pack_values(words, self.states[indices], *metadata.view(np.uint64))
            )
        return range_ids, packets


class BranchHistories(Histories):
    """Histories bucketed by their state and the word preceding that state."""

    def keys(self) -> np.ndarray:
        """Return the partition key of each occurrence."""
        return mix64(self.words[1].view(np.uint64) + self.states.view(np.uint64))


@dataclass(frozen=True)
class ProbabilityResponses:
    """Rows of ``probabilities`` with the requesting bucket and request id of each response."""

    askers: np.ndarray
    numbers: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def merged(cls, packets: Iterable[bytes]) -> ProbabilityResponses:
        """Deserialize the packets and concatenate their responses."""
        parts = (
            (
                requesters,
                request_ids,
                values.view(np.float64).reshape(-1, len(requesters)),
            )
            for values, requesters, request_ids in map(unpack_values, packets)
        )
        return cls(*_concat_columns(parts))

    def split(self, buckets: Buckets) -> tuple[np.ndarray, list[bytes]]:
        """Return the ids of the non-empty bucket ranges and one packet for each."""
        range_ids, groups = _group_indices(buckets.of(self.askers))
        packets = []
        for indices in groups:
            values = self.probabilities.take(indices, axis=1)
            packets.append(
                pack_values(values, self.askers[indices], self.numbers[indices])
            )
        return range_ids, packets


_PacketType = type[Counts | Occurrences | Histories | ProbabilityResponses]


def pack_values(values: np.ndarray, *int_arrays: np.ndarray) -> bytes:
    """Dictionary-encode 64-bit ``values`` and pack them with ``int_arrays``.

    The dictionary would not compress, so it is appended as raw bytes.
    """
    codes, uniques = pd.factorize(values.ravel().view(np.int64))
    return (
        pack(codes, *int_arrays)
        + np.append(uniques, len(uniques)).astype("<i8").tobytes()
    )


def unpack_values(packet: bytes) -> list[np.ndarray]:
    """Return the arrays passed to ``pack_values``, flattened and reinterpreted as int64."""
    count = int.from_bytes(packet[-8:], "little")
    start = len(packet) - 8 * (count + 1)
    codes, *int_arrays = unpack(packet[:start])
    return [np.frombuffer(packet[start:-8], "<i8")[codes], *int_arrays]


def split_into_buckets(
    packets: DataFrame, kind: _PacketType, buckets: Buckets
) -> DataFrame:
    """Shuffle and split ``packets`` from the ranges in ``buckets`` down to single buckets."""
    while buckets.span > 1:
        buckets = replace(buckets, span=buckets.span // _FAN_OUT)
        packets = map_batches(
            partition_by_bucket(packets), _split_again, PACKET_SCHEMA, kind, buckets
        )
    return packets


def partition_by_bucket(packets: DataFrame) -> DataFrame:
    """Rebalance and sort packets by bucket, letting data size determine the partition count."""
    return packets.hint("rebalance", "bucket").sortWithinPartitions("bucket")


def iter_bucket_bundles(
    batches: Batches,
) -> Iterator[tuple[int, Iterator[list[bytes]]]]:
    """Yield each bucket of a sorted partition with its packets in size-bounded lists."""
    rows = (
        (bucket.as_py(), packet.as_py())
        for batch in batches
        for bucket, packet in zip(batch["bucket"], batch["packet"], strict=True)
    )
    for bucket, bucket_rows in groupby(rows, itemgetter(0)):
        yield bucket, _bundle_packets(packet for _, packet in bucket_rows)


def _bundle_packets(packets: Iterable[bytes]) -> Iterator[list[bytes]]:
    bundle, size = [], 0
    for packet in packets:
        if size >= _BUNDLE_BYTES:
            yield bundle
            bundle, size = [], 0
        bundle.append(packet)
        size += unpacked_size(packet)
    yield bundle


def _split_again(batches: Batches, kind: _PacketType, buckets: Buckets) -> Columns:
    for _, bundles in iter_bucket_bundles(batches):
        for bundle in bundles:
            yield kind.merged(bundle).split(buckets)


def _group_indices(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    order = stable_argsort(keys)
    bounds = run_bounds(keys[order])
    return keys[order[bounds[:-1]]], [
        order[start:stop] for start, stop in pairwise(bounds)
    ]


def _concat_columns(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(column, axis=-1) for column in zip(*parts, strict=True)]
