"""Detect benchmark contamination in training documents using suffix arrays of the training text.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every suffix of every benchmark item. The search never shuffles the training text. The benchmark
is broadcast in size-bounded blocks, each of which requires one pass over the documents.

Words are runs of ASCII letters, digits and non-ASCII characters, compared exactly after lowercasing
A to Z. Null text in either table is treated as empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    sizes_to_group_ids,
    concat_ranges,
)
from listinglake.llm.corpus import BLOCK_BYTES, rebatch_by_size, select_id_and_text
from listinglake.llm.suffix_array import search_suffixes, build_suffix_array
from listinglake.llm.words import split_words
from listinglake.runtime import materialize
from listinglake.tasks import Batches, Columns, map_batches

_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report each document's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter; items
    without words are ignored. The result has ``doc_id``, ``n_words``, ``n_hit`` (words covered by
    any match), the distinct ``item_ids``, the ``longest_match`` in words among those matches, and
    ``spans``: the half-open word ranges (``start``, ``end``, ``item_id``) covered by each item.

    Rows with the same ``doc_id``, including null, are merged into one row with all their spans.
    Items with the same ``item_id`` count as one. An empty benchmark flags no documents.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        "doc_id long, n_words long, longest_match long,"
        f" spans array<struct<start: long, end: long, item_id: {id_type}>>"
    )
    return (
        _search_corpus(docs, benchmark, block_bytes, _report_documents, schema, window)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.max("longest_match").alias("longest_match"),
            F.sort_array(F.flatten(F.collect_set("spans"))).alias("spans"),
        )
        .select(
            "doc_id",
            "n_words",
            _count_covered_words(F.col("spans")).alias("n_hit"),
            F.sort_array(F.array_distinct("spans.item_id")).alias("item_ids"),
            "longest_match",
            "spans",
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` has no benchmark match, keeping all columns."""
    flagged = materialize(
        find_contamination(docs, benchmark, window).where("n_hit > 0")[["doc_id"]]
    )
    return docs.join(flagged, docs["doc_id"].eqNullSafe(flagged["doc_id"]), "left_anti")


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest exact match across all shards for every suffix of every benchmark item.

    The result has ``item_id``, ``item_start``, ``length``, ``doc_id`` and ``doc_start``, with
    offsets and lengths in words. Ties are broken by lowest ``doc_id``, then earliest position.
    Suffixes whose first word is not in any document are omitted; documents with a null id are
    skipped.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        f"item_id {id_type}, item_start long, length long, doc_id long, doc_start long"
    )
    return (
        _search_corpus(
            docs.where("doc_id IS NOT NULL"),
            benchmark,
            block_bytes,
            _report_suffixes,
            schema,
        )
        .groupBy("item_id", "item_start")
        .agg(
            F.min(F.struct(-F.col("length"), "length", "doc_id", "doc_start")).alias(
                "best"
            )
        )
        .select("item_id", "item_start", "best.length", "best.doc_id", "best.doc_start")
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Benchmark items as one dictionary-encoded text; ``sizes`` include each item's terminator."""

    ids: pa.Array
    vocabulary: pa.Array
    text: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _BenchmarkBlock:
        words = split_words(table["text"].combine_chunks(), _WORD_BYTES)
        encoded = words.strings().dictionary_encode()
        text = np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], 0)
        return cls(
            table["item_id"].combine_chunks(),
            encoded.dictionary,
            text,
            words.counts + 1,
        )


class _Shard:
    """Documents and their suffix array. Out-of-vocabulary words end a match, so they map to 0."""

    def __init__(self, texts: pa.Array, items: _BenchmarkBlock) -> None:
        words = split_words(texts, _WORD_BYTES)
        symbols = (
            pc.index_in(words.strings(), items.vocabulary).fill_null(-1).to_numpy() + 1
        )
        self.text = np.insert(symbols, words.bounds[1:], 0)
        self.bounds = sizes_to_offsets(words.counts + 1)
        self.order = build_suffix_array(self.text)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position in the shard to a document index and an offset within that document."""
        doc_idx = np.searchsorted(self.bounds, positions, "right") - 1
        return doc_idx, positions - self.bounds[doc_idx]


def _search_corpus(
    docs: DataFrame,
    benchmark: DataFrame,
    block_bytes: int,
    report_fn: Callable[..., Columns],
    schema: str,
    *args: object,
) -> DataFrame:
    block_results = [
        map_batches(
            select_id_and_text(docs), report_fn, schema, items, block_bytes, *args
        )
        for items in _broadcast_blocks(benchmark, block_bytes)
    ]
    return reduce(DataFrame.union, block_results)


def _broadcast_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    items = benchmark.select("item_id", F.col("text").cast("string")).where(
        "text != ''"
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(n_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock.of(block.distinct().toArrow())
        )


def _report_documents(
    batches: Batches, block: Broadcast, size: int, window: int
) -> Columns:
    items = block.value
    item_idx = sizes_to_group_ids(items.sizes)
    min_lengths = np.full(len(items.text), window)
    min_lengths[sizes_to_offsets(items.sizes)[:-1]] = np.minimum(
        items.sizes - 1, window
    )
    for batch in rebatch_by_size(batches, size):
        shard = _Shard(batch["text"], items)
        text_len = len(shard.text)
        hits = [np.empty(0, np.int64)]
        longest = np.zeros(text_len, np.int64)
        for length, starts, low, high in search_suffixes(
            shard.text, shard.order, items.text
        ):
            is_ngram = min_lengths[starts] == length
            # Identical n-grams share a suffix array range, so deduplicate them per item.
            keys, first = np.unique(
                item_idx[starts[is_ngram]] * text_len + low[is_ngram], True
            )
            sizes = (high - low)[is_ngram][first]
            positions = shard.order[concat_ranges(keys % text_len, sizes)]
            hits.append(np.repeat(keys - keys % text_len, sizes) + positions)
            long_enough = min_lengths[starts] <= length
            rows, first = np.unique(low[long_enough], True)
            longest[
                shard.order[concat_ranges(rows, (high - low)[long_enough][first])]
            ] = length
        spans = _merge_match_spans(
            *np.divmod(np.sort(np.concatenate(hits)), text_len), shard, items, window
        )
        longest = np.maximum.reduceat(longest, shard.bounds[:-1])
        yield batch["doc_id"], np.diff(shard.bounds) - 1, longest, spans


def _merge_match_spans(
    item_idx: np.ndarray,
    pos: np.ndarray,
    shard: _Shard,
    items: _BenchmarkBlock,
    window: int,
) -> pa.Array:
    """Merge each item's overlapping or adjacent matches into spans, grouped by document."""
    end = pos + np.minimum(items.sizes[item_idx] - 1, window)
    is_start = run_start_mask(item_idx)
    is_start[1:] |= pos[1:] > end[:-1]
    item_idx = item_idx[is_start]
    pos = pos[is_start]
    end = end[np.roll(is_start, -1)]
    order = np.argsort(pos)
    doc_idx, start = shard.locate(pos[order])
    columns = [start, start + (end - pos)[order], items.ids.take(item_idx[order])]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "item_id"])
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_idx, np.arange(len(shard.bounds))), spans
    )


def _report_suffixes(batches: Batches, block: Broadcast, size: int) -> Columns:
    items = block.value
    item_idx = sizes_to_group_ids(items.sizes)
    item_start = concat_ranges(0, items.sizes)
    for batch in rebatch_by_size(batches, size):
        batch = batch.sort_by("doc_id")
        shard = _Shard(batch["text"], items)
        lengths, positions = np.zeros((2, len(items.text)), np.int64)
        for length, starts, low, high in search_suffixes(
            shard.text, shard.order, items.text
        ):
            rows, first, inverse = np.unique(low, True, True)
            sizes = (high - low)[first]
            earliest = np.minimum.reduceat(
                shard.order[concat_ranges(rows, sizes)], sizes_to_offsets(sizes)[:-1]
            )
            lengths[starts], positions[starts] = length, earliest[inverse]
        matched = np.flatnonzero(lengths)
        doc_idx, start = shard.locate(positions[matched])
        item_ids = items.ids.take(item_idx[matched])
        doc_ids = batch["doc_id"].take(doc_idx)
        yield item_ids, item_start[matched], lengths[matched], doc_ids, start


def _count_covered_words(spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        n_covered = acc["words"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(n_covered.alias("words"), max_end.alias("reach"))

    return F.aggregate(spans, F.expr("struct(0L AS words, 0L AS reach)"), add_span)[
        "words"
    ]
