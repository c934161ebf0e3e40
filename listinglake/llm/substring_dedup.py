"""Remove long passages that already appear in an earlier document, using one FM-index per shard.

Streaming every document through every shard would be quadratic, so text is sharded by content:

1. Each window gets an *anchor* (a minimizer): the minimum hash of the shorter word n-grams inside
   it. Identical windows have the same anchor, and about 16 consecutive windows share one. Only
   anchors are shuffled.
2. Text around an anchor shared by several documents is routed to the shard of the earliest one.
   All anchors of a duplicate map to its original, so it is shuffled as a single passage. Other
   text is not sent to any shard.
3. Each shard builds an FM-index, queries it with its passages, and emits the intervals whose
   matching statistics reach the threshold. Words are compared exactly; hashes only assign shards.

A hot anchor, shared by very many documents, is salted across several shards. Windows with no match
there are searched again, each as its own anchor, until all are resolved.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglake.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    sizes_to_group_ids,
    concat_ranges,
    run_bounds,
)
from listinglake.llm.corpus import rebatch_by_size, select_id_and_text, workspace
from listinglake.llm.expressions import let
from listinglake.llm.fm_index import FmIndex
from listinglake.llm.words import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    Words,
    split_words,
    window_hashes,
    window_minima,
)
from listinglake.operators.joins import join_salted
from listinglake.runtime import materialize
from listinglake.tasks import Batches, Columns, map_batches

# A long source document is spread across shards in chunks of this many words.
_STRETCH_WORDS = 2048
# Passages are searched in lockstep, in vectorized lanes of this many windows.
_LANE_WINDOWS = 128
_ANCHOR_BLOCK_BYTES = 1 << 19


def find_repeated_spans(
    docs: DataFrame, window: int = 50, crowd: int = 200
) -> DataFrame:
    """Return the maximal half-open ranges (``doc_id``, ``start``, ``end``) of repeated words.

    A word is repeated if it lies within ``window`` consecutive words that also appear in a document
    with a smaller id. Repeats within one document are ignored. ``crowd`` is the approximate maximum
    number of documents per anchor in one shard; it limits shard size without affecting the result.
    """
    if window < 1 or crowd < 4:
        raise ValueError("window must be 1 at least, and crowd 4")
    segments = (
        select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .withColumn("start", F.lit(0))
    )
    ngram_size, span_dfs = max(1, 2 * window // 5), []
    with workspace(docs.sparkSession) as keep:
        while not span_dfs or not segments.isEmpty():
            passages = _route_passages(segments, window, ngram_size, crowd)
            shards = passages.repartition("shard").sortWithinPartitions(
                "shard", "doc_id"
            )
            schema = "doc_id long, start int, end int, text string"
            results = materialize(map_batches(shards, _search_shards, schema, window))
            span_dfs.append(results.where("text IS NULL").drop("text"))
            segments = results.where("text IS NOT NULL").select(
                "doc_id", "text", "start"
            )
            ngram_size = window
        return keep(_merge_spans(reduce(DataFrame.union, span_dfs)))


def strip_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with the ``find_repeated_spans`` ranges removed.

    ``spans`` lists the removed ranges and ``n_removed`` counts their words. Each word is removed
    with its trailing whitespace. Everything else is unchanged, so null text stays null and a full
    duplicate becomes blank. Among identical texts, the smallest id keeps its words. Rows with a
    null id are neither modified nor matched against. Rows that share an id are treated as one
    document: spans found in any of them are removed from all of them.
    """
    spans = F.coalesce("spans", F.array())
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    return (
        docs.select("doc_id", "text")
        .join(_spans_by_document(docs, window), "doc_id", "left")
        .select(
            "doc_id",
            _remove_spans(F.col("text"), F.col("spans")).alias("text"),
            n_removed.alias("n_removed"),
            spans.alias("spans"),
        )
    )


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return ``docs`` with text as in ``strip_repeated_spans``, dropping fully duplicated rows."""
    spans_df = _spans_by_document(docs, window)
    text = _remove_spans(docs["text"], spans_df["spans"])
    is_unchanged = spans_df["spans"].isNull()
    deduped = let(
        text, lambda col: F.when(is_unchanged | col.rlike(WORD_PATTERN), F.array(col))
    )
    return (
        docs.join(spans_df, docs["doc_id"] == spans_df["doc_id"], "left")
        .select(F.struct(docs["*"]).alias("row"), F.explode(deduped).alias("kept"))
        .select(F.col("row").withField("text", F.col("kept")).alias("row"))
        .select("row.*")
    )


def _route_passages(
    segments: DataFrame, window: int, ngram_size: int, crowd: int
) -> DataFrame:
    """Extract the passages around shared anchors and assign each to a shard."""
    schema = "anchor long, doc_id long, start int, first int, last int"
    runs = materialize(map_batches(segments, _anchor_runs, schema, window, ngram_size))
    shared_anchors = (
        runs.groupBy("anchor", "doc_id")
        .agg(F.min(F.col("start") + F.col("first")).alias("place"))
        .groupBy("anchor")
        .agg(
            F.count("*").alias("holders"),
            F.expr(
                f"xxhash64(min(doc_id), min_by(place, doc_id) DIV {_STRETCH_WORDS}) AS home"
            ),
        )
        .where("holders > 1")
    )
    # Round up to a power of two so adjacent anchors with similar document counts are salted alike.
    n_salts = F.pow(2, F.ceil(F.log2(F.ceil(F.col("holders") / crowd)))).cast("long")
    shard = F.xxhash64("home", n_salts, F.pmod(F.xxhash64("doc_id", n_salts), n_salts))
    route = F.struct(
        shard.alias("shard"), "first", "last", (n_salts > 1).alias("crowded")
    )
    routes = (
        join_salted(runs, shared_anchors, ["anchor"], "holders")
        .groupBy("doc_id", "start")
        .agg(F.collect_list(route).alias("routes"))
    )
    schema = "shard long, doc_id long, start int, crowded boolean, text string"
    routes = materialize(routes).hint("shuffle_hash")
    return map_batches(
        segments.join(routes, ["doc_id", "start"]), _cut_passages, schema, window
    )


def _anchor_runs(batches: Batches, window: int, ngram_size: int) -> Columns:
    """Yield each segment's runs of windows, from ``first`` to ``last``, that share an anchor."""
    for batch in rebatch_by_size(batches, _ANCHOR_BLOCK_BYTES):
        words = split_words(batch["text"])
        anchors = window_minima(
            window_hashes(words.hashes(), ngram_size), window - ngram_size + 1
        )
        n_windows = np.maximum(words.counts - window + 1, 0)
        row_idx = sizes_to_group_ids(n_windows)
        positions = concat_ranges(words.bounds[:-1], n_windows)
        anchors = anchors[positions].view(np.int64)
        bounds = run_bounds(anchors, row_idx)
        row_idx = row_idx[bounds[:-1]]
        first = positions[bounds[:-1]] - words.bounds[row_idx]
        doc_ids = batch["doc_id"].take(row_idx)
        starts = batch["start"].take(row_idx)
        yield anchors[bounds[:-1]], doc_ids, starts, first, first + np.diff(bounds) - 1


def _cut_passages(batches: Batches, window: int) -> Columns:
    """Merge a segment's overlapping runs that go to the same shard, and extract their text."""
    for batch in rebatch_by_size(batches):
        words = split_words(batch["text"])
        row_idx = sizes_to_group_ids(pc.list_value_length(batch["routes"]).to_numpy())
        fields = [
            field.to_numpy(False) for field in batch["routes"].flatten().flatten()
        ]
        order = np.lexsort((fields[1], fields[0], row_idx))
        # Drop out-of-range routes, which belong to a longer text with the same id.
        order = order[(fields[2] + window <= words.counts[row_idx])[order]]
        row_idx, (shard, first, last, is_salted) = row_idx[order], (
            field[order] for field in fields
        )
        group_starts = run_start_mask(row_idx, shard)
        group_starts[1:] |= first[1:] > last[:-1] + window
        group_starts = np.flatnonzero(group_starts)
        row_idx = row_idx[group_starts]
        first = first[group_starts]
        end = np.maximum.reduceat(last, group_starts) + window
        texts = words.passages(
            words.bounds[row_idx] + first, words.bounds[row_idx] + end
        )
        start = batch["start"].to_numpy()[row_idx] + first
        yield shard[group_starts], batch["doc_id"].take(row_idx), start, is_salted[
            group_starts
        ], texts


def _search_shards(batches: Batches, window: int) -> Columns:
    """Yield matched intervals with null text, and unresolved intervals with their text."""
    for batch in rebatch_by_size(batches, keys=["shard"]):
        words = split_words(batch["text"])
        n_windows = words.counts - window + 1
        row_idx = sizes_to_group_ids(n_windows)
        positions = concat_ranges(words.bounds[:-1], n_windows)
        matched = _matching_statistics(batch, words, window)[positions] >= window
        bounds = run_bounds(row_idx, matched)
        row_idx, matched = row_idx[bounds[:-1]], matched[bounds[:-1]]
        first = positions[bounds[:-1]]
        end = positions[bounds[1:] - 1] + window
        offset = (batch["start"].to_numpy() - words.bounds[:-1])[row_idx]
        columns = batch["doc_id"].to_numpy()[row_idx], first + offset, end + offset
        yield *(column[matched] for column in columns), pa.nulls(
            matched.sum(), pa.string()
        )
        unresolved = ~matched & batch["crowded"].to_numpy(False)[row_idx]
        texts = words.passages(first[unresolved], end[unresolved])
        yield *(column[unresolved] for column in columns), texts


def _matching_statistics(
    batch: pa.RecordBatch, words: Words, window: int
) -> np.ndarray:
    """Return each word's longest match length in earlier documents, exact to at least ``window``."""
    _, doc_rank = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
    shard_bounds = run_bounds(batch["shard"].to_numpy())
    min_rank = np.repeat(doc_rank[shard_bounds[:-1]], np.diff(shard_bounds))
    max_rank = np.repeat(doc_rank[shard_bounds[1:] - 1], np.diff(shard_bounds))
    # Deduplicate passages per shard, and skip its last document, which is never a match source.
    text_codes = batch["text"].dictionary_encode().indices.to_numpy()
    _, sources = np.unique(
        sizes_to_group_ids(np.diff(shard_bounds)) * len(batch) + text_codes,
        return_index=True,
    )
    sources = sources[doc_rank[sources] < max_rank[sources]]
    statistics = np.zeros(words.bounds[-1], np.int64)
    if not sources.size:
        return statistics

    codes = words.strings().dictionary_encode().indices.to_numpy()
    sizes = words.counts[sources]
    indexed_codes = codes[concat_ranges(words.bounds[sources], sizes)]
    in_index = np.bincount(indexed_codes, minlength=codes.max() + 1) > 0
    code_to_symbol = np.where(in_index, np.cumsum(in_index), len(in_index) + 1).astype(
        np.int32
    )
    text = np.insert(code_to_symbol[indexed_codes], np.cumsum(sizes), 0)
    index = FmIndex(text, np.repeat(doc_rank[sources], sizes + 1))

    n_lanes = (doc_rank > min_rank) * ((words.counts - window) // _LANE_WINDOWS + 1)
    row_idx = sizes_to_group_ids(n_lanes)
    starts = words.bounds[row_idx] + concat_ranges(0, n_lanes) * _LANE_WINDOWS
    sizes = np.minimum(words.bounds[row_idx + 1] - starts, _LANE_WINDOWS + window - 1)
    positions = concat_ranges(starts, sizes)
    symbols = code_to_symbol[codes[positions]]
    lengths = index.matching_statistics(
        symbols, sizes_to_offsets(sizes), doc_rank[row_idx]
    )
    np.maximum.at(statistics, positions, lengths)
    return statistics


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("island", F.count_if("opens").over(window_spec))
        .groupBy("doc_id", "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def _spans_by_document(docs: DataFrame, window: int) -> DataFrame:
    """Collect spans per document, with a hash join hint so the text side is streamed, not sorted."""
    spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    return (
        find_repeated_spans(docs, window)
        .groupBy("doc_id")
        .agg(spans)
        .hint("shuffle_hash")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        remaining = F.zip_with(
            starts,
            ends,
            lambda a, b: F.slice(words, a + 1, F.greatest(b - a, F.lit(0))),
        )
        return F.array_join(F.flatten(remaining), "")

    indent = F.regexp_extract(text, f"^[{WHITESPACE_CHARS}]*", 0)
    words = F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0)
    return F.when(spans.isNull(), text).otherwise(
        F.concat(indent, let(words, join_remaining_words))
    )
