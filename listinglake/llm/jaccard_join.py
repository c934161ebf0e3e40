"""Near-duplicate detection by Jaccard similarity of word shingles, using a chosen-path join.

1. Documents with the same word sequence are exact duplicates. Only the smallest id of each group
   enters the join.
2. ``chosen_path`` assigns similar sets to the same buckets, shuffling only ids and hashes.
3. Buckets with the same minimum id are merged into a *cell*, so a text is shuffled once for all
   runs that produce that cell. Large cells are split into blocks, and each pair of blocks forms a
   *tile* of bounded size. A task computes a tile's exact all-pairs similarities by multiplying
   incidence matrices.

Each similar pair is a *link*. A pair is counted only in the first cell that contains both
documents, so links can be counted without materializing them. Within a group of distinct near
duplicates the work is quadratic, like the number of links, but it is evenly distributed and the
output is not quadratic.

Words are not normalized. A text shorter than the shingle width produces one shingle. A null or
blank text has no shingles and no links. Rows with the same id are deduplicated to one of their
texts, and rows with a null id are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    mix64,
    sizes_to_group_ids,
    concat_ranges,
    run_bounds,
)
from listinglake.llm.chosen_path import (
    SAMPLED_TOKENS,
    ChosenPathPlan,
    build_leaf_buckets,
)
from listinglake.llm.corpus import rebatch_by_size, select_id_and_text, workspace
from listinglake.llm.words import split_words, window_hashes
from listinglake.operators.components import connected_components
from listinglake.operators.joins import SkewedKeys, join_salted
from listinglake.runtime import materialize
from listinglake.tasks import Batches, Columns, map_batches

_TILE_KEYS = ("home", "low", "high")
_SKETCH_BLOCK_BYTES = 1 << 19
_MATRIX_CELLS = 1 << 22
# Minimum weight of a document, in shingles, when sizing blocks.
_MIN_WEIGHT = 512
_MULTIPLIERS = (
    mix64(np.arange(1, SAMPLED_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


@dataclass(frozen=True)
class JoinOptions:
    """Options for the Jaccard similarity join.

    Two documents are linked when their sets of ``shingle_words``-word shingles have a similarity
    of at least ``threshold``. A pair exactly at the threshold is found with probability at least
    ``recall``, which rises with similarity. Buckets of up to ``bucket_size`` sets are not split.
    A block holds about ``block_size`` short documents, or fewer long ones.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    bucket_size: int = 250
    block_size: int = 256


def near_duplicate_classes(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, ``n_links`` and ``representative``.

    A class is a connected component of the similarity graph, identified by its smallest id.
    ``n_links`` counts the other documents that meet the threshold, including exact duplicates.
    The representative is the smallest id with the same word sequence.
    """
    with workspace(docs.sparkSession) as persist_result:
        members, groups = _group_exact_duplicates(docs, options)
        shingle_sets = groups.where("size > 0")
        schema = "doc_id long, root long, n_links long"
        links = materialize(
            _brute_force_join(docs, shingle_sets, options, _count_links, schema)
        )
        components = connected_components(links.selectExpr("doc_id AS a", "root AS b"))
        component_stats = components.groupBy("component").agg(
            F.min("node").alias("class_id"), F.count("*").alias("nodes")
        )
        classes = join_salted(
            components, component_stats, ["component"], "nodes"
        ).selectExpr("node AS doc_id", "class_id")
        degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        digest_classes = shingle_sets.join(
            degrees.join(classes, "doc_id"), "doc_id", "left"
        ).selectExpr(
            "digest",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "doc_id AS representative",
        )
        skewed_digests = SkewedKeys(groups, ["digest"], "copies")
        return persist_result(
            skewed_digests.join(members, digest_classes, ["digest"], "left").selectExpr(
                "doc_id",
                "coalesce(class_id, doc_id) AS class_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(representative, doc_id) AS representative",
            )
        )


def similar_pairs(docs: DataFrame, options: JoinOptions = JoinOptions()) -> DataFrame:
    """Return each similar pair of representatives once: ``doc_id`` < ``other_id``, ``jaccard``."""
    with workspace(docs.sparkSession) as persist_result:
        _, groups = _group_exact_duplicates(docs, options)
        schema = "doc_id long, other_id long, jaccard double"
        return persist_result(
            _brute_force_join(
                docs, groups.where("size > 0"), options, _list_links, schema
            )
        )


def drop_near_duplicates(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep the row with the smallest id in each class and all null-id rows, with all columns."""
    classes = near_duplicate_classes(docs, options)
    duplicate_ids = classes.where("doc_id != class_id").select("doc_id")
    retained_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    deduped_docs = retained_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return deduped_docs.union(docs.where("doc_id IS NULL"))


def _group_exact_duplicates(
    docs: DataFrame, options: JoinOptions
) -> tuple[DataFrame, DataFrame]:
    """Return the id-to-``digest`` mapping and a materialized table with one row per digest.

    The digest of blank texts is included.
    """
    schema = "doc_id long, digest binary, size long, tokens array<short>"
    texts = select_id_and_text(docs).where("doc_id IS NOT NULL")
    sketches = map_batches(texts, _sketch, schema, options.shingle_words)
    max_sketch = F.max(F.struct("digest", "size", "tokens")).alias("sketch")
    members = materialize(
        sketches.groupBy("doc_id").agg(max_sketch).select("doc_id", "sketch.*")
    )
    representative = F.min(F.struct("doc_id", "size", "tokens")).alias("first")
    groups = members.groupBy("digest").agg(F.count("*").alias("copies"), representative)
    return members.select("doc_id", "digest"), materialize(
        groups.select("digest", "copies", "first.*")
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles, including duplicates, and per-text offsets."""
    words = split_words(texts)
    lengths = np.maximum(words.counts, width)
    padded = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], lengths - words.counts), 0
    )
    counts = (lengths - width + 1) * (words.counts > 0)
    return window_hashes(padded, width)[
        concat_ranges(sizes_to_offsets(lengths)[:-1], counts)
    ], sizes_to_offsets(counts)


def _sketch(batches: Batches, width: int) -> Columns:
    for batch in rebatch_by_size(batches, _SKETCH_BLOCK_BYTES):
        shingles, offsets = _hash_shingles(batch["text"], width)
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32) | 1
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        minhashes = np.zeros((len(batch), SAMPLED_TOKENS), np.uint32)
        for i, multiplier in enumerate(_MULTIPLIERS):
            np.multiply(values, multiplier, out=permuted)
            minhashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
        # 16 bits per token suffice: a collision costs an extra comparison, never a false link.
        truncated = (minhashes >> 1).astype(np.int16).ravel()
        signatures = pa.FixedSizeListArray.from_arrays(truncated, SAMPLED_TOKENS)
        yield batch["doc_id"], digests, np.diff(offsets), signatures


def _brute_force_join(
    docs: DataFrame,
    shingle_sets: DataFrame,
    options: JoinOptions,
    output_fn: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    plan = ChosenPathPlan.reaching(options.recall, options.threshold)
    leaf_buckets = build_leaf_buckets(shingle_sets, plan, options.bucket_size)
    cell_members = materialize(
        leaf_buckets.groupBy("doc_id")
        .agg(F.collect_set("home").alias("homes"))
        .join(shingle_sets.select("doc_id", "copies", "size"), "doc_id")
    ).withColumn("home", F.explode("homes"))
    weight = F.sum(F.greatest("size", F.lit(_MIN_WEIGHT)))
    block_count = F.ceil(weight / (options.block_size * _MIN_WEIGHT))
    large_cells = (
        cell_members.groupBy("home")
        .agg(block_count.alias("blocks"), F.count("*").alias("members"))
        .where("blocks > 1")
    )
    block_assignments = (
        join_salted(cell_members, large_cells, ["home"], "members", "left")
        .fillna(1, ["blocks"])
        .withColumn("block", F.pmod(F.xxhash64("home", "doc_id"), "blocks"))
        .withColumn(
            "earlier", F.filter("homes", lambda cell_id: cell_id < F.col("home"))
        )
    )
    # Assign a cell's tiles to consecutive partitions; hashing would put several in the same one.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.expr(
        f"int(pmod(hash(home) + high * (high + 1) DIV 2 + low, {num_partitions}))"
    )
    tiles = (
        select_id_and_text(docs)
        .join(block_assignments.hint("shuffle_hash"), "doc_id")
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_KEYS, "block", "doc_id", "copies", "earlier", "text")
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions(*_TILE_KEYS, "block", "doc_id", "text")
    )
    return map_batches(tiles, _search_tiles, schema, options, output_fn)


def _search_tiles(
    batches: Batches, options: JoinOptions, output_fn: Callable
) -> Columns:
    for batch in rebatch_by_size(batches, keys=_TILE_KEYS):
        batch = batch.filter(
            run_start_mask(
                *(batch[name].to_numpy() for name in (*_TILE_KEYS, "doc_id"))
            )
        )
        doc_ids, copies = batch["doc_id"].to_numpy(), batch["copies"].to_numpy()
        tile_results = [
            output_fn(doc_ids[rows], copies[rows], *links)
            for rows, *links in _find_links(batch, options)
        ]
        if tile_results:
            yield [np.concatenate(column) for column in zip(*tile_results, strict=True)]


def _find_links(batch: pa.RecordBatch, options: JoinOptions) -> Iterator[tuple]:
    """Yield the row slice, tile-relative endpoints and similarities for each tile with links."""
    shingles, offsets = _hash_shingles(batch["text"], options.shingle_words)
    earlier_cells = batch["earlier"].flatten().to_numpy()
    earlier_offsets = sizes_to_offsets(
        pc.list_value_length(batch["earlier"]).to_numpy()
    )
    cell_id, low, high, block = (
        batch[name].to_numpy() for name in (*_TILE_KEYS, "block")
    )
    for start, stop in pairwise(run_bounds(cell_id, low, high).tolist()):
        # Compare the tile's sets in ``[:left]`` with those in ``[right:]``.
        left = np.count_nonzero(block[start:stop] == low[start])
        right = 0 if low[start] == high[start] else left
        is_new = np.arange(left)[:, None] < np.arange(right, stop - start)
        if earlier_offsets[start] < earlier_offsets[stop]:
            is_new &= (
                _count_overlaps(
                    earlier_cells, earlier_offsets[start : stop + 1], left, right
                )[0]
                == 0
            )
        if is_new.any():
            overlaps, sizes = _count_overlaps(
                shingles, offsets[start : stop + 1], left, right
            )
            similarity = overlaps / np.maximum(
                sizes[:left, None] + sizes[right:] - overlaps, 1
            )
            a, b = np.nonzero(is_new & (similarity >= options.threshold))
            if a.size:
                yield slice(start, stop), a, b + right, similarity[a, b]


def _count_overlaps(
    items: np.ndarray, offsets: np.ndarray, left: int, right: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise intersection sizes and the number of distinct items in each set."""
    num_sets = len(offsets) - 1
    codes, _ = pd.factorize(items[offsets[0] : offsets[-1]])
    entries = np.sort(codes * num_sets + sizes_to_group_ids(np.diff(offsets)))
    item_ids, set_ids = np.divmod(entries[run_start_mask(entries)], num_sets)
    sizes = np.bincount(set_ids, minlength=num_sets)
    is_shared = np.bincount(item_ids)[item_ids] > 1
    row = np.cumsum(run_start_mask(item_ids[is_shared])) - 1
    set_ids = set_ids[is_shared]
    overlaps = np.zeros((left, num_sets - right))
    for a, b in pairwise(run_bounds(row // (_MATRIX_CELLS // num_sets + 1))):
        incidence = np.zeros((row[b - 1] - row[a] + 1, num_sets), np.float32)
        incidence[row[a:b] - row[a], set_ids[a:b]] = 1
        overlaps += incidence[:, :left].T @ incidence[:, right:]
    return overlaps, sizes


def _list_links(
    doc_ids: np.ndarray,
    _: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    similarity: np.ndarray,
) -> tuple[np.ndarray, ...]:
    return (
        np.minimum(doc_ids[a], doc_ids[b]),
        np.maximum(doc_ids[a], doc_ids[b]),
        similarity,
    )


def _count_links(
    doc_ids: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each linked set's id, root and number of linked documents.

    The root is the smallest id in the set's connected component within the tile.
    """
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    degrees = np.bincount(src, copies[dst], len(doc_ids)).astype(np.int64)
    roots = doc_ids.copy()
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, src, roots[dst])
    return doc_ids[degrees > 0], roots[degrees > 0], degrees[degrees > 0]
