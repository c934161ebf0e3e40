"""A probabilistic suffix tree over words (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

A state is a context of any length up to a limit. Only the divergence test determines which contexts
are retained; a context's frequency only determines where it is stored:

- The trunk holds the contexts that precede a given fraction of all tokens, so it can be broadcast.
  Their next-token counts stay distributed, bucketed by next token.
- A branch is a context just outside the trunk, plus all longer contexts with it as a suffix. The
  number of branches is unbounded, so they stay distributed, bucketed by that context's hash. Each
  is infrequent, so a single task can build it level by level.

A token's log probability is its trunk log probability plus a gain per retained branch context.

Tokens are ASCII-lowercased words, identified by a 64-bit hash, plus one end-of-text token per text.
A null or empty text consists of only that token.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.arrays import (
    mix64,
    sizes_to_group_ids,
    pack,
    run_bounds,
    stable_argsort,
    unpack,
)
from listinglake.llm.corpus import rebatch_by_size, select_id_and_text, workspace
from listinglake.llm.token_packets import (
    PACKET_SCHEMA,
    ProbabilityResponses,
    BranchHistories,
    Buckets,
    Counts,
    Histories,
    Occurrences,
    iter_bucket_bundles,
    partition_by_bucket,
    pack_values,
    split_into_buckets,
    unpack_values,
)
from listinglake.llm.words import LOWER_CASE, split_words
from listinglake.runtime import materialize
from listinglake.sources.storage import Folder, publish_table
from listinglake.sources.task_files import list_parts, open_file
from listinglake.tasks import Batches, Columns, map_batches, iter_rows

_END = 1
_ROOT = 0
# A bucket has at most about one count per token, so this bounds the memory of a task.
_BUCKET_TOKENS = 3_000_000
_MIN_BUCKETS = 32
# A task holds all the histories of one branch bucket in memory.
_BRANCH_TOKENS = 2_000_000
# Histories are several times larger than their text, so they are shuffled one wave at a time.
_WAVE_TOKENS = 8_000_000
_MAX_WAVES = 3
_LEAVE_ONE_OUT_OFFSETS = np.array([[0], [1]])
_BRANCH_SCHEMA = "bucket int, packet binary, states long, stems array<long>"


@dataclass(frozen=True)
class SuffixTree:
    """Tree states ordered by context length. A state's parent drops the context's oldest token.

    ``totals`` and ``followers`` are the total and distinct next-token counts of each context.
    """

    contexts: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    retained: np.ndarray
    totals: np.ndarray | None = None
    followers: np.ndarray | None = None
    discounts: np.ndarray | None = None

    def counted(
        self, totals: np.ndarray, followers: np.ndarray, n1: np.ndarray, n2: np.ndarray
    ) -> SuffixTree:
        """Return a copy with counts set; ``n1`` and ``n2`` count next tokens seen once and twice."""
        # Discount estimate of Ney, Essen and Kneser (1994), smoothed to avoid 0 and 1.
        discounts = (n1 + 1) / (n1 + 2 * n2 + 2)
        return replace(self, totals=totals, followers=followers, discounts=discounts)

    def walk(
        self, tokens: np.ndarray, places: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 0, yield the positions with a retained context, and their states."""
        states = np.flatnonzero(self.retained)
        context_index = pd.Index(self.contexts[states])
        places = np.arange(len(tokens)) if places is None else places
        contexts = np.zeros(len(places), np.uint64)
        yield places, np.zeros_like(places)
        for depth in range(1, self.depths[states].max() + 1):
            contexts = _extend_contexts(
                contexts, tokens.take(places - depth, mode="wrap")
            )
            indices = context_index.get_indexer(contexts)
            found = np.flatnonzero(indices >= 0)
            places, contexts = places[found], contexts[found]
            yield places, states[indices[found]]

    def smooth(
        self,
        states: np.ndarray | int,
        counts: np.ndarray,
        parent_probs: np.ndarray,
        left_out: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Apply absolute discounting, interpolating with the parent states' probabilities.

        ``left_out=1`` gives leave-one-out estimates, which exclude one occurrence of each token.
        """
        discounts = self.discounts[states]
        totals = self.totals[states] - left_out
        followers = self.followers[states] - left_out * (counts == 1)
        mass = (
            np.maximum(counts - left_out - discounts, 0)
            + discounts * followers * parent_probs
        )
        return np.where(totals > 0, mass / np.maximum(totals, 1), parent_probs)

    @property
    def uniform(self) -> float:
        """The root's backoff probability: uniform over the vocabulary plus one unknown token."""
        return 1 / (self.followers[_ROOT] + 1)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model: the trunk, and the path to its next-token counts and branch tables."""

    tree: SuffixTree
    path: str
    buckets: Buckets
    max_depth: int
    waves: int
    branch_buckets: Buckets
    branch_states: int = 0

    @property
    def states(self) -> int:
        """The number of retained contexts, including the root."""
        return int(self.tree.retained.sum()) + self.branch_states

    @property
    def train_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.tree.totals[_ROOT])


def train_suffix_tree(
    docs: DataFrame,
    path: str,
    max_depth: int = 4,
    trunk_share: float = 5e-5,
    min_divergence: float = 0.5,
) -> SuffixTreeModel:
    """Train on every row of ``docs``, including duplicates, and write the tables to ``path``.

    A context is retained if it passes the divergence test or is a suffix of one that does.
    The test compares its smoothed distribution with its parent's: their Kullback-Leibler
    divergence, estimated leave-one-out and weighted by the context's count, must reach
    ``min_divergence`` times ln N, for N tokens. Empty input produces a root-only tree.

    ``trunk_share`` does not affect scores. At most ``2 * max_depth / trunk_share`` contexts are
    collected to the driver, and each branch covers less than ``trunk_share`` of the tokens.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    folder, name = Folder.holding(spark, path)
    with workspace(spark), folder.staging() as staging:
        tree, n_tokens = _find_candidate_contexts(texts, max_depth, trunk_share / 2)
        staging_path = staging.child("model")
        threshold = min_divergence * np.log1p(n_tokens)
        buckets = Buckets(max(_MIN_BUCKETS, math.ceil(n_tokens / _BUCKET_TOKENS)))
        counts = publish_table(
            _count_next_tokens(texts, tree, buckets),
            f"{staging_path}/trunk",
            ["bucket"],
        )
        tree = tree.counted(*_sum_by_state(counts, tree, _entry_count_stats, 4))
        (divergences,) = _sum_by_state(counts, tree, _divergences, 1)
        retained, branch_states = divergences >= threshold, 0

        n_waves = min(_MAX_WAVES, n_tokens // _WAVE_TOKENS + 1)
        n_tasks = math.ceil(max(_MIN_BUCKETS, n_tokens / _BRANCH_TOKENS) / n_waves)
        model = SuffixTreeModel(
            tree, staging_path, buckets, max_depth, n_waves, Buckets(n_tasks)
        )
        model_bc = spark.sparkContext.broadcast(model)
        for wave in range(n_waves):
            branches = _train_branches(texts, model_bc, wave, threshold)
            parents_df = branches.select(
                "states", F.posexplode("stems").alias("place", "stem")
            )
            parent_states, n_states = parents_df.selectExpr(
                "collect_set(stem)", "sum(states) FILTER (WHERE place = 0)"
            ).first()
            retained[parent_states] = True
            branch_states += n_states or 0
        staging.publish("model", name)
    retained[_ROOT] = True
    for _ in range(max_depth):
        retained[tree.parents[retained]] = True
    tree = replace(tree, retained=retained)
    return replace(
        model, tree=tree, path=folder.child(name), branch_states=branch_states
    )


def score_documents(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Score each full text, conditioning every token on its longest retained context.

    The result has ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``n_in_context``
    (scored in a non-root state), ``base_score`` (add-one unigrams) and ``score``, both log10
    probabilities. Rows that share an id are summed, and rows with a null id are dropped.

    Tokens are shuffled to their bucket in compressed packets. A skewed bucket is split across as
    many tasks as its packets need, each of which reads that bucket's counts. Branch gains are
    computed eagerly, one wave at a time, and materialized per document.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    texts = select_id_and_text(docs).where("doc_id IS NOT NULL")
    coarse_buckets = model.buckets.coarsest()
    requests = map_batches(
        texts, _request_tokens, PACKET_SCHEMA, model_bc, coarse_buckets
    )
    metrics = {"n_tokens": "long", "n_known": "long", "n_in_context": "long"}
    metrics |= {"base_score": "double", "score": "double"}
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in {"doc_id": "long", **metrics}.items()
    )
    partitioned = partition_by_bucket(
        split_into_buckets(requests, Occurrences, coarse_buckets)
    )
    partial_scores = map_batches(partitioned, _score_requests, schema, model_bc)
    with workspace(docs.sparkSession) as keep:
        for wave in range(model.waves):
            gains = keep(_score_branches(texts, model_bc, wave))
            partial_scores = partial_scores.unionByName(gains, allowMissingColumns=True)
    return partial_scores.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def _entry_keys(token_ids: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Build composite (token, state) keys that sort in the same order as ``Counts`` entries."""
    return (token_ids << 32) + states


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens and the count per text. ``_END`` is also the context of a first word."""
    words = split_words(batch["text"], LOWER_CASE)
    return np.insert(words.hashes(), words.bounds[1:], _END), words.counts + 1


def _extend_contexts(contexts: np.ndarray, prev_tokens: np.ndarray) -> np.ndarray:
    return mix64(contexts * 3 + prev_tokens)


def _find_candidate_contexts(
    texts: DataFrame, max_depth: int, share: float
) -> tuple[SuffixTree, int]:
    """Find a superset of the contexts with frequency at least ``2 * share``, and count all tokens.

    Each batch emits the contexts whose local frequency reaches ``share``. A context's unreported
    occurrences total less than ``share`` of all tokens, so no frequent context is missed.
    """
    schema = "depth int, context long, parent long, count long"
    counts = materialize(
        map_batches(texts, _frequent_contexts, schema, max_depth, share)
        .groupBy("depth", "context", "parent")
        .agg(F.sum("count").alias("count"))
    )
    root = counts.where("depth = 0").first()
    n_tokens = root["count"] if root else 0
    frequent = counts.where(F.col("depth") > 0).where(
        F.col("count") >= share * n_tokens
    )
    rows = [(0, 0, 0), *sorted(frequent.drop("count").collect())]
    depths, contexts, parents = np.array(rows, np.int64).T.copy()
    parents = pd.Index(contexts).get_indexer(parents)
    return (
        SuffixTree(contexts.view(np.uint64), parents, depths, np.ones(len(rows), bool)),
        n_tokens,
    )


def _frequent_contexts(batches: Batches, max_depth: int, share: float) -> Columns:
    for batch in rebatch_by_size(batches):
        tokens, _ = _tokens(batch)
        yield [0], [0], [0], [len(tokens)]
        positions = np.arange(len(tokens))
        parents = np.zeros_like(tokens)
        for depth in range(1, max_depth + 1):
            oldest_tokens = tokens.take(positions - depth, mode="wrap")
            codes, contexts = pd.factorize(_extend_contexts(parents, oldest_tokens))
            counts = np.bincount(codes)
            context_parents = np.empty_like(contexts)
            context_parents[codes] = parents
            is_frequent = counts >= share * len(tokens)
            columns = np.full_like(counts, depth), contexts, context_parents, counts
            yield [column[is_frequent].view(np.int64) for column in columns]
            extendable = np.flatnonzero(is_frequent[codes] & (oldest_tokens != _END))
            positions = positions[extendable]
            parents = contexts[codes[extendable]]


def _count_next_tokens(
    texts: DataFrame, tree: SuffixTree, buckets: Buckets
) -> DataFrame:
    tree_bc = texts.sparkSession.sparkContext.broadcast(tree)
    coarse_buckets = buckets.coarsest()
    packets = map_batches(texts, _count_blocks, PACKET_SCHEMA, tree_bc, coarse_buckets)
    partitioned = split_into_buckets(packets, Counts, coarse_buckets).repartitionById(
        buckets.count, "bucket"
    )
    return map_batches(partitioned, _add_up, PACKET_SCHEMA).select("packet", "bucket")


def _count_blocks(batches: Batches, tree: Broadcast, buckets: Buckets) -> Columns:
    for batch in rebatch_by_size(batches):
        tokens, _ = _tokens(batch)
        codes, vocabulary = pd.factorize(tokens)
        keys = np.concatenate(
            [_entry_keys(codes[idx], s) for idx, s in tree.value.walk(tokens)]
        )
        keys.sort()
        runs = run_bounds(keys)
        codes, states = keys[runs[:-1]] >> 32, keys[runs[:-1]] & 0xFFFFFFFF
        yield Counts(vocabulary, np.bincount(codes), states, np.diff(runs)).split(
            buckets
        )


def _add_up(batches: Batches) -> Columns:
    for bucket, bundles in iter_bucket_bundles(batches):
        merged = []
        for bundle in bundles:
            merged = [Counts.merged(merged + bundle).packed()]
        yield [bucket], merged


def _sum_by_state(
    counts: DataFrame,
    tree: SuffixTree,
    measure: Callable[..., Sequence[np.ndarray]],
    n_metrics: int,
) -> np.ndarray:
    """Sum by state the ``n_metrics`` values that ``measure`` returns for each entry."""
    names = [f"value{i}" for i in range(n_metrics)]
    schema = ", ".join(["state long", *(f"{name} double" for name in names)])
    tree_bc = counts.sparkSession.sparkContext.broadcast(tree)
    partial_sums = map_batches(
        counts.select("packet"), _measure_states, schema, tree_bc, measure
    )
    sums = np.zeros((len(tree.depths), n_metrics))
    for state, *values in partial_sums.groupBy("state").sum(*names).collect():
        sums[state] = values
    return sums.T.copy()


def _measure_states(batches: Batches, tree: Broadcast, measure: Callable) -> Columns:
    for (packet,) in iter_rows(batches, "packet"):
        entries = Counts.merged([packet])
        states = np.flatnonzero(np.bincount(entries.states))
        metrics = measure(entries, tree.value)
        yield states, *(
            np.bincount(entries.states, values)[states] for values in metrics
        )


def _entry_count_stats(entries: Counts, _: SuffixTree) -> Sequence[np.ndarray]:
    return _count_stats(entries.counts)


def _count_stats(counts: np.ndarray) -> Sequence[np.ndarray]:
    return counts, counts > 0, counts == 1, counts == 2


def _divergences(entries: Counts, tree: SuffixTree) -> Sequence[np.ndarray]:
    states, counts = entries.states, entries.counts
    keys = _entry_keys(sizes_to_group_ids(entries.sizes), states)
    parents = np.searchsorted(keys, keys - states + tree.parents[states])
    probabilities = np.full(len(keys), tree.uniform)
    depths = tree.depths[states]
    for depth in range(depths.max() + 1):
        idx = np.flatnonzero(depths == depth)
        parent_probs = probabilities[parents[idx]]
        probabilities[idx] = tree.smooth(
            states[idx], counts[idx], parent_probs, left_out=1
        )
    return [counts * np.log(probabilities / probabilities[parents])]


def _request_tokens(batches: Batches, model: Broadcast, buckets: Buckets) -> Columns:
    for batch in rebatch_by_size(batches):
        tokens, sizes = _tokens(batch)
        states = np.empty(len(tokens), np.int32)
        for positions, matched_states in model.value.tree.walk(tokens):
            states[positions] = matched_states
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
        yield Occurrences(doc_ids, tokens, states).split(buckets)


def _score_requests(batches: Batches, model: Broadcast) -> Columns:
    tree = model.value.tree
    base_total = tree.totals[_ROOT] + tree.followers[_ROOT] + 1
    for bucket, bundles in iter_bucket_bundles(batches):
        lookup = _NextTokenLookup(model.value, bucket)
        for occurrences in map(Occurrences.merged, bundles):
            counts, probabilities = lookup.predict(
                occurrences.tokens, occurrences.states
            )
            base_score = np.log10((counts + 1) / base_total)
            score = np.log10(probabilities)
            runs = run_bounds(occurrences.doc_ids)
            values = counts > 0, occurrences.states != _ROOT, base_score, score
            sums = (np.add.reduceat(value, runs[:-1]) for value in values)
            yield occurrences.doc_ids[runs[:-1]], np.diff(runs), *sums


def _read_bucket(table_path: str, bucket: int) -> list[bytes]:
    packets = []
    for path, _ in list_parts(f"{table_path}/bucket={bucket}"):
        with open_file(path) as file:
            rows = pq.ParquetFile(file).read(["packet"], use_threads=False)
            packets += rows["packet"].to_pylist()
    return packets


class _NextTokenLookup:
    """In-memory lookup table for one bucket of a model's next-token counts."""

    def __init__(self, model: SuffixTreeModel, bucket: int) -> None:
        entries = Counts.merged(_read_bucket(f"{model.path}/trunk", bucket))
        retained = model.tree.retained[entries.states]
        self._tree = model.tree
        self._tokens = pd.Index(entries.tokens)
        keys = _entry_keys(sizes_to_group_ids(entries.sizes), entries.states)
        # Each array ends with a sentinel for keys that are missing from the bucket.
        self._unigrams = np.append(entries.counts[entries.states == _ROOT], 0)
        self._keys = np.append(keys[retained], np.iinfo(np.int64).max)
        self._counts = np.append(entries.counts[retained], 0)

    def predict(
        self, tokens: np.ndarray, states: np.ndarray, left_out: np.ndarray | int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unigram count and its conditional probability per ``left_out`` row."""
        token_ids = self._tokens.get_indexer(tokens)
        counts = self._unigrams[token_ids]
        root_probs = self._tree.smooth(_ROOT, counts, self._tree.uniform, left_out)
        return counts, self._refine(token_ids, states, root_probs, left_out)

    def _refine(
        self,
        token_ids: np.ndarray,
        states: np.ndarray,
        root_probs: np.ndarray,
        left_out: np.ndarray | int,
    ) -> np.ndarray:
        if (non_root := np.flatnonzero(states)).size:
            token_ids = token_ids[non_root]
            states = states[non_root]
            parents = self._tree.parents[states]
            parent_probs = self._refine(
                token_ids, parents, root_probs.take(non_root, axis=-1), left_out
            )
            keys = _entry_keys(token_ids, states)
            entry_idx = np.searchsorted(self._keys, keys)
            counts = self._counts[entry_idx] * (self._keys[entry_idx] == keys)
            root_probs[..., non_root] = self._tree.smooth(
                states, counts, parent_probs, left_out
            )
        return root_probs


def _extract_histories(
    tokens: np.ndarray, model: SuffixTreeModel, wave: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a wave's positions, states and words where a retained state leads into a branch."""
    tree = model.tree
    positions = np.flatnonzero(
        np.roll(tokens.astype(np.uint16) % model.waves == wave, 1)
    )
    states = np.empty(len(tokens), np.int64)
    for idx, matched_states in replace(tree, retained=np.ones_like(tree.retained)).walk(
        tokens, positions
    ):
        states[idx] = matched_states
    depths = tree.depths[states[positions]]
    at_text_start = (depths > 0) & (
        tokens.take(positions - depths, mode="wrap") == _END
    )
    enters_branch = (
        tree.retained[states[positions]] & (depths < model.max_depth) & ~at_text_start
    )
    positions = positions[enters_branch]
    depths = depths[enters_branch]
    words, can_extend = [tokens[positions]], True
    for step in range(1, model.max_depth + 1):
        words.append(tokens.take(positions - depths - step, mode="wrap") * can_extend)
        can_extend &= (words[-1] != _END) & (depths + step < model.max_depth)
    return positions, states[positions], np.stack(words)


def _train_branches(
    texts: DataFrame, model: Broadcast, wave: int, threshold: float
) -> DataFrame:
    """Count a wave's branches, look up their tokens' trunk probabilities, and prune them."""
    token_buckets = model.value.buckets.coarsest()
    branch_buckets = model.value.branch_buckets.coarsest()
    folder = Folder(texts.sparkSession, model.value.path)
    # Under leave-one-out, a context seen once predicts the same as its parent. Its divergence is
    # exactly 0, as is that of all its descendants, so they do not need to be tested.
    min_count = 2 if threshold > 0 else 1
    packets = map_batches(
        texts, _send_histories, PACKET_SCHEMA, model, wave, branch_buckets
    )
    packets = split_into_buckets(packets, BranchHistories, branch_buckets)
    packets = packets.repartitionById(branch_buckets.count, "bucket")
    counts = map_batches(packets, _count_branches, PACKET_SCHEMA, min_count).select(
        "packet", "bucket"
    )
    with folder.staging() as staging:
        path = staging.child("counts")
        packets = map_batches(
            publish_table(counts, path, ["bucket"]), _ask, PACKET_SCHEMA, token_buckets
        )
        packets = partition_by_bucket(
            split_into_buckets(packets, Histories, token_buckets)
        )
        packets = map_batches(packets, _answer, PACKET_SCHEMA, model, branch_buckets)
        packets = split_into_buckets(
            packets, ProbabilityResponses, branch_buckets
        ).repartitionById(branch_buckets.count, "bucket")
        branches = map_batches(
            packets, _prune_branches, _BRANCH_SCHEMA, path, threshold
        )
        return publish_table(branches, folder.child(f"branches-{wave}"), ["bucket"])


def _send_histories(
    batches: Batches, model: Broadcast, wave: int, buckets: Buckets
) -> Columns:
    for batch in rebatch_by_size(batches):
        _, states, words = _extract_histories(_tokens(batch)[0], model.value, wave)
        if len(states):
            yield BranchHistories(states, words, words[:0]).split(buckets)


def _count_branches(batches: Batches, least: int) -> Columns:
    for bucket, bundles in iter_bucket_bundles(batches):
        yield [bucket], [
            _branch_counts(Histories.merged(chain.from_iterable(bundles)), least)
        ]


def _branch_counts(histories: Histories, least: int) -> bytes:
    """Count next tokens, level by level, for contexts that occur ``least`` or more times.

    An entry is a (context, next token) pair; its source is the parent's entry for that token.
    The packet contains the tokens and states of the trunk sources, followed for each depth by the
    contexts, the number of entries per context, and the entries' counts and sources.
    """
    token_ids, vocabulary = pd.factorize(histories.words[0])
    positions = np.arange(len(token_ids))
    hashes = histories.states.view(np.uint64)
    arrays = []
    stride = histories.states.max() + 1
    sources = token_ids * stride + histories.states
    for prev_tokens in histories.words[1:].view(np.uint64):
        oldest_tokens = prev_tokens[positions]
        codes, contexts = pd.factorize(_extend_contexts(hashes, oldest_tokens))
        idx = np.flatnonzero(
            (np.bincount(codes) >= least)[codes] & (oldest_tokens != 0)
        )
        keys = codes[idx] * len(vocabulary) + token_ids[positions[idx]]
        order = stable_argsort(keys)
        idx, keys = idx[order], keys[order]
        runs = run_bounds(keys)
        hashes = contexts[keys // len(vocabulary)]
        entry_contexts = hashes[runs[:-1]]
        counts = np.diff(runs)
        bounds = run_bounds(entry_contexts)
        arrays += [
            entry_contexts[bounds[:-1]],
            np.diff(bounds),
            counts,
            sources[idx[runs[:-1]]],
        ]
        positions = positions[idx]
        sources = sizes_to_group_ids(counts)
    arrays[3], trunk_keys = pd.factorize(arrays[3])
    return pack_values(vocabulary[trunk_keys // stride], trunk_keys % stride, *arrays)


def _ask(batches: Batches, buckets: Buckets) -> Columns:
    for bucket, packet in iter_rows(batches, "bucket", "packet"):
        tokens, states, *_ = unpack_values(packet)
        if len(states):
            metadata = np.stack([np.full_like(states, bucket), np.arange(len(states))])
            yield Histories(states, tokens[None], metadata).split(buckets)


def _answer(batches: Batches, model: Broadcast, buckets: Buckets) -> Columns:
    for bucket, bundles in iter_bucket_bundles(batches):
        lookup = _NextTokenLookup(model.value, bucket)
        for requests in map(Histories.merged, bundles):
            _, probabilities = lookup.predict(
                requests.words[0], requests.states, _LEAVE_ONE_OUT_OFFSETS
            )
            yield ProbabilityResponses(*requests.notes, probabilities).split(buckets)


@dataclass(frozen=True)
class _Layer:
    """The contexts at one depth below the trunk. Parent indices refer to the previous layer.

    The other arrays are indexed by entry. A gain is the log10 probability minus the parent's.
    """

    tree: SuffixTree
    owners: np.ndarray
    tokens: np.ndarray
    gains: np.ndarray


def _build_layers(
    packet: bytes, responses: ProbabilityResponses, threshold: float
) -> Iterator[_Layer]:
    """Apply smoothing and the divergence test to a bucket's context counts, level by level."""
    tokens, entry_states, *arrays = unpack_values(packet)
    probabilities = np.empty_like(responses.probabilities)
    probabilities[:, responses.numbers] = responses.probabilities
    for depth, (contexts, sizes, counts, sources) in enumerate(batched(arrays, 4), 1):
        parents = entry_states[sources[sizes.cumsum() - 1]]
        retained = np.zeros(len(sizes), bool)
        tokens, entry_states = tokens[sources], sizes_to_group_ids(sizes)
        tree = SuffixTree(
            contexts.view(np.uint64), parents, np.full_like(sizes, depth), retained
        )
        tree = tree.counted(
            *(np.bincount(entry_states, values) for values in _count_stats(counts))
        )
        parent_probs = probabilities.take(sources, axis=1)
        probabilities = tree.smooth(
            entry_states, counts, parent_probs, _LEAVE_ONE_OUT_OFFSETS
        )
        ratios, loo_ratios = probabilities / parent_probs
        tree.retained[:] = (
            np.bincount(entry_states, counts * np.log(loo_ratios)) >= threshold
        )
        yield _Layer(tree, entry_states, tokens, np.log10(ratios))


def _prune_branches(batches: Batches, counts_path: str, threshold: float) -> Columns:
    """Yield each bucket's retained contexts, their count, and their parent states in the trunk."""
    for bucket, bundles in iter_bucket_bundles(batches):
        (counts,) = _read_bucket(counts_path, bucket)
        layers = list(
            _build_layers(
                counts,
                ProbabilityResponses.merged(chain.from_iterable(bundles)),
                threshold,
            )
        )
        parts, parent_states = [], []
        for layer in reversed(layers):
            tree, retained = layer.tree, layer.tree.retained
            retained[parent_states] = True
            parent_states = tree.parents[retained]
            entry_mask = retained[layer.owners]
            backoffs = np.log10(tree.smooth(np.flatnonzero(retained), 0, 1.0))
            states = (
                tree.contexts[retained],
                tree.followers[retained].astype(np.int64),
                backoffs,
            )
            parts.append((*states, layer.tokens[entry_mask], layer.gains[entry_mask]))
        contexts, sizes, *values = map(np.concatenate, zip(*parts, strict=True))
        backoffs, tokens, gains = (column.view(np.uint64) for column in values)
        packet = pack(
            contexts, sizes, *pd.factorize(backoffs), *pd.factorize(tokens), gains
        )
        yield [bucket], [packet], [len(contexts)], [np.unique(parent_states)]


def _score_branches(texts: DataFrame, model: Broadcast, wave: int) -> DataFrame:
    """Compute a wave's branch contributions to each document's ``n_in_context`` and ``score``."""
    buckets = model.value.branch_buckets.coarsest()
    requests = map_batches(texts, _request_gains, PACKET_SCHEMA, model, wave, buckets)
    partitioned = partition_by_bucket(
        split_into_buckets(requests, BranchHistories, buckets)
    )
    schema = "doc_id long, n_in_context long, score double"
    return (
        map_batches(partitioned, _add_gains, schema, model, wave)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in ("n_in_context", "score")))
    )


def _request_gains(
    batches: Batches, model: Broadcast, wave: int, buckets: Buckets
) -> Columns:
    for batch in rebatch_by_size(batches):
        tokens, sizes = _tokens(batch)
        positions, states, words = _extract_histories(tokens, model.value, wave)
        if len(positions):
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)[positions]
            yield BranchHistories(states, words, doc_ids[None]).split(buckets)


def _add_gains(batches: Batches, model: Broadcast, wave: int) -> Columns:
    for bucket, bundles in iter_bucket_bundles(batches):
        if not (packets := _read_bucket(f"{model.value.path}/branches-{wave}", bucket)):
            continue
        lookup = _BranchLookup(*packets)
        for histories in map(Histories.merged, bundles):
            in_branch, gains = lookup.gains(histories)
            doc_ids = histories.notes[0][in_branch]
            starts = run_bounds(doc_ids)[:-1]
            values = histories.states[in_branch] == _ROOT, gains[in_branch]
            yield doc_ids[starts], *(np.add.reduceat(value, starts) for value in values)


class _BranchLookup:
    """In-memory lookup table for one bucket of a model's branches."""

    def __init__(self, packet: bytes) -> None:
        contexts, sizes, backoff_codes, backoffs, token_codes, tokens, gains = unpack(
            packet
        )
        self._contexts = pd.Index(contexts.view(np.uint64))
        self._tokens = pd.Index(tokens)
        # Reserve one key between consecutive contexts for -1, the id of an unknown token.
        self._width = len(tokens) + 1
        self._entries = pd.Index(sizes_to_group_ids(sizes) * self._width + token_codes)
        self._unseen = backoffs.view(np.float64)[backoff_codes]
        self._gains = gains.view(np.float64)

    def gains(self, histories: Histories) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each position has a retained context in this bucket, and its total gain."""
        token_ids = self._tokens.get_indexer(histories.words[0])
        in_branch = np.zeros(len(token_ids), bool)
        total_gains = np.zeros(len(token_ids))
        positions = np.arange(len(token_ids))
        contexts = histories.states.view(np.uint64)
        for prev_tokens in histories.words[1:].view(np.uint64):
            contexts = _extend_contexts(contexts, prev_tokens[positions])
            states = self._contexts.get_indexer(contexts)
            found = np.flatnonzero(states >= 0)
            positions = positions[found]
            contexts = contexts[found]
            states = states[found]
            entry_idx = self._entries.get_indexer(
                states * self._width + token_ids[positions]
            )
            gains = self._unseen[states]
            gains[entry_idx >= 0] = self._gains[entry_idx[entry_idx >= 0]]
            in_branch[positions] = True
            total_gains[positions] += gains
        return in_branch, total_gains
