"""Recursive bucket splitting for the chosen-path join (Christiani, Pagh and Sivertsen, ICDE 2018).

As in the paper, each set is first embedded as a fixed-length signature of its tokens, each sampled
by an independent MinHash function. A bucket hashes its path to select a few signature positions and
partitions its sets by the tokens at those positions. Each bucket has enough branches that a similar
pair shares some child, at any depth, with a known probability. Splitting stops when a bucket is
small, or when its sets are so similar that splitting would increase the number of candidate pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.llm.expressions import array_tail
from listinglake.operators.joins import SkewedKeys
from listinglake.runtime import broadcast_if_small, materialize

SAMPLED_TOKENS = 128
# Each split costs a shuffle, so split on several tokens at once.
_TOKENS_PER_SPLIT = 3
_MAX_RUNS = 1000
# Number of sets sampled to estimate a bucket's mean similarity.
_PROBES = 24


@dataclass(frozen=True)
class ChosenPathPlan:
    """The number of independent ``runs`` and the number of ``branches`` per bucket split."""

    runs: int
    branches: int

    @classmethod
    def reaching(cls, recall: float, threshold: float) -> ChosenPathPlan:
        """Return the plan with the fewest runs that achieves ``recall`` for pairs at ``threshold``.

        The buckets containing a pair form a branching process, and a run misses the pair only if it
        goes extinct. That probability is averaged over the pair's count of matching sampled tokens.
        """
        branches = math.ceil(2 / threshold**_TOKENS_PER_SPLIT)
        match_counts = np.arange(SAMPLED_TOKENS + 1)
        pmf = np.array(
            [float(math.comb(SAMPLED_TOKENS, count)) for count in match_counts]
        )
        pmf *= threshold**match_counts * (1 - threshold) ** match_counts[::-1]
        collision_prob = (match_counts / SAMPLED_TOKENS) ** _TOKENS_PER_SPLIT
        survival_prob = np.ones_like(collision_prob)
        for _ in range(200):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** branches
        for runs in range(1, _MAX_RUNS):
            if pmf @ (1 - collision_prob * survival_prob) ** runs <= 1 - recall:
                return cls(runs, branches)
        raise ValueError(
            f"No number of runs reaches a recall of {recall} at {threshold}"
        )

    @property
    def dense_similarity(self) -> float:
        """The similarity above which splitting a bucket increases the number of candidate pairs."""
        return self.branches ** (-1 / _TOKENS_PER_SPLIT)


def build_leaf_buckets(
    sets: DataFrame, plan: ChosenPathPlan, bucket_size: int
) -> DataFrame:
    """Split materialized ``sets`` (``doc_id``, ``tokens``) until every bucket can be brute-forced.

    All runs are processed together. The result has one row (``doc_id``, ``home``) per member of
    each leaf bucket with at least two members; ``home`` is the minimum id in the bucket.
    """
    sets = sets.select("doc_id", "tokens")
    children = _children(sets.withColumn("path", F.lit(0).cast("long")), plan.runs)
    leaves = []
    while True:
        buckets = materialize(
            children.groupBy("path")
            .agg(F.count("*").alias("size"), F.min("doc_id").alias("home"))
            .where("size > 1")
        )
        skewed_keys = SkewedKeys(buckets, ["path"], "size")
        members = materialize(skewed_keys.join(children, buckets, ["path"]))
        leaves.append(members.where(F.col("size") <= bucket_size))
        oversized = members.where(F.col("size") > bucket_size)
        if not (count := oversized.count()):
            return reduce(
                DataFrame.union, (leaf.select("doc_id", "home") for leaf in leaves)
            )
        sets = materialize(
            sets.join(broadcast_if_small(oversized, count), "doc_id", "left_semi")
        )
        dense = materialize(_find_dense_buckets(oversized, sets, plan.dense_similarity))
        leaves.append(skewed_keys.join(oversized, dense, ["path"], "left_semi"))
        to_split = skewed_keys.join(oversized, dense, ["path"], "left_anti").join(
            sets, "doc_id"
        )
        children = materialize(_children(to_split, plan.branches))


def _children(members: DataFrame, branches: int) -> DataFrame:
    seed = F.xxhash64("path", "branch")
    positions = (
        F.pmod(F.xxhash64(seed, F.lit(step)), F.lit(SAMPLED_TOKENS))
        for step in range(_TOKENS_PER_SPLIT)
    )
    path = F.xxhash64(seed, *(F.col("tokens")[pos] for pos in positions))
    return members.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.lit(branches)))
    ).select(path.alias("path"), "doc_id")


def _find_dense_buckets(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the paths of buckets whose estimated mean similarity exceeds ``threshold``.

    The estimate only chooses between splitting and brute force; either strategy finds the pairs.
    """

    def count_matches(next_tokens: Column, index: Column) -> Column:
        matches = F.zip_with(next_tokens, F.col("probes")[index], lambda a, b: a == b)
        return F.size(F.filter(matches, lambda is_match: is_match))

    row_hash = F.xxhash64("path", "doc_id")
    match_counts = F.transform(array_tail(F.col("probes")), count_matches)
    total_matches = F.aggregate(match_counts, F.lit(0), lambda acc, x: acc + x)
    return (
        members.where(F.pmod(row_hash, "size") < _PROBES)
        .join(sets, "doc_id")
        .groupBy("path")
        .agg(
            F.sort_array(F.collect_list(F.struct(row_hash, "tokens")))["tokens"].alias(
                "probes"
            )
        )
        .where(total_matches > threshold * SAMPLED_TOKENS * (F.size("probes") - 1))
        .select("path")
    )
