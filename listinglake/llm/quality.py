"""Quality filtering by word, symbol and repetition counts and a hashed n-gram likelihood ratio.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted to trusted
documents and one to the whole corpus, as in Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023). A document's score is its mean log-likelihood ratio per n-gram.
Documents are filtered by a fixed threshold rather than resampled.

In both fits, duplicates of a text share the weight of one document. Otherwise a heavily duplicated
high-quality text would look typical of only the raw corpus, and all its copies would be rejected.

Only built-in Spark functions are used. Fitting takes two passes, each shuffling one count per
bucket and task; evaluation is a plain projection.
"""

from __future__ import annotations

import json
import math
import statistics
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.llm.expressions import let, array_tail
from listinglake.llm.words import WORD_PATTERN

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3
# Weights are fixed-point integers in units of this many nats, so sums are order-independent.
_UNIT = 1e-4
# For the same reason, the weight shared among duplicates is fixed-point with this scale.
_SHARE_SCALE = 1 << 16
# Duplicates are detected by their lowest clause hashes. Short clauses are skipped because they
# match by chance.
_CLAUSE_END = r"[\n.,;:!?]"
_MIN_CLAUSE_BYTES = 24
_NUM_FINGERPRINTS = 7
_FINGERPRINT_BUCKETS = 1 << 16


@dataclass(frozen=True)
class QualityRules:
    """The fitted per-bucket ``weights``, log(trusted / raw), and the filter thresholds.

    A text that is equally likely under both multinomials scores 0. The default threshold allows
    for the sampling noise of a target fitted on only a few dozen documents.
    """

    weights: tuple[int, ...]
    min_log_ratio: float = -0.08
    min_words: int = 50
    max_repeat_percent: int = 50


def fit_quality_rules(
    docs: DataFrame,
    trusted_ids: DataFrame,
    num_buckets: int = 1 << 15,
    prior: float = 10.0,
    max_trusted: int = 50_000,
) -> QualityRules:
    """Fit the raw multinomial to all ``docs`` and the target to those in ``trusted_ids``.

    The target uses at most ``max_trusted`` ids, sampled by lowest hash, which bounds the size of
    the only broadcast. It is smoothed towards the raw multinomial with ``prior`` pseudocounts per
    bucket, so every weight is 0 if there are no trusted documents or the corpus is empty.

    Every row is counted. Rows with the same text, or with most clauses in common, share a weight.
    """
    trusted_sample = (
        trusted_ids.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
        .withColumn("trusted", F.lit(True))
    )
    ngrams = let(
        _word_hashes(_words()), lambda hashes: F.concat(hashes, _pair_hashes(hashes))
    )
    doc_weight = F.ceil(_SHARE_SCALE / _estimate_duplicate_count(docs))
    bucket_counts = (
        docs.select("doc_id", doc_weight.alias("share"), ngrams.alias("ngrams"))
        .join(F.broadcast(trusted_sample), "doc_id", "left")
        # A plain explode makes Spark recompute the array to check that it is non-empty.
        .select("trusted", "share", F.explode_outer("ngrams").alias("ngram"))
        .groupBy(F.pmod("ngram", F.lit(num_buckets)).alias("bucket"))
        .agg(F.sum("share"), F.expr("sum(if(trusted, share, 0))"))
        .collect()
    )
    raw_counts = [1] * num_buckets
    target_counts = [0] * num_buckets
    for bucket, corpus_weight, target_weight in bucket_counts:
        if bucket is not None:
            raw_counts[bucket] += corpus_weight / _SHARE_SCALE
            target_counts[bucket] += target_weight / _SHARE_SCALE
    raw_total = sum(raw_counts)
    target_total = sum(target_counts)
    prior_total = prior * num_buckets
    ratios = (
        (target_count * raw_total / raw_count + prior_total)
        / (target_total + prior_total)
        for target_count, raw_count in zip(target_counts, raw_counts, strict=True)
    )
    return QualityRules(tuple(round(math.log(ratio) / _UNIT) for ratio in ratios))


def evaluate_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute quality metrics and flags for every row, including duplicates and null ids.

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and
      ``SYMBOLS`` matches.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    * ``base_failed``: the text has too few words or too many repeated words.
    * ``kept``: ``base_failed`` is false and ``log_ratio`` is at or above the threshold.

    A null or empty text gets 0 for all counts and the ratio, and fails. Runtime is O(n log n) in
    the text length.
    """
    return docs.select("doc_id", F.inline(F.array(_evaluate_rules(rules))))


def filter_by_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that ``evaluate_quality`` flags as ``kept``, with all their columns."""
    return docs.where(_evaluate_rules(rules)["kept"])


def _estimate_duplicate_count(docs: DataFrame) -> Column:
    """Estimate how many ``docs`` share each row's text.

    Uses the median count of the row's fingerprint buckets, corrected for hash collisions.
    """
    fingerprints = docs.select(F.explode_outer(_fingerprint_buckets()).alias("mark"))
    count_by_bucket = dict(fingerprints.groupBy("mark").count().collect())
    counts = [count_by_bucket.get(bucket, 0) for bucket in range(_FINGERPRINT_BUCKETS)]
    median_count = statistics.median(counts)
    noise_floor = math.ceil(median_count + 3 * math.sqrt(median_count))
    lookup = _constant_array([max(count - noise_floor, 1) for count in counts])
    sorted_counts = F.sort_array(
        F.transform(_fingerprint_buckets(), lambda bucket: lookup[bucket])
    )
    return let(
        sorted_counts, lambda values: values[F.shiftright(F.size(values) - 1, 1)]
    )


def _fingerprint_buckets() -> Column:
    """Return the buckets of a text's lowest clause hashes. The full text counts as a clause too."""
    segments = F.split(_text(), _CLAUSE_END)
    clauses = F.filter(
        segments, lambda segment: F.octet_length(segment) >= _MIN_CLAUSE_BYTES
    )
    hashes = F.transform(
        F.array_append(clauses, _text()), lambda clause: F.xxhash64(clause)
    )
    lowest_hashes = F.slice(
        F.sort_array(F.array_distinct(hashes)), 1, _NUM_FINGERPRINTS
    )
    return F.transform(
        lowest_hashes, lambda value: F.pmod(value, F.lit(_FINGERPRINT_BUCKETS))
    )


def _constant_array(values: Sequence[int]) -> Column:
    """Build an array from one string that Spark constant-folds, avoiding a literal per value."""
    return F.split(F.lit(json.dumps(values)[1:-1]), ", ").cast("array<long>")


def _evaluate_rules(rules: QualityRules) -> Column:
    def compute_metrics(words: Column, hashes: Column, bigrams: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.regexp_count(_text(), F.lit(SYMBOLS)).alias("n_symbols"),
            _count_repeated_lines().alias("n_dup_lines"),
            _count_repeated_words(words, bigrams).alias("n_repeat_words"),
            _log_ratio(F.concat(hashes, bigrams), rules.weights).alias("log_ratio"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        counts = {name: metrics[name].cast("long") for name in names}
        failed = (counts["n_words"] < rules.min_words) | (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        return F.struct(
            *(count.alias(name) for name, count in counts.items()),
            failed.alias("base_failed"),
            (~failed & (metrics["log_ratio"] >= rules.min_log_ratio)).alias("kept"),
            metrics["log_ratio"].alias("log_ratio"),
        )

    def metrics_from_words(words: Column) -> Column:
        return let(
            _word_hashes(words),
            lambda hashes: let(
                _pair_hashes(hashes),
                lambda bigrams: compute_metrics(words, hashes, bigrams),
            ),
        )

    return let(let(_words(), metrics_from_words), apply_thresholds)


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _words() -> Column:
    return F.regexp_extract_all(_text(), F.lit(WORD_PATTERN), 0)


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _pair_hashes(hashes: Column) -> Column:
    return F.transform(
        array_tail(hashes), lambda next_hash, i: F.xxhash64(hashes[i], next_hash)
    )


def _log_ratio(ngrams: Column, weights: tuple[int, ...]) -> Column:
    lookup = _constant_array(weights)
    num_buckets = F.lit(len(weights))

    def add_weight(acc: Column, ngram: Column) -> Column:
        return acc + lookup[F.pmod(ngram, num_buckets)]

    def mean_weight(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0).cast("long"), add_weight)
        return total * _UNIT / F.greatest(F.size(values), F.lit(1))

    return let(ngrams, mean_weight)


def _count_repeated_lines() -> Column:
    lines = F.filter(F.split(_text(), "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda values: F.size(values) - F.size(F.array_distinct(values)))


def _count_repeated_words(words: Column, bigrams: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorts windows by hash to find candidates, then sorts those by text to rule out collisions.
    """

    def decode_window(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        window = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        lengths = F.zip_with(
            starts,
            array_tail(starts),
            lambda a, b: F.least(b - a, F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def count_repeats(window_hashes: Column) -> Column:
        entries = F.transform(
            window_hashes, lambda value, i: F.shiftleft(value, 32) + i
        )
        candidates = F.transform(
            _find_duplicates(entries, lambda entry: F.shiftright(entry, 32)),
            decode_window,
        )
        starts = F.sort_array(
            _find_duplicates(candidates, lambda candidate: candidate["window"])["start"]
        )
        all_distinct = F.size(F.array_distinct(window_hashes)) == F.size(window_hashes)
        return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    return let(_pair_hashes(bigrams), count_repeats)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Values must sort by that key first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: key(value).isin(
                key(F.get(sorted_values, i - 1)), key(F.get(sorted_values, i + 1))
            ),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
