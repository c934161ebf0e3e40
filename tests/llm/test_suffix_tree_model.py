"""Test the distributed suffix tree model against a dict-based reference and on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from listinglake.llm import suffix_tree_model, token_packets
from listinglake.llm.queries import suffix_tree_scores
from listinglake.llm.suffix_tree_model import score_documents, train_suffix_tree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    with_columns,
    words_of,
)

END = ""


def histories(text):
    tokens = [END, *words_of(ascii_lower(text)), END]
    return [
        (tuple(tokens[max(i - 4, 0) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


class ReferenceSuffixTree:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for history, token in (pair for text in texts for pair in histories(text)):
            for start in range(len(history) + 1):
                self.after[history[start:]][token] += 1
        total = self.after[()].total()
        self.states = {()}
        for context, counts in self.after.items():
            if context:
                divergence = sum(
                    n
                    * math.log(
                        self.predict(context, w, 1) / self.predict(context[1:], w, 1)
                    )
                    for w, n in counts.items()
                )
                if divergence >= 0.5 * math.log1p(total):
                    self.states.update(context[start:] for start in range(len(context)))

    def predict(self, context, token, held_out_count=0):
        counts = self.after[context]
        backoff_prob = (
            self.predict(context[1:], token, held_out_count)
            if context
            else 1 / (len(counts) + 1)
        )
        count_of_counts = Counter(counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        counts = counts - Counter({token: held_out_count})
        if not counts:
            return backoff_prob
        smoothed_count = (
            max(counts[token] - discount, 0) + discount * len(counts) * backoff_prob
        )
        return smoothed_count / counts.total()

    def score(self, text):
        log_prob = 0
        for (history, token), count in Counter(histories(text)).items():
            while history not in self.states:
                history = history[1:]
            log_prob += count * math.log10(self.predict(history, token))
        return log_prob


def generate_markov_sequence(rng, length):
    """Generate random letters in which "c" always follows "a b" and "E" always follows "d"."""
    words = []
    for _ in range(length):
        forced_word = (
            "c" if words[-2:] == ["a", "b"] else "E" if words[-1:] == ["d"] else None
        )
        words.append(forced_word or rng.choice("abcdf"))
    return " ".join(words)


@pytest.mark.parametrize("fan_out", [4, 256])
def test_scores_match_reference_tree(spark, tmp_path, monkeypatch, fan_out):
    monkeypatch.setattr(token_packets, "_FAN_OUT", fan_out)
    rng = random.Random(7)
    train_texts = [
        generate_markov_sequence(rng, rng.randrange(120)) for _ in range(80)
    ] + EDGE_CASE_TEXTS * 2
    texts = [*train_texts, generate_markov_sequence(rng, 50_000), "a b never seen e"]
    docs_df = with_columns(
        create_documents_df(spark, enumerate(texts)), "bucket", "score", "count"
    )
    train_df = docs_df.where(f"doc_id < {len(train_texts)}").repartition(4)
    model = train_suffix_tree(train_df, str(tmp_path / "a model"), trunk_share=0.002)
    reference = ReferenceSuffixTree(train_texts)

    assert {("a", "b"), ("d",)} <= reference.states and (
        "f",
        "c",
    ) not in reference.states
    assert model.states == len(reference.states)
    for state in reference.states:
        total_prob = sum(
            reference.predict(state, token)
            for token in [*reference.after[()], "unknown"]
        )
        assert total_prob == pytest.approx(1)
    scored_rows = sorted(score_documents(docs_df, model).collect())
    assert [row.score for row in scored_rows] == pytest.approx(
        [reference.score(text) for text in texts]
    )
    assert (scored_rows[-1].n_tokens, scored_rows[-1].n_known) == (6, 4)


def test_rare_predictive_context_is_not_pruned(spark, tmp_path):
    train_texts = ["a b " * 50_000, *["rare pair"] * 2]
    model = train_suffix_tree(
        create_documents_df(spark, enumerate(train_texts)), str(tmp_path / "model")
    )
    (row,) = score_documents(
        create_documents_df(spark, [(0, "rare pair")]), model
    ).collect()
    reference = ReferenceSuffixTree(train_texts)
    assert ("rare",) in reference.states
    assert row.score == pytest.approx(reference.score("rare pair"), rel=1e-10)


@pytest.mark.parametrize(("trunk_share", "wave_tokens"), [(2, 10**6), (0.02, 500)])
def test_scores_are_independent_of_trunk_share_and_wave_tokens(
    spark, tmp_path, monkeypatch, trunk_share, wave_tokens
):
    monkeypatch.setattr(suffix_tree_model, "_WAVE_TOKENS", wave_tokens)
    rng = random.Random(11)
    train_texts = [
        generate_markov_sequence(rng, rng.randrange(60)) for _ in range(60)
    ] + EDGE_CASE_TEXTS * 2
    # Only the four-word context predicts the next token; its suffixes are kept as ancestor nodes.
    train_texts += ["p x y z q", "r x y z s"] * 12
    texts = [
        *train_texts,
        generate_markov_sequence(rng, 500),
        "p x y z s",
        "r x y z never seen",
    ]
    docs_df = create_documents_df(spark, enumerate(texts, -5))
    train_df = create_documents_df(spark, enumerate(train_texts))
    model = train_suffix_tree(
        train_df, str(tmp_path / "model"), trunk_share=trunk_share
    )
    reference = ReferenceSuffixTree(train_texts)

    assert ("p", "x", "y", "z") in reference.states
    assert model.branch_states > 0 and model.states == len(reference.states)
    for row, text in zip(
        sorted(score_documents(docs_df, model).collect()), texts, strict=True
    ):
        assert row.score == pytest.approx(reference.score(text), rel=1e-10)
        assert row.n_in_context == sum(
            history[-1:] in reference.states for history, _ in histories(text)
        )


def test_empty_model_aggregates_scores_for_duplicate_doc_ids(spark, tmp_path):
    model = train_suffix_tree(create_documents_df(spark, []), str(tmp_path / "model"))
    scored_df = score_documents(
        create_documents_df(spark, [(-1, "a b"), (-1, "a b"), (None, "c")]), model
    )
    assert scored_df.collect() == [(-1, 6, 0, 0, 0.0, 0.0)]


def test_held_out_perplexity_is_well_below_unigram_baseline(spark, sample_dir):
    rows = suffix_tree_scores(spark, sample_dir).where("held_out").collect()
    assert all(-math.inf < row.score < 0 for row in rows)
    gain = sum(row.score - row.base_score for row in rows) / sum(
        row.n_tokens for row in rows
    )
    assert 10**-gain < 0.7
