"""Test quality counts against a Python reference and predictions against held-out labels."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest

from listinglake.llm.quality import (
    fit_quality_rules,
    evaluate_quality,
    filter_by_quality,
)
from listinglake.llm.tables import read_table, read_trusted_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    get_physical_plan,
    generate_words,
    uses_python_workers,
    with_columns,
    words_of,
)


def compute_quality_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def neutral_rules(spark):
    return fit_quality_rules(
        create_documents_df(spark, []), create_documents_df(spark, [])
    )


def test_counts_match_reference_for_edge_case_and_long_texts(spark, neutral_rules):
    rng = random.Random(8)
    repeated_passage = generate_words(rng, 15, 10**9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a#\n\n \na#\na#\r\n<b>\n \n",
        "a b a b a",
        "a b c x a b c",
    ]
    texts += [" ".join(generate_words(rng, 70, 6)) for _ in range(10)]
    texts += [
        " ".join(generate_words(rng, 60_000) * 2),
        " ".join(repeated_passage * 2 + generate_words(rng, 30)),
    ]
    docs_df = with_columns(
        create_documents_df(spark, enumerate(texts)), "kept", "n_words", "ngrams"
    )
    scored_rows = sorted(evaluate_quality(docs_df, neutral_rules).collect())
    assert [row[1:7] for row in scored_rows] == [
        compute_quality_counts(text) for text in texts
    ]
    assert [(row.kept, row.log_ratio) for row in scored_rows] == [
        (not row.base_failed, 0) for row in scored_rows
    ]
    assert scored_rows[-1].kept


def test_filter_preserves_columns_duplicates_and_rows_at_threshold(
    spark, neutral_rules
):
    text = " ".join(generate_words(random.Random(9), 50))
    docs_df = with_columns(
        create_documents_df(spark, [(1, text), (1, text), (None, text), (2, None)]),
        "kept",
    )
    filtered_df = filter_by_quality(docs_df, replace(neutral_rules, min_log_ratio=0))
    assert filtered_df.collect() == [
        (doc_id, text, "own kept") for doc_id in (1, 1, None)
    ]


def test_log_ratio_separates_held_out_high_quality_from_low_quality_texts(
    spark, sample_dir
):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(
        docs_df, read_trusted_ids(spark, sample_dir).where("doc_id % 5 != 0")
    )
    scored_df = evaluate_quality(docs_df, rules)
    assert not uses_python_workers(scored_df) and "Exchange" not in get_physical_plan(
        scored_df
    )
    rows = [
        row
        for row in scored_df.join(labels_df, "doc_id").collect()
        if not row.base_failed
    ]
    high_quality_passed = [
        row.kept for row in rows if row.quality == 1 and row.doc_id % 5 == 0
    ]
    low_quality_passed = [row.kept for row in rows if row.quality == 0]
    assert sum(high_quality_passed) >= 0.97 * len(high_quality_passed)
    assert sum(low_quality_passed) <= 0.25 * len(low_quality_passed)


@pytest.mark.parametrize("edits", [0, 2])
def test_predictions_are_stable_when_a_third_of_corpus_is_duplicates(
    spark, sample_dir, edits
):
    docs_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    trusted_ids_df = read_trusted_ids(spark, sample_dir)
    original = min(
        docs_df.join(trusted_ids_df, "doc_id")
        .where("length(text) BETWEEN 1500 AND 3000")
        .collect()
    )
    train_ids_df = trusted_ids_df.where(f"doc_id != {original.doc_id}")
    rng = random.Random(10)
    words = original.text.split(" ")
    duplicates = [
        (-i - 1, " ".join(apply_random_edits(rng, words, edits)))
        for i in range(docs_df.count() // 2)
    ]

    def fit_predict(corpus_df):
        scored_df = evaluate_quality(
            corpus_df, fit_quality_rules(corpus_df, train_ids_df)
        )
        return dict(scored_df.select("doc_id", "kept").collect())

    before = fit_predict(docs_df)
    after = fit_predict(docs_df.union(create_documents_df(spark, duplicates)))
    assert before[original.doc_id] and all(after[doc_id] for doc_id, _ in duplicates)
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) <= 0.002 * len(
        before
    )
