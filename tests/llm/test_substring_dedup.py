"""Test substring deduplication against a brute-force index of all word windows."""

from __future__ import annotations

import random

import pytest

from listinglake.llm.substring_dedup import (
    strip_repeated_spans,
    remove_repeats,
    find_repeated_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    with_columns,
    words_of,
)


def find_duplicate_word_positions(rows, window):
    first_doc_ids, duplicate_positions = {}, set()
    for doc_id, text in sorted(rows):
        words = words_of(text)
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                duplicate_positions.update(
                    (doc_id, pos) for pos in range(start, start + window)
                )
    return duplicate_positions


def get_span_word_positions(spans_df):
    positions = [
        (doc_id, pos)
        for doc_id, start, end in spans_df.collect()
        for pos in range(start, end)
    ]
    assert len(positions) == len(set(positions))
    return set(positions)


def test_finds_all_duplicate_windows_with_skewed_anchors(spark, either_join):
    rng = random.Random(1)
    passage = generate_words(rng, 70)
    line = generate_words(rng, 30)
    original = generate_words(rng, 200)
    contexts = [generate_words(rng, 40) for _ in range(12)]
    texts = [
        rng.choice(contexts) + passage + generate_words(rng, 30) for _ in range(40)
    ]
    texts += [
        rng.choice(contexts)[20:] + line + generate_words(rng, 40) for _ in range(40)
    ]
    texts += [apply_random_edits(rng, original, rng.randrange(3)) for _ in range(60)]
    rng.shuffle(texts)
    rows = [(i - 9, " ".join(words)) for i, words in enumerate(texts)]
    assert get_span_word_positions(
        find_repeated_spans(create_documents_df(spark, rows), crowd=8)
    ) == find_duplicate_word_positions(rows, 50)


@pytest.mark.parametrize("window", [1, 11])
def test_spans_match_reference_for_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(generate_words(rng, rng.randrange(60), 2))) for n in range(40)]
    spans_df = find_repeated_spans(create_documents_df(spark, rows), window)
    assert get_span_word_positions(spans_df) == find_duplicate_word_positions(
        rows, window
    )


def test_strip_repeated_spans_handles_edge_cases_long_texts_and_exact_threshold(spark):
    rng = random.Random(3)
    long_doc = generate_words(rng, 30_000)
    short_doc = generate_words(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        "\n".join(apply_random_edits(rng, long_doc, 200)),
    ]
    texts += [
        " ".join(words)
        for words in (long_doc[:49], long_doc[100:150], short_doc + short_doc)
    ]
    rows = list(enumerate(texts))
    duplicate_positions = find_duplicate_word_positions(rows, 50)
    docs_df = with_columns(
        create_documents_df(spark, rows), "start", "spans", "n_removed", "anchor"
    )
    result = sorted(strip_repeated_spans(docs_df).collect())
    for (doc_id, text), row in zip(rows, result, strict=True):
        expected_words = [
            word
            for pos, word in enumerate(words_of(text))
            if (doc_id, pos) not in duplicate_positions
        ]
        assert words_of(row.text) == expected_words
        assert row.n_removed == len(words_of(text)) - len(expected_words)
        assert row.n_removed or row.text == text
    assert [row.n_removed for row in result[-3:]] == [0, 50, 0]


def test_remove_repeats_preserves_whitespace_and_columns_and_drops_emptied_rows(spark):
    passage = " ".join(generate_words(random.Random(4), 55))
    text_with_passage = f"  Before\n\n{passage}\tand  after\n"
    rows = [
        (1, passage),
        (1, passage),
        (2, text_with_passage),
        (2, text_with_passage),
        (3, passage),
        (4, None),
    ]
    docs_df = with_columns(
        create_documents_df(spark, [*rows, (None, passage)]), "spans", "row", "kept"
    )
    result_df = remove_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    assert [row[:2] for row in result_df.orderBy("doc_id").collect()] == [
        (None, passage),
        *[(1, passage)] * 2,
        *[(2, "  Before\n\nand  after\n")] * 2,
        (4, None),
    ]
    assert result_df.select("spans", "kept").distinct().collect() == [
        ("own spans", "own kept")
    ]
