"""Test benchmark matching against a brute-force comparison of all pairs of word offsets."""

from __future__ import annotations

import random
import re
from os.path import commonprefix

import pytest

from listinglake.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from listinglake.runtime import create_small_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_words,
    with_columns,
)


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_matches(rows, items):
    for item_id, item_words in (
        (item_id, split_normalized_words(text)) for item_id, text in items
    ):
        for doc_id, doc_words in (
            (doc_id, split_normalized_words(text)) for doc_id, text in rows
        ):
            for i in range(len(item_words)):
                for j in (
                    j for j, word in enumerate(doc_words) if word == item_words[i]
                ):
                    length = len(
                        commonprefix(
                            [item_words[i:], doc_words[j : j + len(item_words)]]
                        )
                    )
                    yield item_id, i, length, doc_id, j, min(len(item_words), 10)


@pytest.fixture(scope="module")
def case():
    rng = random.Random(10)
    item_words = generate_words(rng, 25)
    items = [
        " ".join(item_words),
        " ".join(item_words[5:20]),
        "Two, words",
        "中文",
        "again " * 12,
        "?!",
        None,
    ]
    items += [" ".join(generate_words(rng, 14, 2)) for _ in range(4)]
    texts = [
        *EDGE_CASE_TEXTS,
        "-".join(item_words[3:13]).upper(),
        " ".join(item_words[:9]),
        " ".join(item_words[9:16]),
    ]
    texts += [
        "two_WORDS two words two",
        " ".join(generate_words(rng, 20_000) + item_words + item_words[:11]),
    ]
    texts += [" ".join(generate_words(rng, 150, 2)) for _ in range(6)]
    return list(enumerate(texts)), [(f"item {i}", text) for i, text in enumerate(items)]


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_finds_contamination_with_single_and_multiple_blocks(spark, case, block_bytes):
    rows, items = case
    expected = {doc_id: (set(), set(), [0]) for doc_id, _ in rows}
    for item_id, _, length, doc_id, start, min_length in brute_force_matches(
        rows, items
    ):
        if length >= min_length:
            expected[doc_id][0].update(range(start, start + length))
            expected[doc_id][1].add(item_id)
            expected[doc_id][2].append(length)
    docs_df = with_columns(
        create_documents_df(spark, rows + rows[8:10]), "item_id", "spans", "n_words"
    )
    benchmark_df = create_small_frame(
        spark, items + items[:1], "item_id string, text string"
    )
    actual = sorted(
        find_contamination(docs_df, benchmark_df, block_bytes=block_bytes).collect()
    )
    assert [row[:5] for row in actual] == [
        (
            doc_id,
            len(split_normalized_words(text)),
            len(hit_offsets),
            sorted(item_ids),
            max(lengths),
        )
        for (doc_id, text), (hit_offsets, item_ids, lengths) in zip(
            rows, expected.values(), strict=True
        )
    ]


def test_returns_longest_earliest_match_for_each_item_suffix(spark, case):
    rows, items = case
    best_matches = {}
    for match in sorted(
        brute_force_matches(rows, items), key=lambda match: (-match[2], *match[3:])
    ):
        best_matches.setdefault(match[:2], match[:5])
    benchmark_df = create_small_frame(spark, items, "item_id string, text string")
    actual = longest_matches(
        create_documents_df(spark, rows[::-1]), benchmark_df
    ).collect()
    assert sorted(actual) == sorted(best_matches.values())


def test_removes_contaminated_rows_and_keeps_all_for_empty_benchmark(spark):
    rows = [(1, "a leaked line")] * 2 + [(None, "Leaked line"), (2, "clean"), (3, None)]
    docs_df = with_columns(create_documents_df(spark, rows), "n_hit")
    benchmark_df = create_small_frame(
        spark, [(None, "leaked line")], "item_id long, text string"
    )
    clean_rows = remove_contaminated(docs_df, benchmark_df).collect()
    assert sorted(clean_rows) == [(2, "clean", "own n_hit"), (3, None, "own n_hit")]
    assert remove_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
