"""Test the Chosen Path similarity join against brute-force all-pairs Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from listinglake.llm.chosen_path import ChosenPathPlan
from listinglake.llm.jaccard_join import (
    JoinOptions,
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from listinglake.llm.queries import near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    with_columns,
    words_of,
)


def brute_force_links(rows):
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, text in sorted(rows)
        if (words := words_of(text))
    }
    edges = {}
    for a, b in combinations(shingles, 2):
        if 0.8 <= len(shingles[a]) / len(shingles[b]) <= 1.25:
            overlap = len(shingles[a] & shingles[b])
            if 5 * overlap >= 4 * (
                union_size := len(shingles[a]) + len(shingles[b]) - overlap
            ):
                edges[a, b] = overlap / union_size
    return edges


def brute_force_clusters(rows):
    edges = brute_force_links(rows)
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    while any(cluster_ids[a] != cluster_ids[b] for a, b in edges):
        for a, b in edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    endpoints = [endpoint for edge in edges for endpoint in edge]
    return sorted(
        (doc_id, cluster_id, endpoints.count(doc_id))
        for doc_id, cluster_id in cluster_ids.items()
    )


@pytest.fixture(scope="module")
def rows():
    """Build a large near-duplicate cluster, a chain, a shared passage and a pair at Jaccard 0.8."""
    rng = random.Random(5)
    original = generate_words(rng, 120)
    passage = generate_words(rng, 60)
    chain_words = generate_words(rng, 300)
    boundary_doc = generate_words(rng, 104)
    long_doc = generate_words(rng, 20_000)
    texts = [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(90)]
    texts += [passage + generate_words(rng, 25) for _ in range(60)]
    texts += [chain_words[start : start + 104] for start in range(0, 190, 10)]
    texts += [
        boundary_doc,
        boundary_doc[:84],
        boundary_doc[:83],
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        ["a", "b"],
        ["a", "c"],
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2 + ["a\n b"]
    rng.shuffle(texts)
    return [(7 * i - 30, text) for i, text in enumerate(texts)]


def test_split_buckets_and_tiled_cells_count_each_edge_once(spark, rows, either_join):
    docs_df = with_columns(
        create_documents_df(spark, rows + rows[:20]),
        "digest",
        "home",
        "class_id",
        "size",
    )
    result_df = near_duplicate_classes(
        docs_df, JoinOptions(bucket_size=12, block_size=16)
    )
    assert sorted(row[:3] for row in result_df.collect()) == brute_force_clusters(rows)


def test_similar_pairs_contain_only_representatives(spark, rows):
    representatives = {
        tuple(words_of(text)): (doc_id, text) for doc_id, text in reversed(rows)
    }
    pairs = similar_pairs(create_documents_df(spark, rows)).collect()
    assert sorted(pairs) == sorted(
        (*edge, jaccard)
        for edge, jaccard in brute_force_links(representatives.values()).items()
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = near_duplicates(spark, sample_dir).collect()
    assert sorted(row[:3] for row in actual) == brute_force_clusters(rows)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = " ".join(generate_words(random.Random(6), 80))
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (4, None),
        (5, None),
        (None, text),
    ]
    docs_df = with_columns(create_documents_df(spark, rows), "class_id")
    deduplicated_rows = drop_near_duplicates(docs_df).orderBy("doc_id").collect()
    assert [(row.doc_id, row.class_id) for row in deduplicated_rows] == [
        (doc_id, "own class_id") for doc_id in (None, 2, 4, 5)
    ]


def test_higher_recall_requires_more_runs():
    run_counts = [
        ChosenPathPlan.reaching(recall, 0.8).runs for recall in (0.9, 0.99, 0.9999)
    ]
    assert run_counts == sorted(set(run_counts))
    with pytest.raises(ValueError, match="recall"):
        ChosenPathPlan.reaching(1.0, 0.8)
