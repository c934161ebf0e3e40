"""Test the pipeline on a synthetic corpus with a case targeting each stage."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from listinglake.llm.queries import WORD_TOKENIZER
from listinglake.llm.tables import read_table
from listinglake.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import apply_random_edits, generate_words, with_columns


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    original = generate_words(rng, 200)
    unique_prefix = generate_words(rng, 90)
    benchmark_item = generate_words(rng, 12)
    words_by_case = {
        "clean": original,
        "copy": original,
        "near copy": apply_random_edits(rng, original, 1),
        "quoting": unique_prefix + original[20:80],
        "leaking": generate_words(rng, 70) + benchmark_item,
        "short": original[:20],
        "repetitive": ["again"] * 99,
        "long": generate_words(rng, 30_000),
        "empty": [],
    }
    return {name: " ".join(words) for name, words in words_by_case.items()} | {
        "null": None
    }


@pytest.fixture(scope="module")
def corpus_dir(texts, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": list(texts.values()),
            "source": list(texts),
            "n_chars": [text and len(text) or None for text in texts.values()],
        },
        "labels": {"doc_id": [0, 7], "quality": [1, None], "toxic": [None, 0]},
        "benchmark": {
            "item_id": [1],
            "text": [" ".join(texts["leaking"].split()[-12:])],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", {"short", "repetitive", "empty", "null"}),
        ("near_duplicates", {"copy", "near copy"}),
        ("substring_dedup", {"copy"}),
        ("decontamination", {"leaking"}),
    ],
)
def test_each_stage_drops_only_its_target_documents(
    spark, texts, corpus_dir, stage, dropped
):
    docs_df = with_columns(
        read_table(spark, corpus_dir, "documents"), "kept", "spans", "class_id"
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert sorted(row.source for row in rows) == sorted(set(texts) - dropped)
    assert all(row.n_chars == len(row.text) for row in rows if row.text)


def test_full_pipeline_returns_token_ids_of_cleaned_text(spark, texts, corpus_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected_texts = {
        0: texts["clean"],
        3: " ".join(texts["quoting"].split()[:90]),
        7: texts["long"],
    }
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in expected_texts.items()
    }


def test_empty_corpus_returns_no_rows(spark, empty_text_dir):
    assert corpus_pipeline.run(spark, empty_text_dir).collect() == []
