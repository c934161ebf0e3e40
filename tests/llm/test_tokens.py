"""Test BPE encoding and the token store against ``tokenizers`` output for unchunked texts."""

from __future__ import annotations

import hashlib
import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listinglake.llm import queries
from listinglake.llm.bpe import BpeCodec, decode_documents, encode_documents
from listinglake.llm.tables import read_table
from listinglake.llm.token_store import read_token_store, write_token_store
from listinglake.llm.tokenizing import (
    ChunkEncoder,
    LibraryChunkEncoder,
    resolve_tokenizer_path,
)
from listinglake.runtime import create_small_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_words,
    with_columns,
)

TOKENIZER_NAMES = (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER)
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x85",
    "\xa0",
    "'s",
    "'",
    "a",
    "Σ",
    "é",
    "1",
    ".",
    "<|endoftext|>",
]


def get_reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_encode_and_decode_match_reference_tokenizer(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text()
    codec = BpeCodec(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    chunk_encoder = ChunkEncoder(tokenizer, LibraryChunkEncoder(tokenizer))

    @settings(deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join)
        )
    )
    def assert_matches_reference(texts):
        ids = codec.encode(pa.array(texts, pa.string()))
        expected = get_reference_token_ids(tokenizer, texts)
        assert ids.to_pylist() == expected
        flat_ids, offsets = chunk_encoder.encode(pa.array(texts, pa.string()))
        assert pa.ListArray.from_arrays(offsets, flat_ids).to_pylist() == expected
        assert codec.decode(ids).to_pylist() == [
            tokenizer.decode(token_ids, False) for token_ids in expected
        ]

    assert_matches_reference()


def test_encodes_very_long_words():
    tokenizer_json = Path(resolve_tokenizer_path(queries.WORD_TOKENIZER)).read_text()
    texts = ["a" * 50_001, "".join(random.Random(14).choices("theréin", k=50_000))]
    expected = get_reference_token_ids(Tokenizer.from_str(tokenizer_json), texts)
    assert BpeCodec(tokenizer_json).encode(pa.array(texts)).to_pylist() == expected


def test_skips_chunking_when_tokenizer_does_not_split_on_whitespace():
    config = json.loads(
        Path(resolve_tokenizer_path(queries.BYTE_TOKENIZER)).read_text()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    texts = ["one\ntwo  three", "four"]
    expected = get_reference_token_ids(Tokenizer.from_str(tokenizer_json), texts)
    assert BpeCodec(tokenizer_json).encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip_without_shuffle(spark):
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(random.Random(11), 100_000))]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    encoded_df = encode_documents(
        with_columns(create_documents_df(spark, rows), "ids").coalesce(1),
        tokenizer_path,
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    expected = get_reference_token_ids(
        Tokenizer.from_file(tokenizer_path), [text for _, text in rows]
    )
    assert [row.ids for row in encoded_df.collect()] == expected
    invalid_rows = [(1, None), (2, [None, -4, 64, 10**6, 127])]
    invalid_df = create_small_frame(spark, invalid_rows, "doc_id long, ids array<int>")
    decoded_rows = decode_documents(
        encoded_df.union(invalid_df).coalesce(1), tokenizer_path
    ).collect()
    assert decoded_rows[:-2] == [(doc_id, text or "") for doc_id, text in rows]
    assert decoded_rows[-2:] == [(1, ""), (2, "a\N{REPLACEMENT CHARACTER}")]


def test_rejects_unsupported_tokenizer_models(spark, tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(queries.WORD_TOKENIZER)).read_text()
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain BPE"):
        encode_documents(create_documents_df(spark, []), str(tmp_path / "random.json"))


def test_sample_table_digests_match_reference_tokenizer(spark, sample_dir, sample):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    sequences = get_reference_token_ids(tokenizer, [row.text for row in sample])
    texts = tokenizer.decode_batch(sequences, skip_special_tokens=False)
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == [
        (row.doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for row, ids, text in zip(sample, sequences, texts, strict=True)
    ]


def test_sample_table_round_trips_through_token_store(spark, sample_dir, sample):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    sequences = [
        [*ids, 2]
        for ids in get_reference_token_ids(tokenizer, [row.text for row in sample])
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    assert sorted(queries.token_store_round_trip(spark, sample_dir).collect()) == [
        (row.doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids, offset in zip(sample, sequences, offsets, strict=False)
    ]


def test_shards_store_edge_case_rows_in_order_and_support_range_reads(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 3)
    rng = random.Random(12)
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_words(rng, n)) for n in [40] * 30 + [50_000]
    ]
    rows = [
        (-(2**63), "least"),
        *enumerate(texts),
        *[(99, "a")] * 2,
        (99, "b"),
        (2**63 - 1, ""),
    ]
    docs_df = with_columns(
        create_documents_df(spark, [(None, "no id"), *reversed(rows)]), "start", "ids"
    )
    store_dir = tmp_path / "token store [1]"
    write_token_store(
        docs_df, str(store_dir), tokenizer_path, end_id=70_000, shard_tokens=1000
    )

    sequences = [
        [*ids, 70_000]
        for ids in get_reference_token_ids(
            Tokenizer.from_file(tokenizer_path), [t for _, t in rows]
        )
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), ids, offset in zip(rows, sequences, offsets, strict=False)
    ]
    assert sorted(read_token_store(spark, str(store_dir)).collect()) == expected
    rows_in_range = read_token_store(spark, str(store_dir), range(20, 100)).collect()
    assert sorted(rows_in_range) == [row for row in expected if 20 <= row[0] < 100]
    shard_files = sorted(store_dir.glob("*.bin"))
    assert len(shard_files) > 3
    assert np.concatenate(
        [np.fromfile(file, "<u4") for file in shard_files]
    ).tolist() == sum(sequences, [])
