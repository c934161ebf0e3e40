"""Test the text queries against reference SQL on the sample tables, and on empty input."""

from __future__ import annotations

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from listinglake.llm import queries, statements

TABLES = ("documents", "labels", "benchmark", "pages", "conversations")


@pytest.fixture(scope="module")
def database(sample_dir):
    connection = duckdb.connect()
    for name in TABLES:
        path = f"{sample_dir}/{name}.parquet"
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
    doc_ids = pq.read_table(f"{sample_dir}/documents.parquet")["doc_id"].to_pylist()
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids]
    connection.register("folds", pa.table({"doc_id": doc_ids, "held_out": held_out}))
    return connection


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.suffix_tree_scores, statements.UNIGRAM_SCORES_SQL, id="scores"
        ),
        pytest.param(
            queries.quality_verdicts, statements.QUALITY_COUNTS_SQL, id="quality"
        ),
        pytest.param(
            queries.substring_dedup, statements.SUBSTRING_DEDUP_SQL, id="substrings"
        ),
        pytest.param(
            queries.benchmark_contamination,
            statements.BENCHMARK_CONTAMINATION_SQL,
            id="leaks",
        ),
        pytest.param(queries.url_verdicts, statements.URL_RULE_MATCHES_SQL, id="urls"),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, database, query, statement):
    expected = database.sql(statement)
    result_df = query(spark, sample_dir)
    assert result_df.columns[: len(expected.columns)] == expected.columns
    rows = sorted(map(tuple, result_df.select(*expected.columns).collect()))
    assert rows == [
        tuple(pytest.approx(v, rel=1e-10) if isinstance(v, float) else v for v in row)
        for row in sorted(expected.fetchall())
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.suffix_tree_scores,
        queries.quality_verdicts,
        queries.substring_dedup,
        queries.warc_round_trip,
        queries.bpe_round_trip,
        queries.benchmark_contamination,
        queries.near_duplicates,
        queries.chat_perspectives,
        queries.token_store_round_trip,
        queries.url_verdicts,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_text_dir, query):
    assert query(spark, empty_text_dir).collect() == []
