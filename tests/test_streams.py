"""Tests that streaming results match batch SQL regardless of batch boundaries and restarts."""

from __future__ import annotations

import itertools
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from listinglake import DATASETS
from listinglake.queries.sql import load_statements
from listinglake.sources import tables
from listinglake.sources.versioned_table import VersionedTable
from listinglake.streaming.files import HistoryStream
from listinglake.streaming.pages import PageExport
from listinglake.streaming.updates import (
    DailyStatusCounts,
    LatestRecords,
    MonthlySoldTotals,
)
from tests.support.duck import assert_tables_equal, run_sql
from tests.support.files import read_csv, list_visible_names
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.stops import inject_failure
from tests.support.tables import append_rows, write_tables


@pytest.fixture
def replay(spark, tmp_path):
    """Stream a table in three batches, failing before one commit and right after another."""

    def run_replay(table, start_query, commit_method="upsert"):
        rows = generate_edge_case_tables()
        if table != "feed_pages":
            Random(8).shuffle(rows[table])
        first_batch, *later_batches = itertools.batched(
            rows[table], len(rows[table]) // 3 + 1
        )
        data_dir = write_tables(tmp_path / "tables", **{**rows, table: first_batch})

        def process_available():
            start_query(
                tables.stream_table(spark, data_dir, table, 1), data_dir
            ).awaitTermination()

        process_available()
        for batch in later_batches:
            append_rows(tmp_path / "tables", table, batch)
        for options in ({}, {"after": 1, "late": True}):
            with inject_failure(VersionedTable, commit_method, **options):
                with pytest.raises(StreamingQueryException, match="Stop"):
                    process_available()
        process_available()

    return run_replay


def assert_matches_sql(df, query_name, data_dir):
    expected = run_sql(load_statements()[query_name], data_dir)
    assert_tables_equal(df.select(*expected.column_names).toArrow(), expected)


def test_latest_records(spark, replay, odd_dir, tmp_path):
    latest = LatestRecords(spark, str(tmp_path / "out"))
    replay("property_updates", lambda updates, _: latest.start(updates))
    assert_matches_sql(latest.read(), "stream_latest_records", odd_dir)


def test_latest_records_is_stateless_and_deduplication_uses_rocksdb(
    spark, odd_dir, tmp_path
):
    def get_state_operators(job):
        query = job.start(tables.stream_table(spark, odd_dir, "property_updates"))
        query.awaitTermination()
        return query.lastProgress.stateOperators

    assert get_state_operators(LatestRecords(spark, str(tmp_path / "latest"))) == []
    [operator] = get_state_operators(DailyStatusCounts(spark, str(tmp_path / "counts")))
    assert (
        operator.operatorName == "dedupe"
        and "rocksdbGetCount" in operator.customMetrics
    )


def test_latest_records_across_many_micro_batches(spark, configure, odd_dir, tmp_path):
    configure("spark.sql.shuffle.partitions", 2)
    for batch in itertools.batched(generate_edge_case_tables()["property_updates"], 18):
        append_rows(tmp_path, "property_updates", batch)
    latest = LatestRecords(spark, str(tmp_path / "out"))
    updates = tables.stream_table(
        spark, str(tmp_path), "property_updates", files_per_batch=1
    )
    latest.start(updates).awaitTermination()
    assert (tmp_path / "out" / "listings" / "00000017-full").is_dir()
    assert_matches_sql(latest.read(), "stream_latest_records", odd_dir)


def test_daily_status_counts(spark, replay, odd_dir, tmp_path):
    counts = DailyStatusCounts(spark, str(tmp_path / "out"))
    replay(
        "property_updates",
        lambda updates, _: counts.start(updates),
        commit_method="replace",
    )
    assert_matches_sql(counts.read(), "stream_daily_status_counts", odd_dir)


def test_monthly_sold_totals(spark, replay, odd_dir, tmp_path):
    totals = MonthlySoldTotals(spark, str(tmp_path / "out"))

    def start_query(updates, data_dir):
        return totals.start(tables.records(spark, data_dir), updates)

    replay("property_updates", start_query, commit_method="replace")
    assert_matches_sql(totals.read(), "stream_monthly_sold_totals", odd_dir)


def test_page_export(spark, replay, odd_dir, tmp_path):
    out_dir = tmp_path / "out"
    export = PageExport(spark, str(out_dir))

    def start_query(responses, data_dir):
        return export.start(
            responses, lambda: tables.read_table(spark, data_dir, "feed_pulls")
        )

    replay("feed_pages", start_query)
    assert_matches_sql(export.totals(), "stream_extract_pages", odd_dir)
    rows_written = sum(
        len(read_csv(out_dir / name)[1]) for name in list_visible_names(out_dir)
    )
    assert (
        rows_written
        == sum(row.records_exported for row in export.totals().collect())
        > 0
    )
    invalid = (
        tables.read_feed_log(spark, odd_dir)
        .chains()
        .links.where("NOT good")
        .select("page_id")
    )
    quarantine = spark.read.parquet(str(out_dir / "_quarantine" / "replies")).select(
        "page_id"
    )
    assert sorted(quarantine.collect()) == sorted(invalid.collect())


def test_history_stream(spark, replay, odd_dir, tmp_path):
    histories = HistoryStream(spark, str(tmp_path / "out"))

    def start_query(lines, data_dir):
        return histories.start(
            lines, lambda: tables.read_export_listing(spark, data_dir)
        )

    replay("snapshot_lines", start_query, commit_method="replace")
    assert_matches_sql(histories.counts(), "stream_combine_files", odd_dir)
    inputs = tables.read_input_files(spark, odd_dir)
    for dataset in DATASETS:
        expected = inputs.rows(dataset.fields).where(
            f"dataset = '{dataset.name}' AND PropertyType = 'Residential'"
        )
        actual = histories.history(dataset).rows(dataset.fields)
        assert_tables_equal(
            *(df.select(*dataset.fields).toArrow() for df in (actual, expected))
        )
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert quarantine.count() == inputs.lines().where("kind = 'broken'").count()
