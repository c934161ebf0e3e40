"""End-to-end tests for the CLI commands, from arguments to output files."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from listinglake import SOLD, cli
from tests.support.files import read_column, list_visible_names, write_file
from tests.support.tables import page, make_pull, replies, write_tables

SALE = {"MlsStatus": "Closed", "PropertyType": "Residential"}


@pytest.fixture
def data_dir(tmp_path):
    stored_records = [
        {
            "record_id": month,
            "ListingKey": f"old{month}",
            "CloseDate": date(2026, month, 9),
            **SALE,
        }
        for month in (1, 2)
    ]
    response_body = page({"ListingKey": "new2", "CloseDate": "2026-02-09", **SALE})
    return write_tables(
        tmp_path / "tables",
        property_records=stored_records,
        feed_pulls=[make_pull(1)],
        feed_pages=replies((1, "p1", 200, response_body)),
    )


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "raw"


@pytest.fixture
def run(spark, folder):
    return lambda *args: cli.main([*args, "--folder", str(folder), "--dataset", "sold"])


def test_combine_supports_custom_prefix_and_single_file_output(run, folder):
    write_file(
        folder / "Closed1.csv", "ListingKey,PropertyType", "C1,Residential", "C2,Land"
    )
    run("combine", "--sold-prefix", "Closed", "--single-file")
    output_bytes = (folder / SOLD.history_file).read_bytes()
    assert output_bytes == b"ListingKey,PropertyType\r\nC1,Residential\r\n"


def test_rebuild_then_refresh(run, data_dir, folder):
    run("rebuild", "--tables", data_dir)
    assert read_column(folder / SOLD.history_file) == ["old1", "old2"]
    run("refresh", "--tables", data_dir, "--month", "202602")
    assert read_column(folder / SOLD.history_file) == ["old1", "new2"]


def test_backfill_then_extract_then_extend(run, data_dir, folder, tmp_path):
    run("backfill", "--tables", data_dir, "--months", "202501", "202601")
    assert list_visible_names(folder) == ["Sold202601.csv"]
    run("extract", "--tables", data_dir, "--month", "202602")
    run("extend", "--histories", str(tmp_path / "histories"))
    increment_path = tmp_path / "histories" / "sold" / "increment-000001.csv"
    assert sorted(read_column(increment_path)) == ["new2", "old1"]


def test_live_feed_requires_token(run, folder, monkeypatch):
    monkeypatch.delenv(cli.TOKEN_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="token"):
        run(
            "extract",
            "--feed-url",
            "https://feed.example/Property",
            "--month",
            "202602",
        )
    assert not folder.exists()


def test_live_feed_supports_additional_origins_and_key_ranges(
    spark, tmp_path, monkeypatch
):
    # The token and both hosts are fake, and no network requests are made.
    def fake_transport(url, headers):
        return (
            (200, page(link="https://other.example/2"))
            if "$select" in url
            else (403, "expired")
        )

    monkeypatch.setenv(cli.TOKEN_ENV_VAR, "made-up")
    monkeypatch.setattr(
        cli, "FeedClient", partial(cli.FeedClient, transport=fake_transport)
    )
    options = (
        "--dataset sold --month 202602 --window-days 31 --key-bounds 5 --connections 2"
    )
    hosts = (
        "--feed-url https://feed.example/Property --other-origins https://other.example"
    )
    cli.main(
        ["stopped", *options.split(), *hosts.split(), "--output", str(tmp_path / "out")]
    )
    report_df = spark.read.parquet(str(tmp_path / "out")).select(
        "http_status", "error_message"
    )
    assert report_df.collect() == [(403, "expired")] * 3


def test_recode_and_fill_write_to_output_directory(run, folder, tmp_path):
    write_file(
        folder / "Sold1.csv", "PostalCode,Latitude,Longitude", "90001,34,-118", "90001"
    )
    run("recode", "--encoding", "cp1252", "--output", str(tmp_path / "out"))
    run("fill", "--output", str(tmp_path / "out"))
    assert list_visible_names(tmp_path / "out") == ["Sold1.csv", "Sold1_filled.csv"]
    assert read_column(tmp_path / "out" / "Sold1_filled.csv", "Latitude") == [
        "34",
        "34.0",
    ]


def test_query_writes_result_to_parquet(spark, data_dir, tmp_path):
    cli.main(
        [
            "query",
            "filter_status",
            "--tables",
            data_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
