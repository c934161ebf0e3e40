"""Tests for history job output: rows, ordering, columns, quarantine and rerun behavior."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from listinglake import LISTINGS, SOLD, Month
from listinglake.plans import histories
from listinglake.plans.cycle import run_monthly_refresh
from listinglake.plans.incremental import IncrementalHistory
from listinglake.sources import tables
from listinglake.sources.csv_folder import discover_files
from listinglake.sources.storage import Folder
from tests.support.files import read_column, read_csv, list_visible_names, write_file
from tests.support.stops import Stop, inject_failure
from tests.support.tables import make_feed_log, page, make_pull


@pytest.fixture
def folder(tmp_path):
    raw_dir = tmp_path / "raw"
    write_file(
        raw_dir / "Sold202601.csv",
        "ListingKey,PropertyType,ListPrice,PostalCode",
        "S1,Residential,750000,02134",
        "S2,ResidentialLease,3200,90001",
        "S3,,call agent,90002",
        "S4,residential,500000,90003",
    )
    write_file(
        raw_dir / "Sold202602.csv",
        "PropertyType,ListingKey,PostalCode,ViewYN",
        "Residential,S5,N/A,True",
        "Residential,S5,90004-1234,Y",
        "Residential,S6,one,cell,too many",
        '"Residential ",S7,90005,',
        "Residential",
    )
    write_file(
        raw_dir / "Sold202602_filled.csv", "ListingKey,PropertyType", "X1,Residential"
    )
    write_file(raw_dir / "Sold202603.csv", "ListingKey,PropertyType")
    write_file(
        raw_dir / "Listing202602.csv",
        "ListingKey,PropertyType,ListPrice,PropertyType",
        "L1,Residential,800000,Land",
        "L2,Land,90000,Residential",
    )
    return raw_dir


def test_refresh_includes_newly_extracted_month_in_history(spark, folder):
    record = {
        "MlsStatus": "Closed",
        "CloseDate": "2026-02-03",
        "PropertyType": "Residential",
    }
    feed = make_feed_log(
        spark, [make_pull(1)], (1, "p1", 200, page({"ListingKey": "new", **record}))
    )
    reports = [
        run_monthly_refresh(feed, Month("202602"), str(folder), [SOLD])
        for _ in range(2)
    ]
    assert reports[0].histories == reports[1].histories
    assert reports[1].extracts["sold"].total_records == 1
    assert read_column(folder / SOLD.history_file) == ["S1", "new"]


def test_incremental_load_supports_schema_evolution_and_is_idempotent(
    spark, folder, tmp_path
):
    def load_new_files():
        history = IncrementalHistory(spark, str(tmp_path / "histories"), SOLD)
        added_files = history.add_new_files(discover_files(spark, str(folder)))
        return [file.file_name for file in added_files]

    def read_history_rows():
        history = IncrementalHistory(spark, str(tmp_path / "histories"), SOLD).read()
        return (
            history.rows(["ListingKey", "City"]).select("ListingKey", "City").collect()
        )

    assert load_new_files() == ["Sold202601.csv", "Sold202602.csv", "Sold202603.csv"]
    write_file(
        folder / "Sold202512.csv", "City,ListingKey,PropertyType", "Ayr,S0,Residential"
    )
    with inject_failure(Folder, "publish_text"), pytest.raises(Stop):
        load_new_files()
    assert len(read_history_rows()) == 4
    assert (load_new_files(), load_new_files()) == (["Sold202512.csv"], [])
    assert sorted(read_history_rows(), key=str) == [
        ("S0", "Ayr"),
        ("S1", None),
        ("S5", None),
        ("S5", None),
        (None, None),
    ]


def test_incremental_load_warns_when_file_mtime_changes(
    spark, folder, tmp_path, caplog
):
    history = IncrementalHistory(spark, str(tmp_path / "histories"), LISTINGS)
    history.add_new_files(discover_files(spark, str(folder)))
    os.utime(folder / "Listing202602.csv", (2e9, 2e9))
    assert history.add_new_files(discover_files(spark, str(folder))) == []
    assert "older versions of Listing202602.csv" in caplog.text


def test_incremental_load_warns_when_size_changes_with_same_mtime(
    spark, folder, tmp_path, caplog
):
    history = IncrementalHistory(spark, str(tmp_path / "histories"), LISTINGS)
    for _ in range(2):
        history.add_new_files(discover_files(spark, str(folder)))
    assert "older versions" not in caplog.text
    month_file = folder / "Listing202602.csv"
    original_stat = month_file.stat()
    write_file(month_file, "ListingKey,PropertyType", "L9,Residential")
    os.utime(month_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert history.add_new_files(discover_files(spark, str(folder))) == []
    assert "older versions of Listing202602.csv" in caplog.text


def test_ordered_history_matches_output_index(spark, configure, sample_dir, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    index_df = histories.write_ordered_histories(
        tables.read_input_files(spark, sample_dir), str(tmp_path)
    )
    rows = sorted(index_df.collect())
    for dataset in (SOLD, LISTINGS):
        assert (tmp_path / dataset.history_file).is_file()
        expected_keys = [
            row.ListingKey or "" for row in rows if row.dataset == dataset.name
        ]
        assert read_column(tmp_path / dataset.history_file) == expected_keys


def test_deduplication_keeps_latest_row_per_listing(spark, folder, tmp_path):
    histories.deduplicate_histories(
        discover_files(spark, str(folder)).inputs(), str(tmp_path)
    )
    assert sorted(read_csv(tmp_path / SOLD.history_file)[1]) == [
        ["S1", "Residential", "750000", "02134", ""],
        ["S5", "Residential", "", "90004-1234", "Y"],
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "reason", "line_text"
    )
    assert dict(quarantine_df.collect()) == {
        "broken": "Residential,S6,one,cell,too many",
        "no_key": "Residential",
    }


def test_each_line_is_loaded_or_quarantined_exactly_once_across_reruns(
    spark, folder, tmp_path
):
    for _ in range(2):
        histories.load_typed_history(
            discover_files(spark, str(folder)).inputs(), str(tmp_path)
        )
    assert list_visible_names(tmp_path / "sold") == ["month_label=unknown"]
    assert spark.read.parquet(str(tmp_path / "sold")).count() == 6
    listings_df = spark.read.parquet(str(tmp_path / "listings")).select(
        "ListingKey", "ListPrice"
    )
    assert sorted(listings_df.collect()) == [
        ("L1", Decimal(800000)),
        ("L2", Decimal(90000)),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    rejected_df = quarantine_df.select(
        "file_name", "verdict", "unfit_fields", "line_text"
    )
    assert sorted(rejected_df.collect()) == [
        ("Sold202601.csv", "unfit", "ListPrice", "S3,,call agent,90002"),
        ("Sold202602.csv", "broken", None, "Residential,S6,one,cell,too many"),
        ("Sold202602.csv", "unfit", "ViewYN", "Residential,S5,90004-1234,Y"),
    ]
