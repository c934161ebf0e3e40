"""Tests for export job output, including after reruns and interruptions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from listinglake import LISTINGS, SOLD, Month
from listinglake.fields import LISTING_HEADER, SOLD_FIELDS
from listinglake.plans import backfill
from listinglake.plans.extract import extract_month, load_pages
from listinglake.plans.publish import publish_complete_pulls
from listinglake.plans.resume import ResumableExtract
from listinglake.sources.feed_log import IncompletePullsError
from listinglake.sources.storage import StagingFolder
from listinglake.sources.versioned_table import VersionedTable
from tests.support.files import read_column, read_csv, list_visible_names, write_file
from tests.support.stops import Stop, inject_failure
from tests.support.tables import NOON, make_feed_log, create_df, page, make_pull

FEBRUARY = Month("202602")


def make_sale(key, close_date="2026-02-10", **fields):
    return {"ListingKey": key, "MlsStatus": "Closed", "CloseDate": close_date, **fields}


def test_sold_extract_preserves_raw_values_and_drops_email(spark, tmp_path):
    edge_cases = {
        "ClosePrice": 12500000.0,
        "DaysOnMarket": 0,
        "FireplaceYN": False,
        "City": "",
        "LivingArea": "about 900",
        "Flooring": ["Tile", "Wood"],
        "ListAgentEmail": "a@mail.example",
    }
    feed = make_feed_log(
        spark,
        [make_pull(1)],
        (
            1,
            "p3",
            200,
            page(make_sale("D", "2026-02-28"), make_sale("E", MlsStatus="Pending")),
        ),
        (
            1,
            "p1",
            200,
            page(
                make_sale("A", "2026-02-01", **edge_cases),
                make_sale("C", "2026-03-01"),
                link="p2",
            ),
        ),
        (1, "p2", 200, page(link="p3")),
    )
    write_file(tmp_path / "Sold202601.csv", "ListingKey", "January")
    write_file(tmp_path / "Sold202602.csv", "ListingKey", "stale")
    report = extract_month(
        feed, SOLD, FEBRUARY, str(tmp_path), single_file=True, ordered=True
    )
    assert report.total_records == 2 and report.stopped_pulls.isEmpty()
    assert read_column(tmp_path / "Sold202602.csv") == ["A", "D"]
    assert read_column(tmp_path / "Sold202601.csv") == ["January"]
    header, [first_row, _] = read_csv(tmp_path / "Sold202602.csv")
    assert tuple(header) == SOLD_FIELDS
    assert {name: cell for name, cell in zip(header, first_row) if cell} == make_sale(
        "A",
        "2026-02-01",
        ClosePrice="12500000.0",
        DaysOnMarket="0",
        FireplaceYN="False",
        LivingArea="about 900",
        Flooring='["Tile","Wood"]',
    )


@pytest.mark.parametrize("ordered", [False, True])
def test_empty_rerun_overwrites_listing_file_with_header_only(spark, tmp_path, ordered):
    write_file(tmp_path / "Listing202602.csv", "ListingKey", "stale")
    feed = make_feed_log(spark, [make_pull(1, "listings")], (1, "p1", 200, "{}"))
    report = extract_month(feed, LISTINGS, FEBRUARY, str(tmp_path), ordered=ordered)
    assert report.total_records == 0
    assert read_csv(tmp_path / "Listing202602.csv") == (list(LISTING_HEADER), [])


def test_incomplete_pull_is_reported_or_fails_job(spark, tmp_path):
    first_page = page(make_sale("A"), link="p2")
    feed = make_feed_log(
        spark, [make_pull(1)], (1, "p1", 200, first_page), (1, "p2", 500, "down")
    )
    write_file(tmp_path / "Sold202602.csv", "ListingKey", "old")
    with pytest.raises(IncompletePullsError, match="500.*down"):
        extract_month(feed, SOLD, FEBRUARY, str(tmp_path), require_complete=True)
    with pytest.raises(IncompletePullsError, match="Nothing of listings"):
        extract_month(feed, LISTINGS, FEBRUARY, str(tmp_path), require_complete=True)
    assert read_column(tmp_path / "Sold202602.csv") == ["old"]
    report = extract_month(feed, SOLD, FEBRUARY, str(tmp_path))
    columns = ["pull_id", "outcome", "http_status", "stop_url", "error_message"]
    assert report.stopped_pulls.select(*columns).collect() == [
        (1, "http_error", 500, "p2", "down")
    ]
    assert read_column(tmp_path / "Sold202602.csv") == ["A"]


def test_failed_rerun_preserves_data_and_empty_rerun_overwrites_it(spark, tmp_path):
    march = {"slice_id": 9, "month_label": "202603"}
    feed = make_feed_log(
        spark,
        [
            make_pull(1),
            make_pull(2, slice_id=1),
            make_pull(3, **march),
            make_pull(4, **march),
        ]
        + [make_pull(5, month_label="202604")],
        (1, "p1", 200, page(make_sale("good"))),
        (2, "p1", 200, page(make_sale("partial"), link="lost")),
        (3, "p1", 200, page(make_sale("withdrawn", "2026-03-05"))),
        (4, "p1", 200, page()),
    )
    write_file(tmp_path / "Sold202604.csv", "ListingKey", "untouched")
    report_df = publish_complete_pulls(feed, str(tmp_path))
    assert sorted(report_df.collect()) == [
        (1, 2, 1, "kept_older", 1),
        (5, 5, None, "unpublished", 0),
        (9, 4, 4, "current", 0),
    ]
    assert {
        name: read_column(tmp_path / name) for name in list_visible_names(tmp_path)
    } == {
        "Sold202602.csv": ["good"],
        "Sold202603.csv": [],
        "Sold202604.csv": ["untouched"],
    }


def test_invalid_responses_are_quarantined_with_full_body(spark, tmp_path):
    # The truncated response body is synthetic test data.
    truncated = page(make_sale("A"), make_sale("B"))[:-20]
    feed = make_feed_log(
        spark,
        [],
        (1, "p1", 200, truncated),
        (1, "p1", None, None),
        (1, "p1", 200, page(make_sale("A"))),
    )
    assert load_pages(feed.replies, str(tmp_path)).columns == [
        "page_id",
        "record_no",
        *SOLD_FIELDS,
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert dict(quarantine_df.select("page_id", "response_body").collect()) == {
        1: truncated,
        2: None,
    }


def test_resumed_extract_loads_each_page_exactly_once(spark, tmp_path):
    initial_requests = [
        (1, "p1", 200, page(make_sale("A"), link="p2")),
        (1, "p2", 503, ""),
    ]
    later_requests = [
        (1, "p2", 200, page(make_sale("B"), link="p1")),
        (2, "p1", 200, page(make_sale("C"))),
    ]
    extract = ResumableExtract(spark, str(tmp_path))
    assert extract.run(
        make_feed_log(spark, [make_pull(1)], *initial_requests)
    ).collect() == [(1, "http_error", "p2", 503, 1)]
    feed = make_feed_log(
        spark, [make_pull(1), make_pull(2)], *initial_requests, *later_requests
    )
    with inject_failure(VersionedTable, "upsert"), pytest.raises(Stop):
        extract.run(feed)
    assert extract.records().count() == 1
    assert extract.run(feed).collect() == [(1, "loop", "p1", 200, 2)]
    records_df = extract.records().select("ListingKey", "page_no", "run_no")
    assert sorted(records_df.collect()) == [("A", 1, 1), ("B", 2, 2), ("C", 1, 2)]


def create_listings_df(spark, *months, key="k"):
    rows = [
        {"record_id": n, "ListingKey": key, "ListingContractDate": date(2026, month, 1)}
        for n, month in enumerate(months)
    ]
    return create_df(spark, "property_records", rows)


def test_backfill_resumes_after_failure_and_restarts_after_completion(spark, tmp_path):
    def run_backfill(key):
        listings_df = create_listings_df(spark, 1, 1, 2, 3, key=key)
        return backfill.backfill_months(
            listings_df, LISTINGS, str(tmp_path), rows_per_wave=2
        )

    def read_keys():
        return [read_column(tmp_path / name) for name in list_visible_names(tmp_path)]

    with inject_failure(backfill, "write_months", after=1), pytest.raises(Stop):
        run_backfill("first")
    assert run_backfill("second") == {"202601": 2, "202602": 1, "202603": 1}
    assert read_keys() == [["first", "first"], ["second"], ["second"]]
    run_backfill("third")
    assert read_keys() == [["third", "third"], ["third"], ["third"]]


def test_backfill_interrupted_mid_batch_does_not_rewrite_published_months(
    spark, tmp_path
):
    def run_backfill(key):
        listings_df = create_listings_df(spark, *range(1, 13), key=key)
        return backfill.backfill_months(listings_df, LISTINGS, str(tmp_path))

    with inject_failure(StagingFolder, "publish", after=7), pytest.raises(Stop):
        run_backfill("first")
    assert len(run_backfill("second")) == 12
    keys = [
        key
        for name in list_visible_names(tmp_path)
        for key in read_column(tmp_path / name)
    ]
    assert keys == ["first"] * 7 + ["second"] * 5


def test_backfill_respects_month_range_and_populates_duplicate_columns(spark, tmp_path):
    listings_df = create_listings_df(spark, 1, 2, 3).fillna({"PropertyType": "Land"})
    counts = backfill.backfill_months(
        listings_df, LISTINGS, str(tmp_path), (FEBRUARY, FEBRUARY)
    )
    assert counts == {"202602": 1} and list_visible_names(tmp_path) == [
        "Listing202602.csv"
    ]
    header, [row] = read_csv(tmp_path / "Listing202602.csv")
    assert [cell for name, cell in zip(header, row) if name == "PropertyType"] == [
        "Land",
        "Land",
    ]


def test_refresh_rewrites_only_affected_months(spark, tmp_path):
    def make_row(key, month, **fields):
        return make_sale(key, date(2026, month, 5), **fields)

    snapshot_df = create_df(
        spark,
        "property_records",
        [make_row("moves", 1), make_row("a", 2), make_row("b", 3)],
    )
    update = make_row("moves", 2, ClosePrice=Decimal(7), update_id=1, modified_at=NOON)
    backfill.export_snapshot(snapshot_df, str(tmp_path))
    updates_df = create_df(spark, "property_updates", [update])
    report_df = backfill.refresh_touched_months(snapshot_df, updates_df, str(tmp_path))
    assert sorted(report_df.collect()) == [
        ("sold", "202601", 1, 0, 0, 1),
        ("sold", "202602", 1, 2, 1, 0),
    ]
    assert [read_column(tmp_path / name) for name in list_visible_names(tmp_path)] == [
        [],
        ["a", "moves"],
        ["b"],
    ]
    assert read_column(tmp_path / "Sold202602.csv", "ClosePrice") == ["", "7.00"]
    superseded_files = sorted(path.name for path in tmp_path.glob("_superseded/*/*"))
    assert superseded_files == ["Sold202601.csv", "Sold202602.csv"]
