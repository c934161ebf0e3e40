"""Tests for paginated feed requests. URLs and the token are fake; no network calls are made."""

from __future__ import annotations

import io
from datetime import date
from decimal import Decimal
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from listinglake import DATASETS, LISTINGS, SOLD, Month
from listinglake.plans.extract import extract_month
from listinglake.plans.resume import ResumableExtract
from listinglake.sources import feed_client
from listinglake.sources.feed_client import FeedClient
from listinglake.sources.feed_log import IncompletePullsError
from listinglake.sources.odata import (
    FeedQuery,
    fetch_responses,
    pull_query,
    pull_month,
    scan_feed,
)
from tests.support.files import read_column
from tests.support.tables import page

URL = "https://feed.example/Property"
FEBRUARY = (date(2026, 2, 1), date(2026, 3, 1))
QUERY = FeedQuery(
    ["ListingKey", "ClosePrice"], "CloseDate", *FEBRUARY, "Closed", window_days=31
)


def make_stub_client(first_page, later_pages=None, **options):
    """Build a client that returns ``first_page`` for initial requests and 500 for unknown links."""

    def transport(url, headers):
        if headers["Authorization"] != "Bearer made-up":
            return 401, "{}"
        body = first_page if "$select" in url else (later_pages or {}).get(url)
        return (500, "down") if body is None else (200, body)

    return FeedClient(URL, "made-up", transport, pause_seconds=0, **options)


@pytest.mark.parametrize("token", ["", " ", None])
def test_rejects_empty_token(token):
    with pytest.raises(ValueError, match="token"):
        FeedClient(URL, token)


def test_repr_omits_token():
    assert "made-up" not in repr(make_stub_client(page()))


def test_sends_query_options_on_first_request_and_follows_next_links_unchanged(spark):
    second = f"{URL}?$skiptoken=a%20b"
    third = f"{URL}?page=3"
    client = make_stub_client(
        page({"ListingKey": "A", "ClosePrice": 0}, link=second),
        {
            second: page(link=third),
            third: page({"ListingKey": "", "ClosePrice": 1.005}),
        },
    )
    first, *later = [
        row.request_url for row in pull_query(spark, client, QUERY).replies.collect()
    ]
    assert later == [second, third]
    assert parse_qs(urlsplit(first).query) == {
        "$select": ["ListingKey,ClosePrice"],
        "$filter": [
            "MlsStatus eq 'Closed' and CloseDate ge 2026-02-01T00:00:00.000Z"
            " and CloseDate lt 2026-03-01T00:00:00.000Z"
        ],
        "$top": ["1000"],
    }
    assert set(scan_feed(spark, client, QUERY).collect()) == {
        ("A", 0),
        (None, Decimal("1.01")),
    }


def test_filters_cover_date_and_key_ranges_without_overlap():
    query = FeedQuery(
        ["ListingKey"], "CloseDate", *FEBRUARY, window_days=20, key_bounds=[9, 5]
    )
    windows = [
        f"CloseDate ge 2026-{start}T00:00:00.000Z and CloseDate lt 2026-{end}T00:00:00.000Z"
        for start, end in [("02-01", "02-21"), ("02-21", "03-01")]
    ]
    predicates = ["lt 5", "ge 5 and ListingKeyNumeric lt 9", "ge 9", "eq null"]
    assert list(query.filters()) == [
        f"{window} and ListingKeyNumeric {pred}"
        for window in windows
        for pred in predicates
    ]


def test_scan_raises_with_details_on_http_error(spark):
    client = make_stub_client(page({"ListingKey": "A"}, link=f"{URL}?page=2"))
    with pytest.raises(
        IncompletePullsError, match=r"http_error \(status 500\) at .*page=2: down"
    ):
        scan_feed(spark, client, QUERY)


@pytest.mark.parametrize(
    ("answers", "requests"),
    [
        ([(None, None), (429, ""), (200, "{}")], 3),
        ([(200, '{"value": ['), (200, "{}")], 2),
        ([(200, '{"value": [{"LivingArea": NaN}]}'), (200, "{}")], 2),
        ([(503, "")] * 4, 3),
        ([(401, ""), (200, "{}")], 1),
    ],
)
def test_retries_only_transient_failures(answers, requests):
    responses = iter(answers)
    client = FeedClient(
        URL, "made-up", lambda url, headers: next(responses), pause_seconds=0
    )
    assert [(resp.status, resp.body) for resp in client.follow(URL)] == answers[
        :requests
    ]


def test_does_not_follow_cyclic_links_or_disallowed_origins():
    def count_requests(link, **options):
        client = make_stub_client(page(link=link), {link: page(link=link)}, **options)
        return sum(
            resp.status is not None for resp in client.follow(f"{URL}?$select=x")
        )

    assert count_requests(f"{URL}?page=2") == 2
    assert count_requests("https://FEED.example:443/2") == 2
    assert (
        count_requests("https://feed.example:8443/2")
        == count_requests("http://feed.example/2")
        == 1
    )
    assert (
        count_requests("https://other.example/2")
        == count_requests("https://[broken")
        == 1
    )
    assert (
        count_requests(
            "https://other.example/2", other_origins=("https://other.example",)
        )
        == 2
    )


def test_scan_reports_refused_link(spark):
    with pytest.raises(
        IncompletePullsError, match="refused_link .* at https://other.example/2"
    ):
        scan_feed(spark, make_stub_client(page(link="https://other.example/2")), QUERY)


@pytest.mark.parametrize("own_page_size", [400, 1000, 5000])
def test_scan_returns_all_records_when_server_treats_top_as_total_limit(
    spark, own_page_size
):
    def transport(url, headers):
        params = parse_qs(urlsplit(url).query)
        start = int(params.get("from", [0])[0])
        end = int(params.get("$top", [2500])[0])
        stop = min(start + own_page_size, end)
        link = f"{URL}?from={stop}&$top={end}" if stop < end else None
        return 200, page(
            *({"ListingKey": str(key)} for key in range(start, stop)), link=link
        )

    actual = scan_feed(spark, FeedClient(URL, "made-up", transport), QUERY).collect()
    assert sorted(int(row.ListingKey) for row in actual) == list(range(2500))


def test_http_get_handles_success_error_and_timeout(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (
            request.unredirected_hdrs == {"Authorization": "Bearer made-up"} and timeout
        )
        if request.full_url.endswith("slow"):
            raise TimeoutError
        if request.full_url.endswith("busy"):
            raise HTTPError(request.full_url, 429, "busy", {}, io.BytesIO(b"later"))
        return addinfourl(io.BytesIO("ñ".encode()), {}, request.full_url, 200)

    monkeypatch.setattr(feed_client, "urlopen", fake_urlopen)
    headers = {"Authorization": "Bearer made-up"}
    actual = [
        feed_client.http_get(f"{URL}/{path}", headers)
        for path in ("ok", "busy", "slow")
    ]
    assert actual == [(200, "ñ"), (429, "later"), (None, None)]


def test_extracts_pulled_month(spark, tmp_path):
    client = make_stub_client(
        page(
            {"ListingKey": "sold", "MlsStatus": "Closed", "CloseDate": "2026-02-01"},
            {"ListingKey": "listed", "ListingContractDate": "2026-02-28"},
        )
    )
    feed = pull_month(spark, client, DATASETS, Month("202602"), window_days=31)
    for dataset, key in [(SOLD, "sold"), (LISTINGS, "listed")]:
        extract_month(
            feed, dataset, Month("202602"), str(tmp_path), require_complete=True
        )
        assert read_column(tmp_path / dataset.month_file("202602")) == [key]


def test_incomplete_pull_resumes_from_failed_page(spark, tmp_path):
    second_url = f"{URL}?page=2"
    extract = ResumableExtract(spark, str(tmp_path))
    incomplete = extract.run(
        pull_query(
            spark, make_stub_client(page({"ListingKey": "A"}, link=second_url)), QUERY
        )
    )
    client = make_stub_client(None, {second_url: page({"ListingKey": "B"})})
    responses = fetch_responses(
        client, incomplete.selectExpr("pull_id", "stop_url AS first_url")
    )
    assert extract.run(responses).isEmpty()
    records = extract.records().select("ListingKey", "page_no", "run_no")
    assert sorted(records.collect()) == [("A", 1, 1), ("B", 2, 2)]
