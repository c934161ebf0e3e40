"""Read a live, paginated OData feed as a DataFrame.

Next links must be followed sequentially, so a query is split into slices (date windows, plus key
ranges for high-volume days) that executors fetch in parallel. Responses are materialized before
use, so the feed is queried only once no matter how often the result is read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from urllib.parse import quote, urlencode

from pyspark.sql import DataFrame, SparkSession

from listinglake.datasets import Dataset
from listinglake.months import Month
from listinglake.operators.columns import cast_field_types
from listinglake.runtime import create_small_frame, materialize
from listinglake.sources.feed_client import FeedClient
from listinglake.sources.feed_log import FeedLog
from listinglake.sources.tables import get_storage_schema
from listinglake.tasks import Batches, Columns, map_batches, iter_rows


@dataclass(frozen=True)
class FeedQuery:
    """A query for ``fields`` where ``start <= date_field < end``, with an optional ``status``.

    The query is split into windows of ``window_days``, each further split at ``key_bounds``
    (ListingKeyNumeric values). Neither setting affects the result.
    """

    fields: Sequence[str]
    date_field: str
    start: date
    end: date
    status: str | None = None
    window_days: int = 1
    key_bounds: Sequence[int] = ()

    def __post_init__(self) -> None:
        if self.window_days < 1:
            raise ValueError("A window is at least one day long")

    def filters(self) -> Iterator[str]:
        """Yield one OData filter per slice; each matching record falls in exactly one slice."""
        status_filters = []
        if self.status is not None:
            escaped = self.status.replace("'", "''")
            status_filters = [f"MlsStatus eq '{escaped}'"]
        for date_filters, key_filters in itertools.product(
            self._windows(), self._key_ranges()
        ):
            yield " and ".join([*status_filters, *date_filters, *key_filters])

    def _windows(self) -> Iterator[list[str]]:
        for offset in range(0, (self.end - self.start).days, self.window_days):
            start = self.start + timedelta(days=offset)
            end = min(start + timedelta(days=self.window_days), self.end)
            yield [
                f"{self.date_field} ge {start.isoformat()}T00:00:00.000Z",
                f"{self.date_field} lt {end.isoformat()}T00:00:00.000Z",
            ]

    def _key_ranges(self) -> Iterator[list[str]]:
        for lower, upper in itertools.pairwise(
            [None, *sorted(set(self.key_bounds)), None]
        ):
            bounds = (("ge", lower), ("lt", upper))
            yield [
                f"ListingKeyNumeric {op} {key}" for op, key in bounds if key is not None
            ]
        if self.key_bounds:
            yield ["ListingKeyNumeric eq null"]


def compute_key_bounds(records: DataFrame, num_ranges: int) -> list[int]:
    """Compute ``key_bounds`` that split historical feed ``records`` into roughly equal ranges."""
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return [
        int(key)
        for key in records.approxQuantile("ListingKeyNumeric", probabilities, 0.001)
    ]


def scan_feed(spark: SparkSession, client: FeedClient, query: FeedQuery) -> DataFrame:
    """Return the query's typed records, or raise ``IncompletePullsError`` on a partial result."""
    chains = pull_query(spark, client, query).chains()
    chains.require_complete()
    return cast_field_types(chains.records(query.fields).select(*query.fields))


def pull_month(
    spark: SparkSession,
    client: FeedClient,
    datasets: Sequence[Dataset],
    month: Month,
    window_days: int = 1,
    key_bounds: Sequence[int] = (),
) -> FeedLog:
    """Fetch one month of each dataset as input for ``extract_month``."""
    slices = []
    for dataset in datasets:
        query = FeedQuery(
            dataset.fields,
            dataset.date_field,
            month.start,
            month.end,
            dataset.status,
            window_days,
            key_bounds,
        )
        slices += [
            (dataset.name, month.label, url)
            for url in _build_first_page_urls(client, query)
        ]
    return _fetch_slices(spark, client, slices)


def pull_query(spark: SparkSession, client: FeedClient, query: FeedQuery) -> FeedLog:
    """Fetch all slices of a query and return the response log."""
    return _fetch_slices(
        spark,
        client,
        [(None, None, url) for url in _build_first_page_urls(client, query)],
    )


def _build_first_page_urls(client: FeedClient, query: FeedQuery) -> Iterator[str]:
    separator = "&" if "?" in client.url else "?"
    for condition in query.filters():
        params = {"$select": ",".join(query.fields), "$filter": condition}
        if client.page_size:
            params["$top"] = str(client.page_size)
        yield client.url + separator + urlencode(params, quote_via=quote, safe="$,:")


def _fetch_slices(
    spark: SparkSession,
    client: FeedClient,
    slices: Sequence[tuple[str | None, str | None, str]],
) -> FeedLog:
    started_at = datetime.now(UTC).replace(tzinfo=None)
    pulls = [
        (n, n, name, month, started_at, url)
        for n, (name, month, url) in enumerate(slices, 1)
    ]
    return fetch_responses(
        client, create_small_frame(spark, pulls, get_storage_schema("feed_pulls"))
    )


def fetch_responses(client: FeedClient, pulls: DataFrame) -> FeedLog:
    """Paginate each pull (``pull_id``, ``first_url``) on executors; materialize all responses."""
    num_tasks = client.connections
    assignments = pulls.selectExpr(
        "pull_id", "first_url", f"int(pull_id % {num_tasks}) AS task"
    )
    partitioned = assignments.repartitionById(num_tasks, "task")
    return FeedLog(
        pulls,
        materialize(
            map_batches(partitioned, _fetch, get_storage_schema("feed_pages"), client)
        ),
    )


def _fetch(batches: Batches, client: FeedClient) -> Columns:
    for pull_id, first_url in iter_rows(batches, "pull_id", "first_url"):
        for page_id, response in enumerate(client.follow(first_url), pull_id << 32):
            now = datetime.now(UTC).replace(tzinfo=None)
            yield [page_id], [pull_id], [response.url], [now], [response.status], [
                response.body
            ]
