"""Fetch the pages of a query from a paginated OData feed. This module runs on the executors."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urljoin, urlsplit
from urllib.request import Request, urlopen

from listinglake.functions.json_pages import NEXT_LINK

Transport = Callable[[str, Mapping[str, str]], tuple[int | None, str | None]]

TIMEOUT_SECONDS = 30
# Logged as the response body, with no status, when a link to an untrusted origin is skipped.
UNTRUSTED_ORIGIN_MESSAGE = "The link leads to an origin that may not get the token."
_DEFAULT_PORTS = {"http": 80, "https": 443}


class FeedResponse(NamedTuple):
    """The response to one request; ``page`` is the parsed JSON body, or ``None`` on failure."""

    url: str
    status: int | None
    body: str | None
    page: dict | None


def http_get(url: str, headers: Mapping[str, str]) -> tuple[int | None, str | None]:
    """Return a GET request's status and body; both are ``None`` without a complete response."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urlopen(request, timeout=TIMEOUT_SECONDS)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class FeedClient:
    """An OData feed client with bearer token authentication, concurrency and retry settings.

    At most ``connections`` queries run concurrently. Timeouts, truncated bodies, 429s and 5xx
    responses are retried with exponential backoff, up to ``tries`` attempts in total. The token is
    sent only to the feed's origin and ``other_origins``; a link to any other origin ends the query.
    """

    url: str
    token: str = field(repr=False)
    transport: Transport = http_get
    page_size: int | None = 1000
    connections: int = 16
    tries: int = 3
    pause_seconds: float = 1.0
    other_origins: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not (self.token or "").strip():
            raise ValueError("The feed needs a token")

    def follow(self, first_url: str) -> Iterator[FeedResponse]:
        """Yield each response until pagination ends or a next link cannot be followed.

        Some feeds treat ``$top`` as the page size and others as a total limit. A query that returns
        exactly ``$top`` records is therefore reissued without it and reported as a retry.
        """
        endpoint, _, query = first_url.partition("?")
        params = query.split("&")
        record_count = 0
        page = None
        for response in self._walk(first_url, first_url):
            page = response.page
            items = (page or {}).get("value")
            record_count += len(items) if isinstance(items, list) else 0
            yield response
        if page and page.get(NEXT_LINK) is None and f"$top={record_count}" in params:
            params.remove(f"$top={record_count}")
            yield from self._walk(first_url, f"{endpoint}?{'&'.join(params)}")

    def _walk(self, link: str, target_url: str) -> Iterator[FeedResponse]:
        trusted_origins = {
            _parse_origin(url) for url in (self.url, *self.other_origins)
        } - {None}
        seen = set()
        while isinstance(link, str) and link and link not in seen:
            seen.add(link)
            request_url = _resolve_url(self.url, target_url)
            if _parse_origin(request_url) not in trusted_origins:
                yield FeedResponse(link, None, UNTRUSTED_ORIGIN_MESSAGE, None)
                return
            for response in self._ask(link, request_url):
                yield response
            link = target_url = response.page.get(NEXT_LINK) if response.page else None

    def _ask(self, link: str, request_url: str) -> Iterator[FeedResponse]:
        headers = {
            "Authorization": f"Bearer {self.token}",
            "Accept": "application/json",
        }
        for attempt in range(max(self.tries, 1)):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            status, body = self.transport(request_url, headers)
            page = _parse_json_object(body) if status == 200 else None
            yield FeedResponse(link, status, body, page)
            if page is not None or not _is_retryable(status):
                return


def _resolve_url(base_url: str, link: str) -> str:
    try:
        return link if urlsplit(link).scheme else urljoin(base_url, link)
    except ValueError:
        return link


def _parse_origin(url: str) -> tuple[str, str | None, int | None] | None:
    """Return the normalized scheme, host and port, or ``None`` if the URL cannot be parsed."""
    try:
        parts = urlsplit(url)
        return (
            parts.scheme,
            parts.hostname,
            parts.port or _DEFAULT_PORTS.get(parts.scheme),
        )
    except ValueError:
        return None


def _reject_constant(name: str) -> None:
    raise ValueError(f"JSON has no {name}")


def _parse_json_object(body: str | None) -> dict | None:
    try:
        page = json.loads(body or "", parse_constant=_reject_constant)
    except ValueError:
        return None
    return page if isinstance(page, dict) else None


def _is_retryable(status: int | None) -> bool:
    return status in (None, 200, 429) or status >= 500
