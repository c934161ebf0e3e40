"""Parse the stored responses of a paginated feed into pages, page chains and records.

A *pull* is one paginated query. Its *chain* starts at its first URL and follows the next links,
using the latest attempt for each URL. A response is valid (``good``) if its status is 200 and its
body is a single complete JSON object. A chain stops at a URL that has no valid response or was
already visited; the pages read up to that point are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from listinglake.functions.json_pages import (
    parse_page,
    record_type,
    escape_numbers,
    unescape_numbers,
)
from listinglake.functions.sql import quote_column, literal
from listinglake.operators.chains import assign_page_numbers
from listinglake.operators.columns import with_computed_once
from listinglake.operators.latest import latest_per_key
from listinglake.runtime import checkpoint_frame, materialize
from listinglake.sources.feed_client import UNTRUSTED_ORIGIN_MESSAGE

# Sort columns for the pulls of a slice; the highest value identifies the latest pull.
PULL_ORDER = ("started_at", "pull_id")
_MAX_ERROR_EXAMPLES = 5
_MAX_ERROR_MESSAGE_LENGTH = 2000
# With up to this many fields, parse before joining to the selected pages to avoid shuffling
# response bodies. For wider schemas, it is cheaper to join first and skip parsing unused pages.
_NARROW_SCHEMA_THRESHOLD = 20


class IncompletePullsError(RuntimeError):
    """Raised when one or more pulls stopped before their last page."""


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``good``, ``next_url`` and ``record_count`` without fully parsing the records."""
    page = parse_page("response_body", record_type(["ListingKey"]))
    return with_computed_once(
        responses, "page", f"if(http_status = 200, {page}, NULL)"
    ).selectExpr(
        "* EXCEPT (page)",
        "page IS NOT NULL AS good",
        "page.next_url",
        "coalesce(array_size(page.records), 0) AS record_count",
    )


def unnest_pages(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode valid responses into records with a 1-based ``record_no`` and ``fields`` as strings.

    Missing, null and empty values all become null. Other response columns are passed through.
    """
    return _explode_records(_with_parsed_records(responses, fields), fields)


def _with_parsed_records(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    return responses.where("http_status = 200").selectExpr(
        "* EXCEPT (http_status, response_body)",
        f"{parse_page(escape_numbers('response_body'), record_type(fields))}.records AS records",
    )


def _explode_records(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    # Use posexplode_outer: with posexplode, Catalyst adds a filter that parses each page again.
    rows = pages.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (place, record)"
    )
    field_refs = ", ".join(f"record.{quote_column(name)}" for name in fields)
    values_expr = f"transform(array({field_refs}), text -> if(text = '', NULL, {unescape_numbers('text')}))"
    return with_computed_once(
        rows.where("place IS NOT NULL"), "texts", values_expr
    ).selectExpr(
        "* EXCEPT (place, record, texts)",
        "place + 1 AS record_no",
        *(
            f"get(texts, {index}) AS {quote_column(name)}"
            for index, name in enumerate(fields)
        ),
    )


@dataclass(frozen=True)
class FeedLog:
    """``pulls`` and their ``replies``, with the schemas of the feed_pulls and feed_pages tables."""

    pulls: DataFrame
    replies: DataFrame

    def only(self, pulls: DataFrame) -> FeedLog:
        """Filter the log to ``pulls`` so that no other responses are parsed."""
        pulls = materialize(pulls)
        min_id, max_id = pulls.selectExpr("min(pull_id)", "max(pull_id)").first()
        in_range = (
            "false"
            if min_id is None
            else f"pull_id >= {min_id} AND pull_id <= {max_id}"
        )
        return FeedLog(
            pulls, self.replies.where(in_range).join(pulls, "pull_id", "left_semi")
        )

    def chains(
        self, allow_retries: bool = True, visited: DataFrame | None = None
    ) -> PageChains:
        """Resolve each pull's page chain, shuffling only links and counts, not response bodies.

        If ``allow_retries`` is false, a chain stops at the first URL with any failed attempt.
        ``visited`` lists the URLs (``pull_id``, ``request_url``) already read by an earlier run.
        """
        links = checkpoint_frame(
            validate_responses(self.replies).selectExpr(
                "* EXCEPT (response_body, fetched_at)",
                f"""if(http_status != 200 OR (http_status IS NULL
                    AND response_body = {literal(UNTRUSTED_ORIGIN_MESSAGE)}), response_body, NULL)
                    AS error_message""",
            )
        )
        order_by = ["page_id"] if allow_retries else ["NOT good", "page_id"]
        attempts = latest_per_key(links, ["pull_id", "request_url"], order_by)
        valid_pages = attempts.where("good")
        if visited is not None:
            valid_pages = valid_pages.join(
                visited, ["pull_id", "request_url"], "left_anti"
            )
        candidates = valid_pages.join(
            self.pulls.select("pull_id", "first_url"), "pull_id"
        ).selectExpr(
            "pull_id",
            "page_id",
            "request_url",
            "next_url",
            "record_count",
            "request_url = first_url AS is_first",
        )
        response_counts = links.groupBy("pull_id").count()
        return PageChains(
            self,
            links,
            attempts,
            materialize(assign_page_numbers(candidates, response_counts)),
        )


@dataclass(frozen=True)
class PageChains:
    """A feed log with its pagination links resolved.

    ``links`` has one row per response, ``tries`` has the selected attempt for each URL, and
    ``pages`` has the attempts that belong to a chain, with a 1-based ``page_no``.
    """

    log: FeedLog
    links: DataFrame
    tries: DataFrame
    pages: DataFrame

    def ends(self) -> DataFrame:
        """Return pulls with ``pages_read``, ``records_read``, ``stop_url`` (null if complete)."""
        totals = self.pages.groupBy("pull_id").agg(
            F.expr("count(*) AS pages"),
            F.expr("sum(record_count) AS records"),
            F.expr("max_by(next_url, page_no) AS last_link"),
        )
        return self.log.pulls.join(totals, "pull_id", "left").selectExpr(
            "* EXCEPT (pages, records, last_link)",
            "coalesce(pages, 0) AS pages_read",
            "coalesce(records, 0) AS records_read",
            "if(pages IS NULL, first_url, last_link) AS stop_url",
        )

    def outcomes(self) -> DataFrame:
        """Return ``ends`` with the final ``outcome``, ``http_status`` and ``error_message``."""
        attempts = self.tries.selectExpr(
            "pull_id", "request_url AS stop_url", "good", "http_status", "error_message"
        )
        return (
            self.ends()
            .join(attempts, ["pull_id", "stop_url"], "left")
            .selectExpr(
                "* EXCEPT (good)",
                """CASE WHEN stop_url IS NULL THEN 'complete'
                    WHEN good IS NULL THEN 'no_reply'
                    WHEN good THEN 'loop'
                    WHEN http_status IS NULL AND error_message IS NOT NULL THEN 'refused_link'
                    WHEN http_status IS NULL THEN 'timeout'
                    WHEN http_status != 200 THEN 'http_error'
                    ELSE 'bad_body' END AS outcome""",
            )
        )

    def stopped(self) -> DataFrame:
        """Return the ``outcomes`` of incomplete pulls; ``http_status`` is null for loops."""
        status = F.expr("if(outcome = 'loop', NULL, http_status)")
        return (
            self.outcomes()
            .where("stop_url IS NOT NULL")
            .withColumn("http_status", status)
        )

    def require_complete(self) -> None:
        """Raise ``IncompletePullsError`` with a few examples if any pull stopped early."""
        incomplete_pulls = self.stopped()
        if examples := incomplete_pulls.orderBy("pull_id").take(_MAX_ERROR_EXAMPLES):
            details = "; ".join(map(_describe_stop, examples))
            raise IncompletePullsError(
                f"{incomplete_pulls.count()} of the pulls stopped early: {details}"
            )

    def records(
        self, fields: Sequence[str], pulls: DataFrame | None = None
    ) -> DataFrame:
        """Return the chains' records as strings, with ``pull_id``, ``page_no`` and ``record_no``.

        If ``pulls`` is given, only its records are read and its columns are passed through.
        """
        pages = self.pages.where("record_count > 0").select(
            "page_id", "pull_id", "page_no"
        )
        if pulls is not None:
            pages = materialize(pages.join(pulls, "pull_id"))
        responses = self.log.replies.select("page_id", "http_status", "response_body")
        if len(fields) > _NARROW_SCHEMA_THRESHOLD:
            return unnest_pages(responses.join(pages, "page_id"), fields)
        return _explode_records(
            _with_parsed_records(responses, fields).join(pages, "page_id"), fields
        )


def _describe_stop(pull: Row) -> str:
    message = (
        f": {pull.error_message[:_MAX_ERROR_MESSAGE_LENGTH]}"
        if pull.error_message
        else ""
    )
    return f"{pull.outcome} (status {pull.http_status}) at {pull.stop_url}{message}"
