"""Resumable extracts that continue from the URL where the previous run stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglake.fields import SOLD_FIELDS
from listinglake.runtime import run_concurrently
from listinglake.sources.feed_log import FeedLog
from listinglake.sources.storage import escape_glob, publish_table
from listinglake.sources.versioned_table import VersionedTable

_PROGRESS_SCHEMA = "pull_id bigint, outcome string, stop_url string, http_status int, pages_read bigint"


class ResumableExtract:
    """An extract that persists its records, visited pages and per-pull progress in one folder.

    A run is committed when its progress is saved. A run that fails before then is retried with the
    same run number and overwrites its own output, so no records are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._progress = VersionedTable(
            spark, f"{folder}/progress", ["pull_id"], _PROGRESS_SCHEMA
        )

    def run(self, feed: FeedLog, retries: bool = True) -> DataFrame:
        """Start new pulls, resume unfinished ones, and return those that are still incomplete."""
        run_no = self._progress.next_version()
        if run_no == 1:
            pulls = feed.pulls.selectExpr("pull_id", "first_url", "0L AS pages_before")
            chains = FeedLog(pulls, feed.replies).chains(retries)
        else:
            pending_pulls = (
                feed.pulls.join(self._progress.read(), "pull_id", "left")
                .where("outcome IS DISTINCT FROM 'complete'")
                .selectExpr(
                    "pull_id",
                    "coalesce(stop_url, first_url) AS first_url",
                    "coalesce(pages_read, 0) AS pages_before",
                )
            )
            chains = feed.only(pending_pulls).chains(
                retries, visited=self._completed("pages")
            )
        records = chains.records(
            SOLD_FIELDS, chains.log.pulls.drop("first_url")
        ).selectExpr(
            "pull_id",
            "int(pages_before + page_no) AS page_no",
            "record_no",
            *SOLD_FIELDS,
        )
        pages = chains.pages.select("pull_id", "request_url")
        run_concurrently(
            self._spark,
            lambda: publish_table(records, f"{self._folder}/records/run_no={run_no}"),
            lambda: publish_table(pages, f"{self._folder}/pages/run_no={run_no}"),
        )
        progress = chains.outcomes().selectExpr(
            "* EXCEPT (pages_read)", "pages_before + pages_read AS pages_read"
        )
        self._progress.upsert(progress, run_no)
        return self._progress.read().where("outcome != 'complete'")

    def records(self) -> DataFrame:
        """Return committed records as text, with ``pull_id``, ``page_no``, ``record_no``, ``run_no``."""
        return self._completed("records")

    def _completed(self, table: str) -> DataFrame:
        all_runs = self._spark.read.parquet(escape_glob(f"{self._folder}/{table}"))
        return all_runs.where(f"run_no < {self._progress.next_version()}")
