"""Incrementally export both datasets from a stream of feed responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listinglake.fields import MONEY, MONEY_TOTAL, SOLD_FIELDS
from listinglake.functions.values import parse
from listinglake.plans.month_files import (
    PULL_DATASET,
    count_rows_by_month,
    with_export_record,
    write_months,
)
from listinglake.runtime import cached, run_concurrently, materialize
from listinglake.sources.feed_log import validate_responses, unnest_pages
from listinglake.sources.storage import publish_table
from listinglake.sources.versioned_table import VersionedTable
from listinglake.streaming.batches import start_stream

_PAGE_KEYS = ["pull_id", "request_url"]
_LEDGER_SCHEMA = f"""pull_id bigint, request_url string, page_id bigint, dataset string,
    month_label string, records_read int, records_exported bigint, list_price_sum {MONEY_TOTAL}"""


class PageExport:
    """Exports a stream of responses, ordered by ``page_id``, to CSVs by dataset and month.

    Each batch adds files such as ``Sold202602-00000007.csv`` to ``folder``, which the combine step
    reads as regular inputs. A ledger of processed pages deduplicates refetched pages, and invalid
    responses are written to ``_quarantine/replies``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._ledger = VersionedTable(
            spark, f"{folder}/_pages", _PAGE_KEYS, _LEDGER_SCHEMA
        )

    def start(
        self,
        responses_df: DataFrame,
        list_pulls: Callable[[], DataFrame],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. ``list_pulls`` runs per batch; unlisted pulls are ignored."""

        def process_batch(batch_df: DataFrame, version: int) -> None:
            self._export(
                batch_df,
                list_pulls().select("pull_id", "dataset", "month_label"),
                version,
            )

        return start_stream(
            responses_df, self._ledger, process_batch, self._folder, trigger_interval
        )

    def totals(self) -> DataFrame:
        """Return cumulative page counts, record counts and list price totals per pull."""
        return (
            self._ledger.read()
            .groupBy("pull_id", "dataset", "month_label")
            .agg(
                F.expr("count(*) AS pages_read"),
                F.expr("sum(records_read) AS records_read"),
                F.expr("sum(records_exported) AS records_exported"),
                F.expr(f"CAST(sum(list_price_sum) AS {MONEY_TOTAL}) AS list_price_sum"),
            )
        )

    def _export(self, batch_df: DataFrame, pulls_df: DataFrame, version: int) -> None:
        validated_df = validate_responses(batch_df).withColumn(
            "response_body", F.expr("if(good, NULL, response_body)")
        )
        with cached(validated_df):
            new_pages_df = materialize(
                validated_df.where("good")
                .groupBy(*_PAGE_KEYS)
                .agg(
                    F.expr("min(page_id) AS page_id"),
                    F.expr("min_by(record_count, page_id) AS records_read"),
                )
                .join(self._ledger.read(), _PAGE_KEYS, "left_anti")
                .join(pulls_df, "pull_id")
            )
            invalid_df = validated_df.where("NOT good").select(*batch_df.columns)
            ledger_entries_df, _ = run_concurrently(
                batch_df.sparkSession,
                lambda: self._write_records(batch_df, new_pages_df, version),
                lambda: publish_table(
                    invalid_df, f"{self._folder}/_quarantine/replies/batch={version}"
                ),
            )
        self._ledger.upsert(ledger_entries_df, version)

    def _write_records(
        self, batch_df: DataFrame, new_pages_df: DataFrame, version: int
    ) -> DataFrame:
        """Export the records of the pages in ``new_pages_df`` and return their ledger entries."""
        responses_df = batch_df.select("page_id", "http_status", "response_body")
        new_responses_df = responses_df.join(
            new_pages_df.select("page_id", "dataset", "month_label"), "page_id"
        )
        records_df = with_export_record(
            unnest_pages(new_responses_df, SOLD_FIELDS)
        ).selectExpr(
            f"{PULL_DATASET} AS dataset",
            "month_label",
            "record",
            "struct(page_id, record_no) AS position",
            f"{parse('ListPrice', MONEY)} AS price",
        )
        with cached(records_df):
            export_df = records_df.where("record IS NOT NULL")
            write_months(
                export_df,
                count_rows_by_month(export_df),
                self._folder,
                suffix=f"-{version:08d}",
            )
            totals_df = export_df.groupBy("position.page_id").agg(
                F.expr("count(*) AS records_exported"),
                F.expr(f"CAST(sum(price) AS {MONEY_TOTAL}) AS list_price_sum"),
            )
            return materialize(
                new_pages_df.join(totals_df, "page_id", "left").fillna(
                    {"records_exported": 0}
                )
            )
