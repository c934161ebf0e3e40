"""Extract records from feed responses into monthly CSVs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from listinglake.datasets import Dataset
from listinglake.fields import SOLD_FIELDS
from listinglake.functions.sql import literal
from listinglake.months import Month
from listinglake.operators.columns import cast_field_types
from listinglake.operators.filters import filter_months
from listinglake.operators.latest import latest_per_key
from listinglake.runtime import run_concurrently
from listinglake.sources.csv_sink import csv_record_expr, write_csv
from listinglake.sources.feed_log import (
    PULL_ORDER,
    FeedLog,
    IncompletePullsError,
    validate_responses,
    unnest_pages,
)
from listinglake.sources.storage import publish_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractReport:
    """Output path, record count and incomplete pulls of a monthly extract."""

    path: str
    total_records: int
    stopped_pulls: DataFrame


def extract_month(
    feed: FeedLog,
    dataset: Dataset,
    month: Month,
    folder: str,
    single_file: bool = False,
    require_complete: bool = False,
    ordered: bool = False,
) -> ExtractReport:
    """Export one month of a dataset from the latest pull of each of its slices.

    An incomplete pull contributes the pages it fetched and is listed in the table
    ``_stopped/<file name>.parquet``. With ``require_complete`` it instead fails the job before
    anything is written. With ``ordered``, records are sorted in feed order.
    """
    requested_pulls = feed.pulls.where(
        f"dataset = {literal(dataset.name)} AND month_label = {literal(month.label)}"
    )
    chains = feed.only(
        latest_per_key(requested_pulls, ["slice_id"], PULL_ORDER)
    ).chains()
    if require_complete:
        if requested_pulls.isEmpty():
            raise IncompletePullsError(
                f"Nothing of {dataset.name} was pulled for {month.label}"
            )
        chains.require_complete()
    records = filter_months(chains.records(dataset.fields), dataset, month, month)
    file_name = dataset.month_file(month.label)
    feed_order = ["pull_id", "page_no", "record_no"] if ordered else []

    def publish_stopped_pulls() -> DataFrame:
        stopped_pulls = publish_table(
            chains.stopped(), f"{folder}/_stopped/{file_name}.parquet"
        )
        if not stopped_pulls.isEmpty():
            logger.warning(
                "%s is incomplete: see the pulls in %s/_stopped", file_name, folder
            )
        return stopped_pulls

    total_records, stopped_pulls = run_concurrently(
        records.sparkSession,
        lambda: write_month(records, dataset, month, folder, single_file, feed_order),
        publish_stopped_pulls,
    )
    logger.info("Exported %d records to %s", total_records, file_name)
    return ExtractReport(f"{folder}/{file_name}", total_records, stopped_pulls)


def report_stopped_pulls(
    feed: FeedLog, path: str, months: tuple[Month, Month] | None = None
) -> DataFrame:
    """Write to ``path`` and return the incomplete pulls that extracting ``months`` would report.

    Without ``months``, all datasets and months in the feed are covered. No records are exported.
    """
    requested_pulls = feed.pulls
    if months:
        requested_pulls = requested_pulls.where(
            requested_pulls["month_label"].between(*(month.label for month in months))
        )
    slice_keys = ["dataset", "month_label", "slice_id"]
    stopped_pulls = (
        feed.only(latest_per_key(requested_pulls, slice_keys, PULL_ORDER))
        .chains()
        .stopped()
    )
    report_cols = [
        "pull_id",
        "pages_read",
        "stop_url",
        "outcome",
        "http_status",
        "error_message",
    ]
    return publish_table(stopped_pulls.select(*slice_keys, *report_cols), path)


def write_month(
    records: DataFrame,
    dataset: Dataset,
    month: Month,
    folder: str,
    single_file: bool = False,
    order_by: Sequence[str] = (),
) -> int:
    """Overwrite a month's CSV with ``records`` in the dataset's schema and return the row count."""
    csv_rows = records.selectExpr(
        *order_by, f"{csv_record_expr(records, dataset.header)} AS record"
    )
    output = csv_rows.orderBy(*order_by) if order_by else csv_rows
    observation = Observation()
    # Observe after the sort; otherwise its sampling pass would count every record twice.
    observed = output.observe(observation, F.count("*").alias("total_records"))
    write_csv(
        observed,
        dataset.header,
        f"{folder}/{dataset.month_file(month.label)}",
        single_file,
    )
    return observation.get["total_records"]


def load_pages(responses: DataFrame, folder: str) -> DataFrame:
    """Write the records from all valid responses to the typed table ``records`` and return it.

    Invalid responses are written unchanged to the ``quarantine`` table for inspection.
    """
    bodies = responses.select("page_id", "http_status", "response_body")
    records = unnest_pages(bodies, SOLD_FIELDS).selectExpr(
        "page_id", "record_no", *SOLD_FIELDS
    )
    invalid_responses = (
        validate_responses(responses).where("NOT good").select(*responses.columns)
    )
    table, _ = run_concurrently(
        responses.sparkSession,
        lambda: publish_table(cast_field_types(records), f"{folder}/records"),
        lambda: publish_table(invalid_responses, f"{folder}/quarantine"),
    )
    return table
