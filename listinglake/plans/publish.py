"""Publish monthly files using only complete pulls."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.fields import SOLD_FIELDS
from listinglake.functions.sql import matches
from listinglake.months import MONTH_LABEL_PATTERN
from listinglake.plans.month_files import PULL_DATASET, with_export_record, write_months
from listinglake.runtime import cached, materialize
from listinglake.sources.feed_log import PULL_ORDER, FeedLog
from listinglake.sources.storage import publish_table

logger = logging.getLogger(__name__)


def publish_complete_pulls(feed: FeedLog, folder: str) -> DataFrame:
    """Write each month from the latest complete pull of each slice and return a per-slice report.

    A failed rerun never overwrites good data, but a complete rerun does, even if it is empty.
    The report is saved to the ``_reports/slices`` table. A slice whose ``outcome`` is 'kept_older'
    or 'unpublished' rather than 'current' needs another pull.
    """
    chains = feed.chains()
    order_expr = f"struct({', '.join(PULL_ORDER)})"
    pull_expr = f"struct(pull_id, {PULL_DATASET} AS dataset, month_label)"
    slices = materialize(
        chains.ends()
        .groupBy("slice_id")
        .agg(
            F.expr(f"max_by(pull_id, {order_expr}) AS latest_pull_id"),
            F.expr(
                f"max_by({pull_expr}, {order_expr}) FILTER (WHERE stop_url IS NULL) AS published"
            ),
        )
        .select("slice_id", "latest_pull_id", "published.*")
    )
    records = chains.records(
        SOLD_FIELDS, slices.select("pull_id", "dataset", "month_label")
    )
    serialized = with_export_record(records).selectExpr(
        "pull_id",
        "dataset",
        "month_label",
        "record",
        "struct(pull_id, page_no, record_no) AS position",
    )
    with cached(serialized):
        export_rows = serialized.where("record IS NOT NULL")
        report = slices.join(
            export_rows.groupBy("pull_id").count(), "pull_id", "left"
        ).selectExpr(
            "slice_id",
            "latest_pull_id",
            "pull_id AS published_pull_id",
            """CASE WHEN pull_id = latest_pull_id THEN 'current'
                    WHEN pull_id IS NULL THEN 'unpublished'
                    ELSE 'kept_older' END AS outcome""",
            "coalesce(count, 0) AS records_published",
            "dataset",
            "month_label",
        )
        report = materialize(report)
        month_counts = (
            report.where(matches("month_label", MONTH_LABEL_PATTERN))
            .groupBy("dataset", "month_label")
            .sum("records_published")
        )
        write_months(
            export_rows,
            {(name, label): n for name, label, n in month_counts.collect()},
            folder,
        )
    report_path = f"{folder}/_reports/slices"
    if not report.where("outcome != 'current'").isEmpty():
        logger.warning("Some slices need another pull: see %s", report_path)
    return publish_table(report.drop("dataset", "month_label"), report_path)
