"""Queries that run a stream over all available input and return the resulting state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglake.runtime import new_work_folder
from listinglake.sources import tables
from listinglake.streaming.files import HistoryStream
from listinglake.streaming.pages import PageExport
from listinglake.streaming.updates import (
    DailyStatusCounts,
    LatestRecords,
    MonthlySoldTotals,
)


def stream_extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both datasets from the feed response stream and return totals per pull."""
    export = PageExport(spark, new_work_folder(spark, "page-stream"))
    responses_df = tables.stream_table(spark, data_dir, "feed_pages")
    export.start(
        responses_df, lambda: tables.read_table(spark, data_dir, "feed_pulls")
    ).awaitTermination()
    return export.totals()


def stream_combine_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both histories from the line stream and return row counts per input file."""
    histories = HistoryStream(spark, new_work_folder(spark, "history-stream"))
    lines_df = tables.stream_table(spark, data_dir, "snapshot_lines")
    histories.start(
        lines_df, lambda: tables.read_export_listing(spark, data_dir)
    ).awaitTermination()
    return histories.counts().where("rows_before > 0").drop("broken_lines")


def stream_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each listing in the update stream."""
    latest = LatestRecords(spark, new_work_folder(spark, "latest-stream"))
    latest.start(
        tables.stream_table(spark, data_dir, "property_updates")
    ).awaitTermination()
    return latest.read().select(
        "ListingKey",
        "update_id",
        "modified_at",
        "MlsStatus",
        "PropertyType",
        "ListPrice",
        "CloseDate",
        "ClosePrice",
        "first_modified_at",
    )


def stream_daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed residential updates and late arrivals by day and status."""
    counts = DailyStatusCounts(spark, new_work_folder(spark, "status-stream"))
    counts.start(
        tables.stream_table(spark, data_dir, "property_updates")
    ).awaitTermination()
    return counts.read()


def stream_monthly_sold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain monthly sold count and volume from the update stream."""
    totals = MonthlySoldTotals(spark, new_work_folder(spark, "totals-stream"))
    updates_df = tables.stream_table(spark, data_dir, "property_updates")
    totals.start(tables.records(spark, data_dir), updates_df).awaitTermination()
    return totals.read()
