"""Queries that export monthly data from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglake.datasets import LISTINGS, SOLD, Dataset
from listinglake.fields import SOLD_FIELDS
from listinglake.functions.csv_text import ONLY_EMPTY
from listinglake.functions.values import cast_back
from listinglake.operators.latest import get_current_records
from listinglake.plans import backfill, extract, publish
from listinglake.plans.resume import ResumableExtract
from listinglake.queries.digest import digest
from listinglake.queries.settings import EXPORT_MONTH
from listinglake.runtime import new_work_folder, materialize
from listinglake.sources import tables
from listinglake.sources.csv_folder import discover_files


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one month of new listings from the feed responses and return the written rows."""
    output_columns = [
        "ListingKey",
        "ListingContractDate",
        "MlsStatus",
        "PropertyType",
        "ListPrice",
        "LivingArea",
        "BedroomsTotal",
        "FireplaceYN",
        "UnparsedAddress",
        "PostalCode",
    ]
    return digest(
        _run_extract(spark, data_dir, LISTINGS), output_columns, LISTINGS.fields
    )


def extract_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one month of closed sales from the feed responses and return the written rows."""
    output_columns = [
        "ListingKey",
        "CloseDate",
        "MlsStatus",
        "ClosePrice",
        "LivingArea",
        "BedroomsTotal",
        "FireplaceYN",
        "Flooring",
        "UnparsedAddress",
        "PostalCode",
    ]
    return digest(_run_extract(spark, data_dir, SOLD), output_columns, SOLD.fields)


def backfill_listing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill new listings for every month and return the written rows."""
    return _run_backfill(spark, data_dir, LISTINGS)


def backfill_sold_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill closed sales for every month and return the written rows."""
    return _run_backfill(spark, data_dir, SOLD)


def refresh_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all months, re-export those affected by updates, and report the changes."""
    folder = new_work_folder(spark, "months")
    snapshot = materialize(get_current_records(tables.records(spark, data_dir)))
    backfill.export_snapshot(snapshot, folder)
    return backfill.refresh_touched_months(
        snapshot, tables.read_updates(spark, data_dir), folder
    )


def publish_complete_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all pulled months using only complete pulls and return the status of each slice."""
    feed = tables.read_feed_log(spark, data_dir)
    return publish.publish_complete_pulls(feed, new_work_folder(spark, "published"))


def resume_stopped_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract without retries, resume from saved progress, and return each record's run number."""
    feed = tables.read_feed_log(spark, data_dir)
    folder = new_work_folder(spark, "resumed")
    ResumableExtract(spark, folder).run(feed, retries=False)
    resumed = ResumableExtract(spark, folder)
    resumed.run(feed)
    return resumed.records().select(
        "pull_id", "page_no", "record_no", "ListingKey", "run_no"
    )


def unnest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records from all successful responses into a typed table and return its rows."""
    responses = tables.read_feed_log(spark, data_dir).replies
    output_columns = [
        "page_id",
        "record_no",
        "ListingKey",
        "CloseDate",
        "ClosePrice",
        "LivingArea",
        "BedroomsTotal",
        "FireplaceYN",
        "Flooring",
        "UnparsedAddress",
    ]
    return digest(
        extract.load_pages(responses, new_work_folder(spark, "pages")),
        output_columns,
        SOLD_FIELDS,
    )


def _run_extract(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    folder = new_work_folder(spark, "extract")
    extract.extract_month(
        tables.read_feed_log(spark, data_dir), dataset, EXPORT_MONTH, folder
    )
    return discover_files(spark, folder).rows(dataset.fields, ONLY_EMPTY)


def _run_backfill(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    folder = new_work_folder(spark, "backfill")
    backfill.backfill_months(tables.records(spark, data_dir), dataset, folder)
    output_columns = [
        "file_month AS month_label",
        "ListingKey",
        dataset.date_field,
        "MlsStatus",
        dataset.price_field,
        "LivingArea",
        "DaysOnMarket",
        "FireplaceYN",
        "SubdivisionName",
        "UnparsedAddress",
    ]
    output_files = discover_files(spark, folder).inputs([dataset])
    return digest(
        output_files.rows(dataset.fields, ONLY_EMPTY, cast_back),
        output_columns,
        dataset.fields,
    )
