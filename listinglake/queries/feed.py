"""Queries that audit the feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglake.plans import extract, feed_audit
from listinglake.runtime import new_work_folder
from listinglake.sources import tables


def follow_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order responses by their pagination links and classify those outside any page chain."""
    return feed_audit.classify_pages(tables.read_feed_log(spark, data_dir))


def audit_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pull completed, where and why it stopped, and what it delivered."""
    return feed_audit.audit_pulls(tables.read_feed_log(spark, data_dir))


def stopped_pulls_of_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pulls that each monthly extract reports as stopped, with the feed's error message."""
    feed = tables.read_feed_log(spark, data_dir)
    return extract.report_stopped_pulls(feed, new_work_folder(spark, "stopped"))


def missing_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null and empty values per field, and report fields the export drops."""
    return feed_audit.missing_field_counts(tables.read_feed_log(spark, data_dir))


def paging_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listings within a single pull."""
    return feed_audit.paging_repeats(tables.read_feed_log(spark, data_dir))


def rerun_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff pulls of the same slice to find late-arriving, removed and corrected records."""
    return feed_audit.diff_reruns(tables.read_feed_log(spark, data_dir))
