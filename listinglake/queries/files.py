"""Queries that audit the monthly files before and after they are combined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglake.plans import file_audit, history_audit
from listinglake.queries.settings import REPORTED_MONTHS, SAMPLED_ROWS_PER_FILE
from listinglake.sources import tables


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files a combine job reads, their read order, and why other files are skipped."""
    file_listing = tables.read_table(spark, data_dir, "snapshot_files")
    return file_audit.explain_file_selection(file_listing, tables.EXPORT_FOLDER)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each input file's header with its dataset's expected columns."""
    return file_audit.detect_header_drift(tables.read_input_files(spark, data_dir))


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a breakdown of all lines in each input file."""
    return file_audit.audit_lines(tables.read_input_files(spark, data_dir))


def resolve_repeated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign names to duplicate columns and count the rows in which their values differ."""
    return file_audit.compare_repeated_columns(tables.read_input_files(spark, data_dir))


def union_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each history's columns in order and count the rows from files missing each column."""
    return file_audit.audit_union_columns(tables.read_input_files(spark, data_dir))


def null_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells parsed as null, so that real values are not silently lost."""
    return file_audit.count_null_markers(tables.read_input_files(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type per file and across the union of the files."""
    return file_audit.infer_column_types(tables.read_input_files(spark, data_dir))


def compare_filled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each derived file with its original to show what is lost by excluding it."""
    return file_audit.compare_filled_files(tables.read_export_files(spark, data_dir))


def property_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the property types the residential filter keeps and drops, including near matches."""
    return history_audit.property_type_breakdown(
        tables.read_input_files(spark, data_dir)
    )


def misfiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that do not belong in the monthly file that contains them."""
    return history_audit.misfiled_rows(tables.read_input_files(spark, data_dir))


def history_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each month of the histories for gaps and duplicate loads."""
    return history_audit.month_coverage(
        tables.read_input_files(spark, data_dir), *REPORTED_MONTHS
    )


def reconcile_months_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly files with the feed's current records."""
    inputs = tables.read_input_files(spark, data_dir)
    return history_audit.reconcile_with_feed(inputs, tables.records(spark, data_dir))


def profile_history_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every history column: nulls, distinct values and numeric range."""
    return history_audit.profile_columns(tables.read_input_files(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of residential rows from each input file for manual review."""
    return history_audit.review_sample(
        tables.read_input_files(spark, data_dir), SAMPLED_ROWS_PER_FILE
    )
