"""Queries that run a single step of the monthly pipeline in isolation to inspect its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglake.datasets import DATASETS, LISTINGS, SOLD, Dataset
from listinglake.functions.csv_text import ONLY_EMPTY
from listinglake.functions.sql import literal
from listinglake.operators import columns, counts, filters, ordering
from listinglake.plans import extract
from listinglake.queries.settings import EXPORT_MONTH
from listinglake.runtime import new_work_folder
from listinglake.sources import csv_sink, file_set, tables
from listinglake.sources.csv_folder import discover_files


def filter_listed_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records listed in the export month, regardless of status."""
    records_df = tables.records(spark, data_dir)
    listed_df = filters.filter_listed_between(
        records_df, EXPORT_MONTH.start, EXPORT_MONTH.end
    )
    return listed_df.select(
        "record_id", "ListingKey", "ListingContractDate", "MlsStatus"
    )


def filter_closed_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with an actual or expected close date in the export month."""
    records_df = tables.records(spark, data_dir)
    closing_df = filters.filter_closed_between(
        records_df, EXPORT_MONTH.start, EXPORT_MONTH.end
    )
    return closing_df.select("record_id", "ListingKey", "CloseDate", "MlsStatus")


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose status is exactly 'Closed'."""
    closed_df = filters.filter_status(tables.records(spark, data_dir))
    return closed_df.select("record_id", "ListingKey", "CloseDate", "MlsStatus")


def filter_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose property type is exactly 'Residential'."""
    residential_df = filters.filter_property_type(tables.records(spark, data_dir))
    return residential_df.select(
        "record_id", "ListingKey", "PropertyType", "PropertySubType"
    )


def project_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all records to the 70-column listing schema."""
    return columns.project_listings(tables.records(spark, data_dir))


def project_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all records to the 79-column sold schema."""
    return columns.project_sold(tables.records(spark, data_dir))


def fill_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing files and add the nine sold-only columns as nulls."""
    df = (
        _load_inputs(spark, data_dir, LISTINGS)
        .rows(LISTINGS.fields)
        .selectExpr(*LISTINGS.fields)
    )
    return columns.fill_missing_fields(df, SOLD.fields)


def write_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export month's sales to CSV and read the file back."""
    return _write_and_read_month(spark, data_dir, SOLD).selectExpr(*SOLD.fields)


def count_exported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export month's listings to CSV and count the records in the file."""
    return counts.count_exported(_write_and_read_month(spark, data_dir, LISTINGS))


def exclude_derived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's files with their stored line counts, excluding derived copies."""
    files_df = file_set.with_dataset(tables.read_export_listing(spark, data_dir))
    originals_df = filters.exclude_derived_files(files_df.where("dataset IS NOT NULL"))
    line_counts_df = (
        tables.read_table(spark, data_dir, "snapshot_lines").groupBy("file_id").count()
    )
    return originals_df.join(line_counts_df, "file_id", "left").selectExpr(
        "dataset", "file_name", "coalesce(count, 0) AS line_count"
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the sold files as strings, preserving null markers."""
    return file_set.scan_csv(_load_inputs(spark, data_dir, SOLD), markers=ONLY_EMPTY)


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sold files as strings and convert null markers to nulls."""
    return columns.normalize_nulls(scan_csv(spark, data_dir))


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sold files and cast each column whose values all match one type."""
    return columns.infer_types(file_set.scan_csv(_load_inputs(spark, data_dir, SOLD)))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both datasets' files by column name, filling missing columns with nulls."""
    return columns.union_by_name(
        file_set.scan_csv(_load_inputs(spark, data_dir, d)) for d in DATASETS
    )


def count_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's rows before and after the residential filter without writing output."""
    return columns.union_by_name(
        counts.count_before_after(
            _load_inputs(spark, data_dir, dataset).rows(["PropertyType"]),
            filters.IS_RESIDENTIAL,
        ).selectExpr(f"{literal(dataset.name)} AS dataset", "*")
        for dataset in DATASETS
    )


def write_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sold rows of all property types to one CSV in source order and read it back."""
    folder = new_work_folder(spark, "stacked")
    ordered_df = ordering.order_by_source(
        file_set.scan_csv(_load_inputs(spark, data_dir, SOLD))
    )
    csv_sink.write_combined(ordered_df, f"{folder}/sold.csv")
    return file_set.scan_csv(discover_files(spark, folder)).drop(
        "_source_file", "_source_row"
    )


def _load_inputs(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> file_set.FileSet:
    return tables.read_export_files(spark, data_dir).inputs([dataset])


def _write_and_read_month(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    folder = new_work_folder(spark, "month")
    records_df = tables.records(spark, data_dir)
    month_df = filters.filter_months(records_df, dataset, EXPORT_MONTH, EXPORT_MONTH)
    extract.write_month(month_df, dataset, EXPORT_MONTH, folder)
    return discover_files(spark, folder).rows(dataset.fields, markers=ONLY_EMPTY)
