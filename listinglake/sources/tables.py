"""Readers for the seven source tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglake.fields import FIELD_TYPES
from listinglake.functions.sql import literal
from listinglake.runtime import is_small_table, repartition_if_small
from listinglake.sources.feed_log import FeedLog
from listinglake.sources.file_set import FileSet, load_archived_files
from listinglake.sources.storage import escape_glob

EXPORT_FOLDER = "raw"

# ListAgentEmail is intentionally omitted so that it is never read and cannot leak into an output.
SCHEMAS = {
    "property_records": {"record_id": "bigint", **FIELD_TYPES},
    "property_updates": {
        "update_id": "bigint",
        "modified_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **FIELD_TYPES,
    },
    "feed_pulls": {
        "pull_id": "bigint",
        "slice_id": "bigint",
        "dataset": "string",
        "month_label": "string",
        "started_at": "timestamp_ntz",
        "first_url": "string",
    },
    "feed_pages": {
        "page_id": "bigint",
        "pull_id": "bigint",
        "request_url": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "response_body": "string",
    },
    "snapshot_files": {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "header_line": "string",
    },
    "snapshot_lines": {"line_id": "bigint", "file_id": "bigint", "line_text": "string"},
    "received_lines": {
        "line_id": "bigint",
        "file_id": "bigint",
        "line_bytes": "binary",
    },
}


def get_storage_schema(name: str) -> str:
    """Return a table's storage schema as a DDL string with lowercase column names."""
    return ", ".join(
        f"{column.lower()} {dtype}" for column, dtype in SCHEMAS[name].items()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, restoring the feed's casing for property field names."""
    path = escape_glob(f"{data_dir}/{name}.parquet")
    return (
        spark.read.schema(get_storage_schema(name)).parquet(path).toDF(*SCHEMAS[name])
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, processing files in arrival order."""
    reader = spark.readStream.schema(get_storage_schema(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{name}[.]parquet").toDF(
        *SCHEMAS[name]
    )


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's property records, one row per delivery."""
    return read_table(spark, data_dir, "property_records")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full-record updates sent after the delivery in ``records``."""
    return read_table(spark, data_dir, "property_updates")


def read_feed_log(spark: SparkSession, data_dir: str) -> FeedLog:
    """Read the feed's pulls and all of their responses."""
    responses = read_table(spark, data_dir, "feed_pages")
    if is_small_table(responses):
        responses = repartition_if_small(responses, "page_id")
    return FeedLog(read_table(spark, data_dir, "feed_pulls"), responses)


def read_export_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the names and headers of the archived files in the export folder."""
    return read_table(spark, data_dir, "snapshot_files").where(
        f"folder = {literal(EXPORT_FOLDER)}"
    )


def read_export_files(spark: SparkSession, data_dir: str) -> FileSet:
    """Read all archived files in the export folder."""
    lines = read_table(spark, data_dir, "snapshot_lines")
    return load_archived_files(read_export_listing(spark, data_dir), lines)


def read_received_files(spark: SparkSession, data_dir: str) -> FileSet:
    """Read the exports as written by external systems, keeping raw bytes even if not UTF-8."""
    lines = read_table(spark, data_dir, "received_lines").selectExpr(
        "line_id", "file_id", "string(line_bytes) AS line_text"
    )
    return load_archived_files(read_export_listing(spark, data_dir), lines)


def read_input_files(spark: SparkSession, data_dir: str) -> FileSet:
    """Read the archived files used to build the two dataset histories."""
    return read_export_files(spark, data_dir).inputs()
