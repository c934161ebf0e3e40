"""Queries that write repaired copies of the monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglake.plans import repair
from listinglake.queries.folders import restored
from listinglake.queries.settings import LOCAL_ENCODING
from listinglake.runtime import new_work_folder
from listinglake.sources import tables


def recode_files_to_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode the received files to UTF-8 and return each line with its detected encoding."""
    folder = restored(tables.read_received_files(spark, data_dir).inputs())
    return repair.transcode_files(
        spark, folder, LOCAL_ENCODING, new_work_folder(spark, "utf8")
    ).lines


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``_filled`` copies of the files and return the rows that lacked valid coordinates."""
    inputs = tables.read_input_files(spark, data_dir)
    return repair.fill_missing_coordinates(inputs, new_work_folder(spark, "filled"))
