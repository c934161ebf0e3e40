"""Row filters. Strings are compared exactly, date ranges are half-open, and null never matches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from listinglake.datasets import CLOSED, RESIDENTIAL, Dataset
from listinglake.fields import DAY, TEXT
from listinglake.functions.sql import is_non_empty, literal
from listinglake.functions.values import parse, utc_day
from listinglake.months import Month

DERIVED_FILE_MARKER = "_filled"

HAS_KEY = is_non_empty("ListingKey")
IS_CLOSED = f"(MlsStatus <=> {literal(CLOSED)})"
IS_RESIDENTIAL = f"(PropertyType <=> {literal(RESIDENTIAL)})"


def utc_date_expr(df: DataFrame, field: str) -> str:
    """Return SQL for the UTC date of a string, timestamp or date column."""
    spark_type = df.select(field).dtypes[0][1]
    if spark_type == TEXT:
        return parse(field, DAY)
    return utc_day(field) if spark_type == "timestamp" else f"date({field})"


def dataset_date_expr(df: DataFrame, dataset: Dataset) -> str:
    """Return SQL for a record's date in ``dataset``; null if the record does not belong to it."""
    date_expr = utc_date_expr(df, dataset.date_field)
    return (
        f"if(MlsStatus = {literal(dataset.status)}, {date_expr}, NULL)"
        if dataset.status
        else date_expr
    )


def filter_between(df: DataFrame, field: str, start: date, end: date) -> DataFrame:
    """Keep rows with ``start <= field < end``."""
    date_expr = utc_date_expr(df, field)
    return df.where(f"{date_expr} >= {literal(start)} AND {date_expr} < {literal(end)}")


def filter_listed_between(df: DataFrame, start: date, end: date) -> DataFrame:
    """Keep properties listed in ``[start, end)``, regardless of status."""
    return filter_between(df, "ListingContractDate", start, end)


def filter_closed_between(df: DataFrame, start: date, end: date) -> DataFrame:
    """Keep properties with a closing date in ``[start, end)``."""
    return filter_between(df, "CloseDate", start, end)


def filter_status(df: DataFrame, status: str = CLOSED) -> DataFrame:
    """Keep rows with exactly this ``MlsStatus``."""
    return df.where(f"MlsStatus = {literal(status)}")


def filter_property_type(df: DataFrame, property_type: str = RESIDENTIAL) -> DataFrame:
    """Keep rows with exactly this ``PropertyType``: no trimming and no case folding."""
    return df.where(f"PropertyType = {literal(property_type)}")


def filter_months(
    df: DataFrame, dataset: Dataset, first: Month, last: Month
) -> DataFrame:
    """Keep the records that ``dataset`` exports for the months ``first`` to ``last``, inclusive."""
    if dataset.status:
        df = filter_status(df, dataset.status)
    return filter_between(df, dataset.date_field, first.start, last.end)


def filter_residential_sales(df: DataFrame) -> DataFrame:
    """Keep closed residential records that have a closing date and a positive price."""
    closed = filter_status(filter_property_type(df))
    return closed.where("CloseDate IS NOT NULL AND ClosePrice > 0")


def exclude_derived_files(
    files: DataFrame, marker: str = DERIVED_FILE_MARKER
) -> DataFrame:
    """Drop files whose ``file_name`` marks them as a processed copy of another file."""
    return files.where(f"NOT contains(file_name, {literal(marker)})")
