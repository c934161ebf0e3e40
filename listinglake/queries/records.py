"""Queries that validate, upsert, count and link the feed's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglake.fields import SOLD_FIELDS
from listinglake.functions.sql import literal
from listinglake.plans import records
from listinglake.queries.digest import digest
from listinglake.queries.settings import REPORTED_MONTHS, SECOND_UPDATE_BATCH_FROM
from listinglake.runtime import new_work_folder
from listinglake.sources import tables


def month_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's bounds and the number of records that each extract would export."""
    return records.count_records_per_month(
        tables.records(spark, data_dir), *REPORTED_MONTHS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of listings, agents and offices by month, year and overall."""
    return records.estimate_distinct_counts(tables.records(spark, data_dir))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records with missing keys or invalid values and return the rule violations."""
    folder = new_work_folder(spark, "validated")
    return records.validate_records(tables.records(spark, data_dir), folder)


def upsert_property_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per listing, upsert the updates in two batches, and return the table."""
    listings = records.CurrentListings(spark, new_work_folder(spark, "listings"))
    listings.start(tables.records(spark, data_dir))
    updates = tables.read_updates(spark, data_dir)
    listings.merge(updates.where(f"received_at < {literal(SECOND_UPDATE_BATCH_FROM)}"))
    listings.merge(updates.where(f"received_at >= {literal(SECOND_UPDATE_BATCH_FROM)}"))
    output_columns = [
        "ListingKey",
        "ListingContractDate",
        "MlsStatus",
        "PropertyType",
        "ListPrice",
        "CloseDate",
        "ClosePrice",
        "LivingArea",
        "update_id",
        "origin",
    ]
    return digest(listings.read(), output_columns, SOLD_FIELDS)


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of status and list price from the updates."""
    return records.status_history(tables.read_updates(spark, data_dir))


def link_same_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records that refer to the same property across relistings."""
    return records.link_same_home(tables.records(spark, data_dir))
