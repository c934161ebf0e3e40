"""Validation, upserts, status history and entity resolution for property records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.datasets import LISTINGS, SOLD
from listinglake.fields import SOLD_FIELDS, SOLD_SCHEMA
from listinglake.functions.dates import month_label, month_start
from listinglake.functions.places import BAD_COORDINATES, address_key
from listinglake.functions.sql import literal
from listinglake.functions.values import is_finite
from listinglake.months import Month
from listinglake.operators.calendar import build_month_windows
from listinglake.operators.components import connected_components
from listinglake.operators.filters import HAS_KEY, IS_CLOSED, dataset_date_expr
from listinglake.operators.joins import join_salted
from listinglake.operators.latest import (
    get_current_records,
    latest_per_key,
    get_latest_updates,
)
from listinglake.operators.periods import build_state_periods
from listinglake.runtime import run_concurrently
from listinglake.sources.storage import publish_table
from listinglake.sources.versioned_table import VersionedTable

# A record violates a rule when its condition is true; null is treated as false.
VALIDATION_RULES = {
    "no_key": f"NOT {HAS_KEY}",
    "repeated_key": f"{HAS_KEY} AND record_id < last_record_id",
    "no_listing_date": "ListingContractDate IS NULL",
    "closed_incomplete": f"{IS_CLOSED} AND (CloseDate IS NULL OR ClosePrice IS NULL)",
    "date_order": """ListingContractDate > PurchaseContractDate
        OR PurchaseContractDate > CloseDate OR ListingContractDate > CloseDate""",
    "bad_price": "ListPrice <= 0 OR ClosePrice <= 0",
    "bad_area": f"LivingArea <= 0 OR NOT {is_finite('LivingArea')}",
    "negative_count": "DaysOnMarket < 0 OR BedroomsTotal < 0 OR BathroomsTotalInteger < 0",
    "bad_coordinates": BAD_COORDINATES,
}

# Theta sketches of 2^14 entries: exact up to that many values, about 0.8% standard error beyond.
_SKETCH_BITS = 14


def validate_records(records: DataFrame, folder: str) -> DataFrame:
    """Split records into ``valid`` and ``quarantine`` tables and return one row per violation."""
    duplicate_keys = (
        records.groupBy("ListingKey")
        .agg(
            F.expr("max(record_id) AS last_record_id"), F.expr("count(*) AS deliveries")
        )
        .where("deliveries > 1")
    )
    rule_exprs = ", ".join(
        f"if({rule}, {literal(name)}, NULL)" for name, rule in VALIDATION_RULES.items()
    )
    validated = join_salted(
        records, duplicate_keys, ["ListingKey"], "deliveries", "left"
    ).selectExpr("record_id", f"concat_ws(',', {rule_exprs}) AS broken", *SOLD_FIELDS)
    valid = validated.where("broken = ''").drop("record_id", "broken")
    invalid = validated.where("broken != ''").selectExpr(
        "record_id", "split(broken, ',') AS rules", *SOLD_FIELDS
    )
    _, quarantine = run_concurrently(
        records.sparkSession,
        lambda: publish_table(valid, f"{folder}/valid"),
        lambda: publish_table(invalid, f"{folder}/quarantine"),
    )
    return quarantine.selectExpr("record_id", "explode(rules) AS rule_name")


class CurrentListings:
    """A versioned table holding the current record for each listing.

    In addition to the sold fields, it stores the ``modified_at`` and ``update_id`` of the latest
    update and an ``origin``: 'kept' (unchanged since the initial load), 'updated' or 'inserted'.
    Rows without a key are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            f"{SOLD_SCHEMA}, modified_at timestamp_ntz, update_id bigint, origin string"
        )
        self._folder = folder
        self._table = VersionedTable(
            spark, f"{folder}/listings", ["ListingKey"], schema
        )

    def start(self, records: DataFrame) -> None:
        """Overwrite the table with the most recently delivered record for each listing."""
        rows = get_current_records(records).selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS modified_at",
            "CAST(NULL AS bigint) AS update_id",
            "'kept' AS origin",
        )
        self._set_aside(records)
        self._table.replace(rows)

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates newer than the stored rows, tolerating duplicate and out-of-order updates.

        Only four columns of the stored table are read, and only the changed rows are written.
        """
        existing = self.read().selectExpr(
            "ListingKey",
            "struct(modified_at, update_id) AS stored_as",
            "origin AS stored_origin",
        )
        origin_expr = "if(stored_origin IN ('kept', 'updated'), 'updated', 'inserted')"
        changes = (
            get_latest_updates(updates)
            .join(existing, "ListingKey", "left")
            .where("stored_as IS NULL OR struct(modified_at, update_id) > stored_as")
            .withColumn("origin", F.expr(origin_expr))
        )
        self._set_aside(updates)
        self._table.upsert(changes)

    def read(self) -> DataFrame:
        """Return the current table, with one row per listing."""
        return self._table.read()

    def _set_aside(self, rows: DataFrame) -> None:
        path = f"{self._folder}/quarantine/version={self._table.next_version()}"
        publish_table(rows.where(f"NOT {HAS_KEY}"), path)


def status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's status and list price."""
    observations = updates.where(HAS_KEY).selectExpr(
        "ListingKey AS key",
        "modified_at AS seen_at",
        "struct(MlsStatus, ListPrice) AS state",
        "update_id",
    )
    periods = build_state_periods(
        latest_per_key(observations, ["key", "seen_at"], ["update_id"])
    )
    return periods.selectExpr(
        "key AS ListingKey",
        "period_no",
        "state.*",
        "valid_from",
        "valid_to",
        "observations AS update_count",
    )


def link_same_home(records: DataFrame) -> DataFrame:
    """Group records by property, matching transitively on listing key, address or coordinates.

    Records that share a match key are each linked to the lowest ``record_id`` in the group, so a
    key shared by n records produces n edges rather than n squared.
    """
    has_coordinates = f"""{is_finite("Latitude")} AND {is_finite("Longitude")}
        AND NOT (Latitude = 0 AND Longitude = 0)"""
    key_columns = ["kind", "text", "zip", "lat", "lon"]
    match_keys = (
        records.withColumn(
            "address", F.expr(address_key("UnparsedAddress", "PostalCode"))
        )
        .selectExpr(
            "record_id",
            f"""stack(3,
                {HAS_KEY}, 1, ListingKey, '', 0D, 0D,
                address IS NOT NULL, 2, address.street, address.zip, 0D, 0D,
                {has_coordinates}, 3, '', '', Latitude, Longitude) AS (present, {", ".join(key_columns)})""",
        )
        .where("present")
    )
    shared_keys = (
        match_keys.groupBy(*key_columns)
        .agg(F.expr("min(record_id) AS lowest"), F.expr("count(*) AS records"))
        .where("records > 1")
    )
    members = connected_components(
        join_salted(match_keys, shared_keys, key_columns, "records").selectExpr(
            "record_id AS a", "lowest AS b"
        )
    )
    components = members.groupBy("component").agg(
        F.expr("min(node) AS lowest"), F.expr("count(*) AS size")
    )
    linked = join_salted(
        members.toDF("record_id", "component"), components, ["component"], "size"
    )
    return (
        records.select("record_id")
        .join(linked, "record_id", "left")
        .selectExpr(
            "record_id",
            "coalesce(lowest, record_id) AS home_id",
            "coalesce(size, 1) AS home_records",
        )
    )


def count_records_per_month(
    records: DataFrame, first_month: Month, last_month: Month
) -> DataFrame:
    """Return each month's window with the record counts of its listings and sold extracts."""
    listed_month, sold_month = (
        month_start(dataset_date_expr(records, dataset)) for dataset in (LISTINGS, SOLD)
    )
    counts = (
        records.selectExpr(
            f"stack(2, {listed_month}, false, {sold_month}, true) AS (window_start, is_sale)"
        )
        .groupBy("window_start")
        .agg(
            F.expr("count_if(NOT is_sale) AS listed_records"),
            F.expr("count_if(is_sale) AS sold_records"),
        )
    )
    windows = build_month_windows(records.sparkSession, first_month, last_month)
    window_counts = windows.join(counts, "window_start", "left").fillna(0)
    return window_counts.select(*windows.columns, "listed_records", "sold_records")


def estimate_distinct_counts(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct listings, agents and offices by month, year and overall.

    One theta sketch is built per month and field; yearly and overall estimates are their unions.
    """
    fields_by_metric = {
        "listing_count": "ListingKey",
        "agent_count": "ListAgentFullName",
        "office_count": "ListOfficeName",
    }
    monthly_sketches = (
        records.where("ListingContractDate IS NOT NULL")
        .groupBy(F.expr(f"{month_start('ListingContractDate')} AS month"))
        .agg(
            F.expr("count(*) AS records"),
            *(
                F.expr(
                    f"theta_sketch_agg(nullif({field}, ''), {_SKETCH_BITS}) AS {name}"
                )
                for name, field in fields_by_metric.items()
            ),
        )
    )
    periods_expr = (
        f"explode(array({month_label('month')}, date_format(month, 'yyyy'), 'all'))"
    )
    return (
        monthly_sketches.selectExpr("*", f"{periods_expr} AS period_label")
        .groupBy("period_label")
        .agg(
            F.expr("sum(records) AS record_count"),
            *(
                F.expr(
                    f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS})) AS {name}"
                )
                for name in fields_by_metric
            ),
        )
    )
