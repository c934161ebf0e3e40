"""Tables maintained incrementally from a stream of property updates.

Updates can be late, duplicated or out of order. Late data must never be dropped, so no watermarks
are used. Records are merged into stored tables; the only streaming state is the set of update IDs
used for deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listinglake.datasets import SOLD
from listinglake.fields import MONEY, MONEY_TOTAL, SOLD_FIELDS, SOLD_SCHEMA
from listinglake.functions.dates import month_label
from listinglake.operators.filters import (
    HAS_KEY,
    IS_RESIDENTIAL,
    dataset_date_expr,
    filter_property_type,
)
from listinglake.operators.latest import (
    UPDATE_ORDER,
    get_current_records,
    latest_per_key,
    get_latest_updates,
)
from listinglake.runtime import materialize
from listinglake.sources.versioned_table import VersionedTable
from listinglake.streaming.batches import start_stream

LATE_AFTER_SECONDS = 24 * 60 * 60


class LatestRecords:
    """Maintains the latest full record and earliest modification time of each updated listing."""

    _SCHEMA = f"""update_id bigint, modified_at timestamp_ntz, {SOLD_SCHEMA},
        first_modified_at timestamp_ntz"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._table = VersionedTable(
            spark, f"{folder}/listings", ["ListingKey"], self._SCHEMA
        )

    def start(
        self, updates_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Each batch upserts only the affected listings."""
        keyed_df = updates_df.where(HAS_KEY).selectExpr(*UPDATE_ORDER, *SOLD_FIELDS)
        return start_stream(
            keyed_df, self._table, self._merge, self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the latest record for each listing."""
        return self._table.read()

    def _merge(self, batch_df: DataFrame, version: int) -> None:
        def get_latest_records(df: DataFrame) -> DataFrame:
            earliest_expr = "min(first_modified_at)"
            latest_df = latest_per_key(
                df, ["ListingKey"], UPDATE_ORDER, earliest=earliest_expr
            )
            return latest_df.withColumn("first_modified_at", F.col("earliest")).drop(
                "earliest"
            )

        changes_df = get_latest_records(
            batch_df.withColumn("first_modified_at", F.col("modified_at"))
        )
        if version > 1:
            changes_df = materialize(changes_df)
            existing_df = self._table.read().join(changes_df, "ListingKey", "left_semi")
            changes_df = get_latest_records(changes_df.unionByName(existing_df))
        self._table.upsert(changes_df, version)


class DailyStatusCounts:
    """Maintains residential update counts and arrival delays by modification date and status."""

    _KEY = ("change_day", "MlsStatus")
    _SCHEMA = """change_day date, MlsStatus string, update_count bigint, late_count bigint,
        max_delay_seconds bigint"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._table = VersionedTable(spark, f"{folder}/counts", self._KEY, self._SCHEMA)

    def start(
        self, updates_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Redelivered updates are deduplicated by ``update_id``."""
        deduplicated_df = (
            filter_property_type(updates_df)
            .selectExpr(
                "update_id",
                "date(modified_at) AS change_day",
                "MlsStatus",
                "CAST(received_at - modified_at AS decimal(18,6)) AS delay",
            )
            .dropDuplicates(["update_id"])
        )
        return start_stream(
            deduplicated_df, self._table, self._add, self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return one row of counts per day and status."""
        return self._table.read()

    def _add(self, batch_df: DataFrame, version: int) -> None:
        counts_df = (
            batch_df.selectExpr(
                *self._KEY,
                "1 AS update_count",
                f"int(delay > {LATE_AFTER_SECONDS}) AS late_count",
                "bigint(floor(delay)) AS max_delay_seconds",
            )
            .unionByName(self._table.read())
            .groupBy(*self._KEY)
            .agg(
                F.expr("sum(update_count) AS update_count"),
                F.expr("sum(late_count) AS late_count"),
                F.expr("max(max_delay_seconds) AS max_delay_seconds"),
            )
        )
        self._table.replace(counts_df, version)


class MonthlySoldTotals:
    """Maintains monthly residential sales totals, handling late and corrected closings.

    Each listing's contribution is stored alongside the totals. A newer update retracts the previous
    contribution and adds its own, so the totals never need a full recomputation.
    """

    _LISTINGS = f"""ListingKey string, modified_at timestamp_ntz, update_id bigint,
        month_label string, ClosePrice {MONEY}"""
    _TOTALS = (
        f"month_label string, sales bigint, priced_sales bigint, volume {MONEY_TOTAL}"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._listings = VersionedTable(
            spark, f"{folder}/listings", ["ListingKey"], self._LISTINGS
        )
        self._totals = VersionedTable(
            spark, f"{folder}/totals", ["month_label"], self._TOTALS
        )

    def start(
        self,
        records_df: DataFrame,
        updates_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Bootstrap from ``records_df`` and start the query, or resume without rereading it."""
        if self._listings.last_version() is None:
            initial_df = get_current_records(
                _get_sale_contributions(records_df, "record_id")
            ).selectExpr(
                "*",
                "CAST(NULL AS timestamp_ntz) AS modified_at",
                "bigint(NULL) AS update_id",
            )
            self._listings.replace(initial_df, version=0)
        if self._totals.last_version() is None:
            self._add_to_totals(
                self._listings.read().selectExpr("*", "1 AS sign"), version=0
            )
        changes_df = _get_sale_contributions(updates_df, *UPDATE_ORDER)
        return start_stream(
            changes_df, self._totals, self._apply, self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the sale count and volume for each month with at least one sale."""
        volume_expr = "if(priced_sales > 0, volume, NULL)"
        return self._totals.read().selectExpr(
            "month_label", "sales AS sale_count", f"{volume_expr} AS sold_volume"
        )

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        existing_df = self._listings.read(before=version).selectExpr(
            "ListingKey",
            "struct(modified_at, update_id) AS stored_as",
            "month_label AS old_month",
            "ClosePrice AS old_price",
        )
        changes_df = materialize(
            get_latest_updates(batch_df)
            .join(existing_df, "ListingKey", "left")
            .where("stored_as IS NULL OR struct(modified_at, update_id) > stored_as")
        )
        if self._listings.last_version() < version:
            self._listings.upsert(changes_df, version)
        deltas_expr = """stack(2, 1, month_label, ClosePrice, -1, old_month, old_price)
            AS (sign, month_label, ClosePrice)"""
        self._add_to_totals(changes_df.selectExpr(deltas_expr), version)

    def _add_to_totals(self, deltas_df: DataFrame, version: int) -> None:
        totals_df = (
            deltas_df.where("month_label IS NOT NULL")
            .selectExpr(
                "month_label",
                "sign AS sales",
                "if(ClosePrice IS NULL, 0, sign) AS priced_sales",
                "sign * coalesce(ClosePrice, 0) AS volume",
            )
            .unionByName(self._totals.read())
            .groupBy("month_label")
            .agg(
                F.expr("sum(sales) AS sales"),
                F.expr("sum(priced_sales) AS priced_sales"),
                F.expr(f"CAST(sum(volume) AS {MONEY_TOTAL}) AS volume"),
            )
        )
        self._totals.replace(totals_df.where("sales > 0"), version)


def _get_sale_contributions(records_df: DataFrame, *order_cols: str) -> DataFrame:
    """Return each record's sale month (null unless it is a residential sale) and close price."""
    month_expr = f"if({IS_RESIDENTIAL}, {month_label(dataset_date_expr(records_df, SOLD))}, NULL)"
    return records_df.selectExpr(
        "ListingKey", *order_cols, f"{month_expr} AS month_label", "ClosePrice"
    )
