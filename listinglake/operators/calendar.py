"""Calendar month windows as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglake.functions.dates import midnight_iso, month_label
from listinglake.functions.sql import literal
from listinglake.months import Month


def build_month_windows(spark: SparkSession, first: Month, last: Month) -> DataFrame:
    """Return one row per month with its label and half-open bounds as dates and feed timestamps."""
    if last < first:
        raise ValueError(f"{last.label} lies before {first.label}")
    month_starts = (
        f"sequence({literal(first.start)}, {literal(last.start)}, INTERVAL 1 MONTH)"
    )
    return (
        spark.sql(f"SELECT explode({month_starts}) AS window_start")
        .selectExpr("window_start", "add_months(window_start, 1) AS window_end")
        .selectExpr(
            f"{month_label('window_start')} AS month_label",
            "*",
            f"{midnight_iso('window_start')} AS start_iso",
            f"{midnight_iso('window_end')} AS end_iso",
        )
    )
