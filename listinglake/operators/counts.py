"""Row counts reported by the export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def count_exported(df: DataFrame) -> DataFrame:
    """Return one row with ``total_records``, which is 0 for an empty month."""
    return df.selectExpr("count(*) AS total_records")


def count_before_after(df: DataFrame, condition: str) -> DataFrame:
    """Return one row with ``rows_before`` and ``rows_after`` for a SQL filter, in a single pass."""
    return df.selectExpr(
        "count(*) AS rows_before", f"count_if({condition}) AS rows_after"
    )
