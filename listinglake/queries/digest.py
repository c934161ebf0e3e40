"""Compact summaries of wide records, used to verify job output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def digest(
    df: DataFrame, output_columns: Sequence[str], fields_to_count: Sequence[str]
) -> DataFrame:
    """Select ``output_columns`` plus ``non_null_fields``, each row's count of non-null ``fields_to_count``."""
    null_checks = ", ".join(f"{name} IS NULL" for name in fields_to_count)
    return df.selectExpr(
        *output_columns,
        f"size(array_remove(array({null_checks}), true)) AS non_null_fields",
    )
