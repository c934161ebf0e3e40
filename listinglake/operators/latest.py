"""Select the latest or top-N rows per key, reducing the data before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.functions.sql import quote_column
from listinglake.operators.filters import HAS_KEY

UPDATE_ORDER = ("modified_at", "update_id")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key, plus any SQL ``aggregates``.

    Partial aggregation means each task shuffles one row per key, so skewed keys cost no more than
    others. Nulls sort first.
    """
    value_columns = ", ".join(
        quote_column(name) for name in df.columns if name not in keys
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.expr(
                f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS _latest"
            ),
            *(F.expr(f"{sql} AS _{name}") for name, sql in aggregates.items()),
        )
        .selectExpr(*keys, "_latest.*", *(f"_{name} AS {name}" for name in aggregates))
    )


def get_current_records(records: DataFrame) -> DataFrame:
    """Return each listing's latest record by ``record_id``, dropping records without a key."""
    return latest_per_key(records.where(HAS_KEY), ["ListingKey"], ["record_id"])


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each listing's latest update by event time, dropping updates without a key."""
    return latest_per_key(updates.where(HAS_KEY), ["ListingKey"], UPDATE_ORDER)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based ``rank_column``.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_column}")
    return ranked.where(f"{rank_column} <= {n}")
