"""Quarterly repeat-sales price index (Bailey, Muth and Nourse, 1963)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from listinglake.functions.places import address_key
from listinglake.operators.filters import filter_residential_sales
from listinglake.operators.latest import get_current_records
from listinglake.runtime import create_small_frame

RIDGE_PENALTY = 0.001


def fit_repeat_sales_index(records: DataFrame) -> DataFrame:
    """Fit the index to consecutive sales of the same property in different quarters.

    Pairs with a price ratio outside [0.5, 2] are dropped as data errors. Spark aggregates the sales
    to one row per pair of quarters, which is sufficient for a least-squares fit and bounds the
    number of rows collected. The quarter with the most pairs is the base period (index 100).
    """
    index = _fit_index(_build_quarter_pairs(records).collect())
    schema = "quarter_label string, pair_count bigint, price_index double"
    return create_small_frame(records.sparkSession, index, schema)


def _build_quarter_pairs(records: DataFrame) -> DataFrame:
    current = get_current_records(
        records.selectExpr(
            "record_id",
            "ListingKey",
            "PropertyType",
            "MlsStatus",
            "CloseDate",
            "ClosePrice",
            f"{address_key('UnparsedAddress', 'PostalCode')} AS home",
        )
    )
    # A pair links a property's last sale in one quarter to its first sale in a later one, so the
    # window needs only one row per property and quarter, regardless of the number of sales.
    previous = "lag(struct(later, last_price)) OVER (PARTITION BY home ORDER BY later)"
    return (
        filter_residential_sales(current)
        .where("home IS NOT NULL")
        .groupBy(
            "home", F.expr("year(CloseDate) * 4 + quarter(CloseDate) - 1 AS later")
        )
        .agg(
            F.expr("min_by(ClosePrice, struct(CloseDate, record_id)) AS price"),
            F.expr("max_by(ClosePrice, struct(CloseDate, record_id)) AS last_price"),
        )
        .selectExpr("later", "price", f"{previous} AS previous")
        .where("2 * price >= previous.last_price AND price <= 2 * previous.last_price")
        .groupBy(F.expr("previous.later AS earlier"), "later")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("sum(ln(double(price) / double(previous.last_price))) AS log_ratio"),
        )
    )


def _fit_index(quarter_pairs: Sequence[Row]) -> list[tuple[str, int, float]]:
    if not quarter_pairs:
        return []
    earlier, later, pairs, log_ratio = (
        np.array(values) for values in zip(*quarter_pairs)
    )
    quarters, (earlier_idx, later_idx) = np.unique(
        [earlier, later], return_inverse=True
    )
    size = len(quarters)
    adjacency = np.zeros((size, size))
    adjacency[earlier_idx, later_idx] = adjacency[later_idx, earlier_idx] = pairs
    pair_counts = adjacency.sum(axis=1)
    moments = np.bincount(later_idx, log_ratio, size) - np.bincount(
        earlier_idx, log_ratio, size
    )
    log_levels = np.linalg.solve(
        np.diag(pair_counts + RIDGE_PENALTY) - adjacency, moments
    )
    index = 100 * np.exp(log_levels - log_levels[pair_counts.argmax()])
    return [
        (f"{quarter // 4:04d}Q{quarter % 4 + 1}", int(count), float(value))
        for quarter, count, value in zip(quarters, pair_counts, index, strict=True)
    ]
