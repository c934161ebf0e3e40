"""Predict which new listings get an accepted offer quickly."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from listinglake.functions.sql import literal
from listinglake.models.features import (
    get_latest_residential_listings,
    property_feature_exprs,
    linear_score_expr,
    log_price_per_sqft,
    with_feature_vector,
    with_group_means,
)
from listinglake.runtime import checkpoint_frame

_RIDGE_PENALTY = 0.01
# (minimum, typical, maximum) plausible list price per square foot.
_LIST_PRICE_RANGE = (20, 400, 5000)


def predict_quick_sales(
    records: DataFrame, cutoff: date, end: date, days: int = 30
) -> DataFrame:
    """Train on listings before ``cutoff`` and score those listed in ``[cutoff, end)``.

    ``sold_quickly`` indicates whether an offer was accepted within ``days``. ``quick_probability``
    comes from a logistic regression on features known at listing time: property attributes,
    original list price per square foot, and historical quick-sale rates by location and subtype.
    """
    date_fields = ["ListingContractDate", "PurchaseContractDate"]
    days_to_offer = "datediff(PurchaseContractDate, ListingContractDate)"
    listings = checkpoint_frame(
        get_latest_residential_listings(records, ["OriginalListPrice", *date_fields])
        .where(f"ListingContractDate < {literal(end)}")
        .selectExpr(
            "*",
            f"coalesce({days_to_offer} >= 0 AND {days_to_offer} <= {days}, false) AS sold_quickly",
        )
        .selectExpr(
            "*",
            f"if(ListingContractDate < {literal(cutoff)}, int(sold_quickly), NULL) AS signal",
        )
    )
    base_rate = listings.selectExpr("avg(signal)").first()[0]
    if base_rate in (None, 0, 1):
        probability = f"{0.5 if base_rate is None else base_rate}D"
    else:
        listings = with_group_means(listings, base_rate)
        features = [*property_feature_exprs(), _log_price_ratio_expr()]
        regression = LogisticRegression(
            labelCol="signal", regParam=_RIDGE_PENALTY, tol=1e-4
        )
        model = regression.fit(
            with_feature_vector(listings.where("signal IS NOT NULL"), features)
        )
        log_odds = linear_score_expr(
            features, model.coefficients.toArray(), model.intercept
        )
        probability = f"1 / (1 + exp(-{log_odds}))"
    return listings.where("signal IS NULL").selectExpr(
        "record_id", "sold_quickly", f"{probability} AS quick_probability"
    )


def _log_price_ratio_expr() -> str:
    lower, typical, upper = _LIST_PRICE_RANGE
    log_price = log_price_per_sqft("OriginalListPrice")
    return f"if({log_price} >= ln({lower}) AND {log_price} <= ln({upper}), {log_price} - ln({typical}), 0D)"
