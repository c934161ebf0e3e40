"""Close price estimation from property features and historical sales."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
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
from listinglake.operators.filters import filter_residential_sales
from listinglake.runtime import checkpoint_frame

# Sales whose absolute log-price residual exceeds this are down-weighted in the second fit.
_HUBER_DELTA = 0.25
_RIDGE_PENALTY = 1e-3
_TREND_YEARS = (-5, 1)
_FALLBACK_PRICE = 500_000
_PRICE_RANGE = (1, 1e12)


def estimate_close_prices(records: DataFrame, cutoff: date) -> DataFrame:
    """Train on sales before ``cutoff`` and predict an ``estimated_price`` for the rest.

    The model is a hedonic regression of log price on property features, a time trend and the local
    price per square foot. It is refitted with Huber weights for robustness to prices that are off
    by a power of ten. No monetary field of a sale on or after ``cutoff`` is used as a model input.
    """
    sales = filter_residential_sales(
        get_latest_residential_listings(
            records, ["MlsStatus", "CloseDate", "ClosePrice"]
        )
    )
    target = f"if(CloseDate < {literal(cutoff)}, ClosePrice, NULL)"
    sales = checkpoint_frame(
        sales.selectExpr(
            "*", f"ln({target}) AS label", f"{log_price_per_sqft(target)} AS signal"
        )
    )
    overall_mean = sales.selectExpr("avg(signal)").first()[0]
    if overall_mean is None:
        log_price = f"ln({_FALLBACK_PRICE})"
    else:
        sales = with_group_means(sales, overall_mean)
        years = _clamp(
            f"datediff(CloseDate, {literal(cutoff)}) / 365.25D", *_TREND_YEARS
        )
        features = [*property_feature_exprs(), years]
        train_df = with_feature_vector(sales.where("label IS NOT NULL"), features)
        residual = f"abs(label - {_fit(train_df, features, weight='1D')})"
        log_price = _fit(
            train_df,
            features,
            f"{_HUBER_DELTA}D / greatest({residual}, {_HUBER_DELTA}D)",
        )
    estimate = _clamp(f"rint(exp({log_price}))", *_PRICE_RANGE)
    return sales.where("label IS NULL").selectExpr(
        "record_id", "ClosePrice", f"{estimate} AS estimated_price"
    )


def _fit(train_df: DataFrame, features: list[str], weight: str) -> str:
    regression = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    )
    model = regression.fit(
        train_df.selectExpr("features", "label", f"{weight} AS weight")
    )
    return linear_score_expr(features, model.coefficients.toArray(), model.intercept)


def _clamp(value: str, lower: float, upper: float) -> str:
    return f"least(greatest({value}, {lower}D), {upper}D)"
