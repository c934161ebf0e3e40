"""Queries for residential market analytics and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglake.models import close_price, quick_sale, repeat_sales
from listinglake.operators.nearest import Neighbourhood
from listinglake.plans import market
from listinglake.queries import settings
from listinglake.sources import tables


def listing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which listings sold, their time to sale and their sale-to-list price ratio."""
    return market.listing_outcomes(tables.read_input_files(spark, data_dir))


def monthly_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise new listings, sales, prices and time on market by county and month."""
    return market.monthly_market_summary(tables.read_input_files(spark, data_dir))


def sold_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly sales by state, county and city, with subtotals."""
    return market.sold_volume_rollup(tables.records(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each city's median sale price month over month and year over year."""
    return market.price_trend(tables.records(spark, data_dir))


def month_end_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end active inventory and months of supply."""
    return market.month_end_inventory(
        tables.records(spark, data_dir), *settings.INVENTORY_MONTHS
    )


def top_listing_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the offices with the highest sales volume in each county and year."""
    return market.top_listing_offices(
        tables.records(spark, data_dir), settings.TOP_OFFICES
    )


def time_to_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-county survival curves: the share of listings without an offer after n days."""
    return market.time_to_offer(
        tables.records(spark, data_dir), settings.OBSERVED_UNTIL
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales whose price per square foot is an outlier within their county."""
    return market.find_price_outliers(tables.records(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate sale price quantiles by county and year."""
    records = tables.records(spark, data_dir)
    return market.estimate_price_quantiles(records, settings.PRICE_PERCENTILES)


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest sales of the same subtype, within 2 km and 180 days."""
    return market.find_comparable_sales(
        tables.records(spark, data_dir), Neighbourhood()
    )


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quarterly price index from properties that sold more than once."""
    return repeat_sales.fit_repeat_sales_index(tables.records(spark, data_dir))


def estimate_close_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier sales and predict the close prices of later sales from their features."""
    records = tables.records(spark, data_dir)
    return close_price.estimate_close_prices(records, settings.PRICE_MODEL_CUTOFF)


def predict_quick_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of an accepted offer within 30 days for post-cutoff listings."""
    return quick_sale.predict_quick_sales(
        tables.records(spark, data_dir),
        settings.QUICK_SALE_CUTOFF,
        settings.QUICK_SALE_END,
    )
