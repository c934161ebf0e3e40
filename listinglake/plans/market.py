"""Market reports on residential listings and sales."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglake.datasets import LISTINGS, SOLD
from listinglake.fields import MONEY, MONEY_TOTAL
from listinglake.functions.dates import month_label, month_start
from listinglake.functions.places import BAD_COORDINATES
from listinglake.functions.sql import is_non_empty, literal
from listinglake.functions.values import is_finite
from listinglake.months import Month
from listinglake.operators.filters import (
    IS_CLOSED,
    filter_property_type,
    filter_residential_sales,
)
from listinglake.operators.joins import join_groups
from listinglake.operators.latest import get_current_records, top_n_per_key
from listinglake.operators.nearest import Neighbourhood, find_nearest_prior_sales
from listinglake.operators.quantiles import exact_quantiles
from listinglake.plans.stacking import ROW_DATE, ROW_PRICE
from listinglake.runtime import checkpoint_frame, materialize
from listinglake.sources.file_set import FileSet

_IS_LISTING = f"dataset = {literal(LISTINGS.name)}"
_IS_SALE = f"dataset = {literal(SOLD.name)}"
_MARKET_KEYS = ["CountyOrParish", "close_year"]
_OFFER_FIELDS = (
    "record_id",
    "ListingKey",
    "PropertyType",
    "CountyOrParish",
    "MlsStatus",
    "ListingContractDate",
    "PurchaseContractDate",
    "ContractStatusChangeDate",
)


def listing_outcomes(inputs: FileSet) -> DataFrame:
    """Return each residential listing's sale status, days to close and sale-to-list price ratio.

    The last row per key in each history is used. A single aggregation selects both rows, which
    avoids joining the two histories.
    """
    fields = [
        "ListingKey",
        "ListingContractDate",
        "ListPrice",
        "CloseDate",
        "ClosePrice",
    ]
    rows = filter_property_type(inputs.rows(["PropertyType", *fields])).selectExpr(
        "dataset",
        "ListingKey",
        "struct(file_name, line_id) AS position",
        f"struct({ROW_DATE} AS day, {ROW_PRICE} AS price) AS event",
    )
    return (
        rows.where("ListingKey IS NOT NULL")
        .groupBy("ListingKey")
        .agg(
            F.expr(f"max_by(event, position) FILTER (WHERE {_IS_LISTING}) AS offer"),
            F.expr(f"max_by(event, position) FILTER (WHERE {_IS_SALE}) AS sale"),
        )
        .where("offer IS NOT NULL")
        .selectExpr(
            "ListingKey",
            "offer.day AS ListingContractDate",
            "offer.price AS ListPrice",
            "sale IS NOT NULL AS was_sold",
            "sale.day AS CloseDate",
            "sale.price AS ClosePrice",
            "datediff(sale.day, offer.day) AS days_to_close",
            "if(offer.price > 0, double(sale.price) / double(offer.price), NULL) AS price_ratio",
        )
    )


def monthly_market_summary(inputs: FileSet) -> DataFrame:
    """Summarise new listings, sales, exact median prices and days on market by county and month."""
    fields = [
        "ListingContractDate",
        "ListPrice",
        "CloseDate",
        "ClosePrice",
        "DaysOnMarket",
    ]
    group_keys = ["CountyOrParish", "month_label"]
    measures_expr = f"""if({_IS_LISTING},
        map('list_price', if(ListPrice > 0, double(ListPrice), NULL)),
        map('close_price', if(ClosePrice > 0, double(ClosePrice), NULL),
            'days_on_market', if(DaysOnMarket >= 0, double(DaysOnMarket), NULL)))"""
    value_counts = checkpoint_frame(
        filter_property_type(inputs.rows(["PropertyType", "CountyOrParish", *fields]))
        .withColumn("month_label", F.expr(month_label(ROW_DATE)))
        .selectExpr(*group_keys, f"explode({measures_expr}) AS (measure, value)")
        .groupBy(*group_keys, "measure", "value")
        .count()
    ).where("month_label IS NOT NULL")
    counts = value_counts.groupBy(*group_keys).agg(
        F.expr("sum(if(measure = 'list_price', count, 0)) AS new_listings"),
        F.expr("sum(if(measure = 'close_price', count, 0)) AS closed_sales"),
    )
    medians = (
        exact_quantiles(
            value_counts,
            [*group_keys, "measure"],
            "value",
            {"median": 0.5},
            weight="count",
        )
        .groupBy(*group_keys)
        .agg(
            *(
                F.expr(f"max(if(measure = '{name}', median, NULL)) AS median_{name}")
                for name in ("list_price", "close_price", "days_on_market")
            )
        )
    )
    return join_groups(counts, medians, group_keys, "left")


def sold_volume_rollup(records: DataFrame) -> DataFrame:
    """Roll up yearly residential sales by city, with county, state and overall totals."""
    group_keys = [
        "close_year",
        "area_level",
        "StateOrProvince",
        "CountyOrParish",
        "City",
    ]
    base_keys = ["close_year", *group_keys[2:]]
    # Count prices and offices separately in one scan; grouping by both gives about a row per sale.
    grouping_sets = [[*base_keys, "ClosePrice"], [*base_keys, "ListOfficeName"]]
    counts = materialize(
        _sales_with_close_year(records)
        .groupingSets(grouping_sets, *base_keys, "ClosePrice", "ListOfficeName")
        .count()
    )

    def expand_area_levels(condition: str, value_column: str) -> DataFrame:
        return counts.where(condition).selectExpr(
            "close_year",
            value_column,
            "count",
            f"""stack(4,
                'city', StateOrProvince, CountyOrParish, City,
                'county', StateOrProvince, CountyOrParish, NULL,
                'state', StateOrProvince, NULL, NULL,
                'all', NULL, NULL, NULL) AS ({", ".join(group_keys[1:])})""",
        )

    price_counts = expand_area_levels("ClosePrice IS NOT NULL", "ClosePrice")
    totals = price_counts.groupBy(*group_keys).agg(
        F.expr("sum(count) AS sale_count"),
        F.expr(f"CAST(sum(ClosePrice * count) AS {MONEY_TOTAL}) AS sold_volume"),
    )
    medians = exact_quantiles(
        price_counts, group_keys, "ClosePrice", {"median_price": 0.5}, weight="count"
    )
    office_counts = (
        expand_area_levels("ClosePrice IS NULL", "ListOfficeName")
        .groupBy(*group_keys)
        .agg(F.expr("count(DISTINCT nullif(ListOfficeName, '')) AS office_count"))
    )
    return join_groups(
        join_groups(totals, medians.drop("value_count"), group_keys),
        office_counts,
        group_keys,
    )


def price_trend(records: DataFrame) -> DataFrame:
    """Compute each city's monthly and rolling three-month median sale price.

    Month-over-month and year-over-year changes are reported as ratios of the monthly medians.
    """
    price_counts = (
        filter_residential_sales(records)
        .where(is_non_empty("City"))
        .groupBy("City", F.expr(f"{month_start('CloseDate')} AS sold_in"), "ClosePrice")
        .count()
        .selectExpr(
            "*",
            """stack(4, 1, sold_in, 3, sold_in, 3, add_months(sold_in, 1),
                3, add_months(sold_in, 2)) AS (span, month)""",
        )
    )
    medians = exact_quantiles(
        price_counts,
        ["City", "month", "span"],
        "ClosePrice",
        {"median": 0.5},
        weight="count",
    )

    def build_price_ratio_expr(lag_months: int) -> str:
        frame_bound = f"INTERVAL {lag_months} MONTH PRECEDING"
        return f"""median_price / max(median_price)
            OVER (PARTITION BY City ORDER BY month RANGE BETWEEN {frame_bound} AND {frame_bound})"""

    return (
        medians.groupBy("City", "month")
        .agg(
            F.expr("max(if(span = 1, value_count, NULL)) AS sale_count"),
            F.expr("max(if(span = 1, median, NULL)) AS median_price"),
            F.expr("max(if(span = 3, median, NULL)) AS median_3_months"),
        )
        .where("sale_count IS NOT NULL")
        .selectExpr(
            "City",
            f"{month_label('month')} AS month_label",
            "sale_count",
            "median_price",
            "median_3_months",
            f"{build_price_ratio_expr(1)} AS month_change",
            f"{build_price_ratio_expr(12)} AS year_change",
        )
    )


def month_end_inventory(
    records: DataFrame, first_month: Month, last_month: Month
) -> DataFrame:
    """Compute month-end inventory and months of supply by county.

    Listings are pre-aggregated by their first and last month on the market before being exploded
    into one row per month.
    """
    date_fields = [
        "ListingContractDate",
        "PurchaseContractDate",
        "ContractStatusChangeDate",
        "CloseDate",
    ]
    current_records = get_current_records(
        records.select(
            "record_id",
            "ListingKey",
            "PropertyType",
            "MlsStatus",
            "CountyOrParish",
            *date_fields,
        )
    )
    off_market_date = """coalesce(PurchaseContractDate,
        if(MlsStatus <=> 'Active', NULL, ContractStatusChangeDate))"""
    interval_counts = (
        filter_property_type(current_records)
        .where("ListingContractDate IS NOT NULL")
        .selectExpr(
            "CountyOrParish",
            f"greatest({month_start('ListingContractDate')}, {literal(first_month.start)}) AS entered",
            f"least(add_months({month_start(off_market_date)}, -1), {literal(last_month.start)}) AS stayed",
            f"if({IS_CLOSED}, {month_start('CloseDate')}, NULL) AS closed",
        )
        .groupBy("CountyOrParish", "entered", "stayed", "closed")
        .count()
    )
    active_months = (
        "if(entered <= stayed, sequence(entered, stayed, INTERVAL 1 MONTH), array())"
    )
    return (
        interval_counts.selectExpr(
            "*", f"posexplode(concat(array(closed), {active_months})) AS (place, month)"
        )
        .groupBy(F.expr(f"{month_label('month')} AS month_label"), "CountyOrParish")
        .agg(
            F.expr("sum(if(place > 0, count, 0)) AS on_market"),
            F.expr("sum(if(place = 0, count, 0)) AS closed_sales"),
        )
        .where("on_market > 0")
        .selectExpr("*", "try_divide(on_market, closed_sales) AS months_of_supply")
    )


def top_listing_offices(records: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` offices by sales volume per county and year, with their market share."""
    money_sum_expr = f"CAST(sum({{}}) AS {MONEY_TOTAL})".format
    office_totals = materialize(
        _sales_with_close_year(records)
        .groupBy(*_MARKET_KEYS, "ListOfficeName")
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr(f"{money_sum_expr('ClosePrice')} AS sold_volume"),
        )
    )
    named_offices = office_totals.where(is_non_empty("ListOfficeName"))
    top_offices = top_n_per_key(
        named_offices,
        _MARKET_KEYS,
        ["sold_volume DESC", "ListOfficeName"],
        top_n,
        "office_rank",
    )
    market_totals = office_totals.groupBy(*_MARKET_KEYS).agg(
        F.expr(f"{money_sum_expr('sold_volume')} AS market_volume")
    )
    return join_groups(top_offices, market_totals, _MARKET_KEYS).selectExpr(
        *_MARKET_KEYS,
        "office_rank",
        "ListOfficeName",
        "sale_count",
        "sold_volume",
        "double(sold_volume) / double(market_volume) AS market_share",
    )


def time_to_offer(records: DataFrame, observed_until: date) -> DataFrame:
    """Compute each county's Kaplan-Meier curve of days from residential listing to accepted offer.

    Listings that are withdrawn, expire or are still active on ``observed_until`` stay at risk until
    that point and are then right-censored, which avoids the bias of counting only sold homes.
    Listings are pre-aggregated by duration, so each county's window has at most one row per day.
    """
    cutoff_date = literal(observed_until)
    delisted_date = "if(MlsStatus = 'Active', NULL, ContractStatusChangeDate)"
    end_date = f"least(coalesce(PurchaseContractDate, {delisted_date}), {cutoff_date})"
    duration_window = Window.partitionBy("CountyOrParish").orderBy("duration_days")
    at_risk_window = duration_window.orderBy(F.desc("duration_days"))
    return (
        filter_property_type(get_current_records(records.select(*_OFFER_FIELDS)))
        .selectExpr(
            "CountyOrParish",
            f"datediff({end_date}, ListingContractDate) AS duration_days",
            f"coalesce(PurchaseContractDate <= {cutoff_date}, false) AS has_offer",
        )
        .where("duration_days >= 0")
        .groupBy("CountyOrParish", "duration_days")
        .agg(F.expr("count(*) AS ended"), F.expr("count_if(has_offer) AS offers"))
        .withColumn("at_risk", F.sum("ended").over(at_risk_window))
        .select(
            "CountyOrParish",
            "duration_days",
            "at_risk",
            "offers",
            F.expr("ended - offers AS censored"),
            F.product(F.expr("1 - offers / at_risk"))
            .over(duration_window)
            .alias("share_waiting"),
        )
    )


def find_price_outliers(records: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return sales whose price per square foot falls outside Tukey's fences for their county."""
    sales = (
        filter_residential_sales(records)
        .where(f"LivingArea > 0 AND {is_finite('LivingArea')}")
        .selectExpr(
            "record_id",
            "CountyOrParish",
            "double(ClosePrice) / LivingArea AS price_per_sqft",
        )
    )
    probabilities = {"lower_quartile": 0.25, "upper_quartile": 0.75}
    quartiles = materialize(
        exact_quantiles(sales, ["CountyOrParish"], "price_per_sqft", probabilities)
    )
    margin = f"{iqr_multiplier}D * (upper_quartile - lower_quartile)"
    direction_expr = f"""CASE WHEN price_per_sqft < lower_quartile - {margin} THEN 'low'
                         WHEN price_per_sqft > upper_quartile + {margin} THEN 'high' END"""
    return (
        join_groups(sales, quartiles.drop("value_count"), ["CountyOrParish"])
        .withColumn("direction", F.expr(direction_expr))
        .where("direction IS NOT NULL")
    )


def estimate_price_quantiles(
    records: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Estimate sale price quantiles by county and year, with a rank error of at most 0.01%."""
    probability_literals = ", ".join(
        f"{probability}D" for probability in probabilities.values()
    )
    # The quantile sketch stores doubles, which represent whole cents exactly.
    approx_quantiles = (
        _sales_with_close_year(records)
        .groupBy(*_MARKET_KEYS)
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr(
                f"percentile_approx(bigint(ClosePrice * 100), array({probability_literals}), 10000) AS cents"
            ),
        )
    )
    return approx_quantiles.selectExpr(
        *_MARKET_KEYS,
        "sale_count",
        *(
            f"CAST(cents[{i}] * 0.01 AS {MONEY}) AS {name}"
            for i, name in enumerate(probabilities)
        ),
    )


def find_comparable_sales(
    records: DataFrame, neighbourhood: Neighbourhood
) -> DataFrame:
    """Find the nearest same-subtype sales that closed shortly before each residential listing."""
    current_records = get_current_records(
        records.select(
            "record_id",
            "ListingKey",
            "PropertyType",
            "PropertySubType",
            "MlsStatus",
            "Latitude",
            "Longitude",
            "ListingContractDate",
            "CloseDate",
            "ClosePrice",
        )
    )
    eligible_listings = checkpoint_frame(
        filter_property_type(current_records).where(
            f"PropertySubType IS NOT NULL AND NOT {BAD_COORDINATES}"
        )
    )
    common_columns = [
        "record_id AS id",
        "PropertySubType AS kind",
        "Latitude AS lat",
        "Longitude AS lon",
    ]
    subjects = eligible_listings.where("ListingContractDate IS NOT NULL").selectExpr(
        *common_columns, "unix_date(ListingContractDate) AS day"
    )
    sales = filter_residential_sales(eligible_listings).selectExpr(
        *common_columns, "unix_date(CloseDate) AS day", "ClosePrice AS price"
    )
    return find_nearest_prior_sales(subjects, sales, neighbourhood).toDF(
        "record_id", "comp_rank", "comp_record_id", "distance_m", "comp_price"
    )


def _sales_with_close_year(records: DataFrame) -> DataFrame:
    return filter_residential_sales(records).withColumn(
        "close_year", F.year("CloseDate")
    )
