"""Tests for sketches, sampling and models, validated against exact results or holdout data."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from listinglake.models.close_price import estimate_close_prices
from listinglake.models.quick_sale import predict_quick_sales
from listinglake.operators.filters import filter_property_type, filter_residential_sales
from listinglake.operators.latest import get_current_records
from listinglake.plans.market import estimate_price_quantiles
from listinglake.plans.records import estimate_distinct_counts
from listinglake.queries import files, market, records, settings
from listinglake.sources import tables


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_small_distinct_counts_are_exact(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in tables.records(spark, data_dir).toArrow().to_pylist():
        if day := row["ListingContractDate"]:
            for period in (f"{day.year:04d}{day.month:02d}", f"{day.year:04d}", "all"):
                rows_by_period[period].append(row)
    columns = ("ListingKey", "ListAgentFullName", "ListOfficeName")
    assert sorted(records.approx_distinct_counts(spark, data_dir).collect()) == sorted(
        (
            period,
            len(rows),
            *(len({row[name] for row in rows} - {None, ""}) for name in columns),
        )
        for period, rows in rows_by_period.items()
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    large_df = spark.range(300_000, numPartitions=1).selectExpr(
        "make_date(2025, 1 + id % 2, 1) AS ListingContractDate",
        "string(id) AS ListingKey",
        "string(id DIV 6) AS ListAgentFullName",
        "'' AS ListOfficeName",
    )
    counts, counts_with_duplicates = (
        {row[0]: row[2:] for row in estimate_distinct_counts(df).collect()}
        for df in (large_df, large_df.union(large_df).repartition(7))
    )
    assert counts == counts_with_duplicates
    assert counts["all"] == pytest.approx((300_000, 50_000, 0), rel=0.03)
    assert counts["202501"] == pytest.approx((150_000, 50_000, 0), rel=0.03)


def test_estimated_quantiles_are_observed_prices_within_rank_tolerance(spark, odd_dir):
    large_df = spark.range(60_000).selectExpr(
        "'Closed' AS MlsStatus",
        "'Residential' AS PropertyType",
        "DATE '2025-05-05' AS CloseDate",
        "CAST(1 + id * id % 9999991 / 100 AS decimal(14,2)) AS ClosePrice",
    )
    df = tables.records(spark, odd_dir).unionByName(large_df, allowMissingColumns=True)
    groups = defaultdict(list)
    sales_df = filter_residential_sales(df).select(
        "CountyOrParish", "CloseDate", "ClosePrice"
    )
    for sale in sales_df.collect():
        groups[sale.CountyOrParish, sale.CloseDate.year].append(sale.ClosePrice)
    actual = estimate_price_quantiles(df, settings.PRICE_PERCENTILES).collect()
    assert {row[:2]: row.sale_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row, (name, quantile) in itertools.product(
        actual, settings.PRICE_PERCENTILES.items()
    ):
        prices = groups[row[:2]]
        assert row[name] in prices
        assert sum(price < row[name] for price in prices) <= (quantile + 0.001) * len(
            prices
        )
        assert sum(price <= row[name] for price in prices) >= (quantile - 0.001) * len(
            prices
        )


def test_review_sample_is_complete_uniform_and_deterministic(spark, sample_dir):
    df = tables.read_input_files(spark, sample_dir).rows(["PropertyType", "ListingKey"])
    residential_df = filter_property_type(df).select(
        "file_name", "line_id", "ListingKey"
    )
    candidates = defaultdict(list)
    for name, line_id, key in sorted(residential_df.collect()):
        candidates[name].append((line_id, key))
    sample = sorted(files.review_sample(spark, sample_dir).collect())
    assert sample == sorted(files.review_sample(spark, sample_dir).collect())
    assert len({row.line_id for row in sample}) == len(sample)
    assert Counter((row.file_name, row.candidate_count) for row in sample) == {
        (name, len(lines)): min(len(lines), 20) for name, lines in candidates.items()
    }
    relative_positions = [
        (candidates[row.file_name].index((row.line_id, row.ListingKey)) + 0.5)
        / row.candidate_count
        for row in sample
    ]
    assert np.mean(relative_positions) == pytest.approx(0.5, abs=0.03)


def compute_expected_repeat_sales(sales):
    sales_by_address = defaultdict(list)
    for sale in sorted(sales, key=lambda sale: (sale["CloseDate"], sale["record_id"])):
        lowercase_address = (sale["UnparsedAddress"] or "").encode().lower().decode()
        street = re.sub(" +", " ", lowercase_address.strip(" "))
        if street and sale["PostalCode"] and not street.startswith("0 "):
            quarter = (
                f"{sale['CloseDate'].year:04d}Q{(sale['CloseDate'].month + 2) // 3}"
            )
            sales_by_address[street, sale["PostalCode"][:5]].append(
                (quarter, sale["ClosePrice"])
            )
    return [
        (prev_quarter, next_quarter, math.log(next_price / prev_price))
        for history in sales_by_address.values()
        for (prev_quarter, prev_price), (
            next_quarter,
            next_price,
        ) in itertools.pairwise(history)
        if prev_quarter != next_quarter and 0.5 <= next_price / prev_price <= 2
    ]


def test_repeat_sales_index_matches_least_squares_fit_over_all_pairs(spark, data_dir):
    sales_df = filter_residential_sales(
        get_current_records(tables.records(spark, data_dir))
    )
    pairs = compute_expected_repeat_sales(sales_df.toArrow().to_pylist())
    counts = Counter(quarter for pair in pairs for quarter in pair[:2])
    actual = sorted(market.repeat_sales_index(spark, data_dir).collect())
    assert [row[:2] for row in actual] == sorted(counts.items())
    if pairs:
        quarters = sorted(counts)
        design = [
            [(q == later) - (q == earlier) for q in quarters]
            for earlier, later, _ in pairs
        ]
        design = np.vstack([design, math.sqrt(0.001) * np.eye(len(quarters))])
        levels = np.linalg.lstsq(
            design, [pair[2] for pair in pairs] + [0] * len(quarters)
        )[0]
        base = levels[quarters.index(max(quarters, key=counts.get))]
        assert [row.price_index for row in actual] == pytest.approx(
            100 * np.exp(levels - base)
        )


def test_price_model_beats_median_baseline_without_target_leakage(spark, sample_dir):
    cutoff = settings.PRICE_MODEL_CUTOFF
    df = tables.records(spark, sample_dir)
    sales_df = filter_residential_sales(get_current_records(df)).select(
        "record_id", "CloseDate", "ClosePrice"
    )
    train_prices = [
        float(row.ClosePrice) for row in sales_df.collect() if row.CloseDate < cutoff
    ]
    test_prices = {
        record_id: price
        for record_id, day, price in sales_df.collect()
        if day >= cutoff
    }
    predictions = sorted(market.estimate_close_price(spark, sample_dir).collect())
    assert [row[:2] for row in predictions] == sorted(test_prices.items())
    prices, estimates = np.array([row[1:] for row in predictions], dtype=float).T
    baseline_error = np.median(abs(np.median(train_prices) / prices - 1))
    assert np.median(abs(estimates / prices - 1)) < 0.4 * baseline_error
    factor = F.when(F.col("CloseDate") >= cutoff, 3).otherwise(1)
    price_columns = ("ClosePrice", "ListPrice", "OriginalListPrice")
    repriced_df = df.withColumns({name: F.col(name) * factor for name in price_columns})
    repriced_predictions = sorted(estimate_close_prices(repriced_df, cutoff).collect())
    assert [row.estimated_price for row in repriced_predictions] == list(estimates)


def test_quick_sale_model_meets_auc_and_calibration_without_target_leakage(
    spark, sample_dir
):
    predictions = sorted(market.predict_quick_sale(spark, sample_dir).collect())
    labels = np.array([row.sold_quickly for row in predictions])
    probs = np.array([row.quick_probability for row in predictions])
    roc_auc = (np.sign(probs[labels, None] - probs[~labels]).mean() + 1) / 2
    assert roc_auc > 0.66
    assert probs.mean() == pytest.approx(labels.mean(), abs=0.1)
    is_training = F.col("ListingContractDate") < settings.QUICK_SALE_CUTOFF
    masked_df = tables.records(spark, sample_dir).withColumn(
        "PurchaseContractDate", F.when(is_training, F.col("PurchaseContractDate"))
    )
    rescored_df = predict_quick_sales(
        masked_df, settings.QUICK_SALE_CUTOFF, settings.QUICK_SALE_END
    )
    assert [
        row.quick_probability for row in sorted(rescored_df.collect())
    ] == pytest.approx(probs)


@pytest.mark.parametrize("cutoff", [date(1, 1, 1), date(1, 1, 2), date(2025, 9, 1)])
def test_predictions_are_valid_with_edge_cases_and_limited_training_data(
    spark, odd_dir, cutoff
):
    df = tables.records(spark, odd_dir)
    prices = [
        row.estimated_price for row in estimate_close_prices(df, cutoff).collect()
    ]
    assert prices and all(0 < price < math.inf for price in prices)
    scored_df = predict_quick_sales(df, cutoff, date.max)
    probs = [row.quick_probability for row in scored_df.collect()]
    assert probs and all(0 <= prob <= 1 for prob in probs)
