"""Model features: property attributes and target encodings of location and subtype.

Every feature is finite, even for missing or invalid input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.operators.filters import filter_property_type
from listinglake.operators.joins import join_groups, join_salted
from listinglake.operators.latest import get_current_records
from listinglake.runtime import checkpoint_frame

# (minimum, typical, maximum) for each field. Out-of-range values are treated as missing.
_FEATURE_RANGES = {
    "LivingArea": (200, 1700, 15_000),
    "LotSizeSquareFeet": (200, 7000, 5_000_000),
    "BedroomsTotal": (0, 3, 12),
    "BathroomsTotalInteger": (0, 2, 12),
    "GarageSpaces": (0, 2, 8),
    "YearBuilt": (1800, 1980, 2100),
}
_LOG_SCALE_FIELDS = ("LivingArea", "LotSizeSquareFeet")
_FLAGS = ("ViewYN", "WaterfrontYN", "PoolPrivateYN", "FireplaceYN", "NewConstructionYN")
_GROUPS = {
    "county": ["CountyOrParish"],
    "city": ["CountyOrParish", "City"],
    "zip": ["CountyOrParish", "City", "zip"],
    "subtype": ["PropertySubType"],
}
_PARENT_GROUP = {"city": "county", "zip": "city"}
_GROUP_KEYS = ["CountyOrParish", "City", "zip", "PropertySubType"]
# Smoothing strength: a group's own mean outweighs its prior above this many training examples.
_PRIOR_EXAMPLES = 10


def get_latest_residential_listings(
    records: DataFrame, extra_fields: Sequence[str]
) -> DataFrame:
    """Return each residential listing's latest record, with feature inputs and ``extra_fields``."""
    projected = records.selectExpr(
        "record_id",
        "ListingKey",
        "PropertyType",
        "CountyOrParish",
        "City",
        "PropertySubType",
        "left(PostalCode, 5) AS zip",
        *_FEATURE_RANGES,
        *_FLAGS,
        *extra_fields,
    )
    return filter_property_type(get_current_records(projected)).drop("ListingKey")


def centred_feature(name: str) -> str:
    """Return SQL that centres a field on its typical value; 0 if missing or out of range."""
    typical = _FEATURE_RANGES[name][1]
    centred = (
        f"ln({name} / {typical})"
        if name in _LOG_SCALE_FIELDS
        else f"{name} - {typical}D"
    )
    return f"if({_in_valid_range(name)}, {centred}, 0D)"


def log_price_per_sqft(price: str) -> str:
    """Return SQL for the log price per square foot, imputing the typical area if it is missing."""
    return f"(ln({price} / {_FEATURE_RANGES['LivingArea'][1]}D) - {centred_feature('LivingArea')})"


def _in_valid_range(name: str) -> str:
    lower, _, upper = _FEATURE_RANGES[name]
    return f"({name} >= {lower} AND {name} <= {upper})"


def property_feature_exprs() -> list[str]:
    """Return the SQL for each feature, to be evaluated on the output of ``with_group_means``."""
    return [
        *(centred_feature(name) for name in _FEATURE_RANGES),
        *(f"if({_in_valid_range(name)}, 0D, 1D)" for name in _LOG_SCALE_FIELDS),
        *(f"if({flag}, 1D, 0D)" for flag in _FLAGS),
        *(f"{group}_mean" for group in _GROUPS),
    ]


def with_group_means(listings: DataFrame, overall_mean: float) -> DataFrame:
    """Target-encode county, city, postal code and subtype with the mean of ``signal``.

    ``signal`` must be null outside the training rows. Each leave-one-out mean is smoothed towards
    its parent group's mean or ``overall_mean``, so rare and unseen groups get a sensible value.
    """
    group_stats = checkpoint_frame(
        listings.groupBy(*_GROUP_KEYS).agg(
            F.expr("coalesce(sum(signal), 0) AS total"),
            F.expr("count(signal) AS examples"),
            F.expr("count(*) AS homes"),
        )
    )
    lookup = group_stats.select(*_GROUP_KEYS, "homes")
    for group, keys in _GROUPS.items():
        sums = group_stats.groupBy(*keys).agg(
            F.expr(f"sum(total) AS {group}_total"),
            F.expr(f"sum(examples) AS {group}_examples"),
        )
        lookup = join_groups(lookup, sums, keys)
    joined = join_salted(listings, lookup, _GROUP_KEYS, "homes", null_safe=True).drop(
        "homes"
    )
    for group in _GROUPS:
        prior = (
            f"{_PARENT_GROUP[group]}_mean"
            if group in _PARENT_GROUP
            else f"{overall_mean!r}D"
        )
        mean = f"""({group}_total - coalesce(signal, 0) + {_PRIOR_EXAMPLES} * {prior})
            / ({group}_examples - int(signal IS NOT NULL) + {_PRIOR_EXAMPLES})"""
        joined = joined.selectExpr("*", f"{mean} AS {group}_mean")
    return joined


def with_feature_vector(listings: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` column that Spark ML trains on."""
    return listings.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(features)})"))
    )


def linear_score_expr(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> str:
    """Render a fitted linear model as SQL, so that scoring needs no feature vectors."""
    terms = (
        f"{float(w)!r}D * {feature}"
        for feature, w in zip(features, weights, strict=True)
    )
    return f"({' + '.join([f'{intercept!r}D', *terms])})"
