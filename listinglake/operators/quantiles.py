"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all of a group's values in one task. This module first
builds a fine-grained histogram per group, uses the counts to locate the buckets that contain the
target ranks, and sorts only those buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.operators.joins import join_groups

# Buckets are 0.1% wide, so the whole range of prices needs fewer than 30,000 of them.
_BUCKET = "floor(sign(_value) * log1p(abs(_value)) * 1024)"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    probabilities: Mapping[str, float],
    weight: str = "1",
    step: float | None = None,
) -> DataFrame:
    """Return ``keys``, ``value_count`` and a double per quantile for each group that has values.

    The quantile for probability ``p`` is interpolated linearly at position ``p * (n - 1)`` of the
    sorted values, so the median of an even count is the mean of the middle two. Null values are
    ignored, and a null key forms its own group. ``weight`` is each row's frequency weight. Set
    ``step`` to use fixed-width buckets for tightly clustered values, such as one town's coordinates.
    """
    bucket_expr = f"floor(_value / {step}D)" if step else _BUCKET
    group_by = ", ".join(keys)
    counts = (
        df.selectExpr(*keys, f"double({value_expr}) AS _value", f"{weight} AS _weight")
        .where("_value IS NOT NULL")
        .groupBy(*keys, "_value")
        .agg(F.expr("sum(_weight) AS _copies"))
        .selectExpr("*", f"{bucket_expr} AS _bucket")
    )
    positions = {
        name: f"({p}D * (value_count - 1))" for name, p in probabilities.items()
    }
    contains_target_rank = " OR ".join(
        f"(_below <= ceil({position}) AND floor({position}) < _below + _size)"
        for position in positions.values()
    )
    target_buckets = (
        counts.groupBy(*keys, "_bucket")
        .agg(F.expr("sum(_copies) AS _size"))
        .selectExpr(
            "*",
            f"sum(_size) OVER (PARTITION BY {group_by} ORDER BY _bucket) - _size AS _below",
            f"sum(_size) OVER (PARTITION BY {group_by}) AS value_count",
        )
        .where(contains_target_rank)
    )
    ranked = join_groups(counts, target_buckets, [*keys, "_bucket"]).selectExpr(
        "*",
        f"_below + sum(_copies) OVER (PARTITION BY {group_by}, _bucket ORDER BY _value) AS _through",
    )
    return ranked.groupBy(*keys, "value_count").agg(
        *(
            F.expr(f"{_interpolate(position)} AS {name}")
            for name, position in positions.items()
        )
    )


def _interpolate(position: str) -> str:
    lower = f"min(if(_through > floor({position}), _value, NULL))"
    upper = f"min(if(_through > ceil({position}), _value, NULL))"
    interpolated = f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
    return f"if({lower} = {upper}, {lower}, {interpolated})"
