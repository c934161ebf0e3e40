"""Distributed sorting and row numbering that avoid processing a whole file or dataset in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.operators.joins import join_groups
from listinglake.runtime import cached, checkpoint_frame, materialize


@dataclass(frozen=True)
class RunningCount:
    """A count of the preceding rows that have the same ``keys`` and match the SQL ``condition``."""

    keys: Sequence[str]
    condition: str = "true"


def order_by_source(df: DataFrame) -> DataFrame:
    """Sort the output of ``scan_csv`` by source file and row, then drop those two columns."""
    return df.orderBy("_source_file", "_source_row").drop("_source_file", "_source_row")


def sort_into_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ``df`` into range partitions of similar size and add the partition id as ``chunk``.

    Spark samples the data to choose range boundaries. The input is cached to avoid computing it
    twice, and the result is checkpointed to keep the boundaries stable across actions.
    """
    with cached(df):
        return checkpoint_frame(
            df.orderBy(*order_by).selectExpr("*", "spark_partition_id() AS chunk")
        )


def with_running_counts(
    sorted_df: DataFrame, order_by: Sequence[str], counters: Mapping[str, RunningCount]
) -> DataFrame:
    """Add a running count column per counter to the output of ``sort_into_range_partitions``.

    Rows are counted within each partition, then offset by the totals of preceding partitions.
    """
    keys = list(
        dict.fromkeys(key for counter in counters.values() for key in counter.keys)
    )
    prior_partitions = (
        "ORDER BY chunk RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    prior_rows = f"ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    total_exprs = []
    offset_exprs = []
    count_exprs = []
    for name, counter in counters.items():
        group_by = ", ".join(counter.keys)
        match_expr = f"if({counter.condition}, 1, NULL)"
        total_exprs.append(F.expr(f"count({match_expr}) AS {name}"))
        offset_exprs.append(
            f"sum({name}) OVER (PARTITION BY {group_by} {prior_partitions}) AS _{name}"
        )
        count_exprs.append(
            f"count({match_expr}) OVER (PARTITION BY chunk, {group_by} {prior_rows})"
            f" + coalesce(_{name}, 0) AS {name}"
        )
    offsets = (
        sorted_df.groupBy("chunk", *keys)
        .agg(*total_exprs)
        .selectExpr("chunk", *keys, *offset_exprs)
    )
    joined = join_groups(sorted_df, materialize(offsets), ["chunk", *keys])
    num_partitions = max(sorted_df.rdd.getNumPartitions(), 1)
    return joined.repartitionById(num_partitions, "chunk").selectExpr(
        *sorted_df.columns, *count_exprs
    )
