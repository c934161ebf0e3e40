"""Null-safe joins, and salted joins for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.runtime import MAX_BROADCAST_ROWS, materialize

ROWS_PER_SALT = 100_000


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    return joined.drop(*right_keys.values())


class SkewedKeys:
    """Detect skewed join keys and salt them to spread their rows across tasks.

    ``groups`` has one row per key, with its approximate row count in the column named by ``size``.
    Only the hashes of the ``MAX_BROADCAST_ROWS`` most skewed keys are collected and broadcast. Keys
    beyond that limit each hold under ``1 / MAX_BROADCAST_ROWS`` of all rows and are not salted.
    """

    def __init__(self, groups: DataFrame, keys: Sequence[str], size: str) -> None:
        skewed = groups.where(F.col(size) > ROWS_PER_SALT).select(
            F.xxhash64(*keys), size
        )
        top_keys = skewed.orderBy(F.desc(size)).take(MAX_BROADCAST_ROWS)
        self._salts = {
            key: math.ceil(count / ROWS_PER_SALT) for key, count in reversed(top_keys)
        }

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        null_safe: bool = False,
    ) -> DataFrame:
        """Run a salted join, equivalent to a plain inner, left, semi or anti join on ``keys``.

        Lookup rows for skewed keys are replicated once per salt. Each row of ``df`` is salted by a
        hash of its contents, so partitioning is deterministic across task retries.
        """
        if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
            raise ValueError(
                "Keys of different types have different hashes; cast them first"
            )
        join = join_groups if null_safe else DataFrame.join
        if not self._salts:
            return join(df, lookup, list(keys), how)
        values = ", ".join(
            f"({key}L, {num_salts}L)" for key, num_salts in self._salts.items()
        )

        def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
            skewed = side.sparkSession.sql(f"VALUES {values} AS busy(_key, _salts)")
            joined = side.join(
                F.broadcast(skewed), F.xxhash64(*keys) == F.col("_key"), "left"
            )
            return joined.withColumn("_salt", F.expr(salt_expr)).drop(
                "_key", "_salts", "_draw"
            )

        hashed_df = df.selectExpr("*", "xxhash64(*) AS _draw")
        salted_df = add_salt(hashed_df, "if(_salts IS NULL, 0, pmod(_draw, _salts))")
        replicated_lookup = add_salt(
            lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))"
        )
        return join(salted_df, replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_salted(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Materialize ``groups`` (``df`` aggregated by ``keys``) and join back via ``SkewedKeys``."""
    groups = materialize(groups)
    return SkewedKeys(groups, keys, size).join(df, groups, keys, how, null_safe)
