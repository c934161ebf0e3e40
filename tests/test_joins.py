"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from listinglake.models.features import with_group_means
from listinglake.operators import joins
from listinglake.operators.joins import join_groups, join_salted
from listinglake.queries.catalog import QUERIES
from listinglake.runtime import create_small_frame


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how, null_safe):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 4)
    # The first two keys have the same hash, and 0.0 and -0.0 are the same join key.
    key_counts = [
        (None, 1.0, 9),
        (1.0, None, 7),
        (0.0, 2.0, 5),
        (-0.0, 2.0, 5),
        (None, None, 6),
    ]
    key_counts += [(3.0, 3.0, 4), (4.0, 4.0, 2), (5.0, 5.0, 1)]
    rows = [(a, b, i // 2) for a, b, count in key_counts for i in range(count)]
    df = create_small_frame(spark, rows, "a double, b double, number int")
    keys = ["a", "b"]
    groups = df.groupBy(*keys).count().where("count > 1")
    unsalted = (
        join_groups(df, groups, keys, how) if null_safe else df.join(groups, keys, how)
    )
    salted = join_salted(df, groups, keys, "count", how, null_safe)
    assert salted.columns == unsalted.columns
    assert Counter(salted.collect()) == Counter(unsalted.collect())


@pytest.mark.parametrize("busy_key", ["0", "NULL"])
def test_salting_distributes_hot_key_without_aqe(spark, configure, busy_key):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    df = spark.range(3_000_000).selectExpr(
        f"if(id % 3 = 0, {busy_key}, id % 1000) AS key", "id"
    )
    joined = join_salted(df, df.groupBy("key").count(), ["key"], "count", "left")
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_000_000 and max(partition_sizes) < 500_000


def test_rejects_mismatched_join_key_types(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="different types"):
        join_salted(df, df.groupBy(F.expr("int(id) AS id")).count(), ["id"], "count")


@pytest.mark.parametrize("name", ["validate_records", "link_same_home"])
def test_salting_preserves_query_results(spark, monkeypatch, odd_dir, name):
    expected = Counter(QUERIES[name](spark, odd_dir).collect())
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    assert expected and Counter(QUERIES[name](spark, odd_dir).collect()) == expected


def test_salting_preserves_group_means(spark, monkeypatch):
    group_keys = [("Kern", "Ayr", "90001", "Condo"), ("Kern", None, None, None)]
    rows = [(*group_keys[n % 2], float(n) if n % 3 else None) for n in range(12)]
    schema = "CountyOrParish string, City string, zip string, PropertySubType string, signal double"
    homes = create_small_frame(spark, rows, schema)
    expected = Counter(with_group_means(homes, 5.0).collect())
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    assert (
        expected.total() == 12
        and Counter(with_group_means(homes, 5.0).collect()) == expected
    )
