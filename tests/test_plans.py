"""Tests for physical plan properties that matter at scale but are not visible in small results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from listinglake.queries.catalog import QUERIES
from listinglake.runtime import materialize


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, configure, sample_dir):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame the test writes, keyed by writer method."""
    plans = {"parquet": [], "text": []}

    def make_write_spy(method):
        original_write = getattr(DataFrameWriter, method)

        def write_spy(writer, *args, **kwargs):
            plans[method].append(get_physical_plan(writer._df))
            original_write(writer, *args, **kwargs)

        return write_spy

    for method in plans:
        monkeypatch.setattr(DataFrameWriter, method, make_write_spy(method))
    return plans


@pytest.mark.parametrize(
    "name", ["status_history", "sold_volume_rollup", "top_listing_offices"]
)
def test_report_scans_source_table_once(plan, written_plans, name):
    all_plans = "".join([plan(name), *written_plans["parquet"]])
    assert len(re.findall(r"FileScan .*property_\w+\.parquet", all_plans)) == 1


def test_connected_components_avoid_arrow_udfs_and_single_partition(
    plan, written_plans
):
    all_plans = "".join([plan("link_same_home"), *written_plans["parquet"]])
    assert not re.search("Arrow|Coalesce 1|SinglePartition", all_plans)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    query_plan = plan("price_trend")
    assert (
        "EqualTo(mlsstatus,Closed)" in query_plan
        and "EqualTo(propertytype,Residential)" in query_plan
    )
    for schema in re.findall(r"ReadSchema: struct<(.*)>", query_plan):
        assert schema.count(":") == 5


def test_header_layouts_share_one_scan_and_split_each_line_once(plan):
    query_plan = plan("listing_outcomes")
    assert query_plan.count("FileScan") == 1 and "In(file_id" in query_plan
    assert query_plan.count("split(packed_line") == 1


def test_selected_json_fields_are_parsed_once_before_join(plan):
    query_plan = plan("paging_repeats")
    [parse_node] = [line for line in query_plan.splitlines() if "from_json" in line]
    assert query_plan.index("Join") < query_plan.index(parse_node)


@pytest.mark.parametrize("name", ["top_listing_offices", "review_sample"])
def test_rank_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "audit_csv_files",
        "profile_history_columns",
        "reconcile_months_with_feed",
        "missing_field_counts",
        "month_end_inventory",
        "sold_volume_rollup",
        "status_history",
    ],
)
def test_reports_avoid_python_udfs_and_unscalable_operators(plan, name):
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|percentile", plan(name)
    )


def test_large_tables_are_not_repartitioned_on_read(plan, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    assert "hashpartitioning(line_id" not in plan("misfiled_rows")


def test_aqe_splits_hot_key_in_join_with_materialized_lookup(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "id"
    )
    joined = df.join(materialize(df.groupBy("key").count()), "key")
    joined.collect()
    assert "skew=true" in get_physical_plan(joined)
