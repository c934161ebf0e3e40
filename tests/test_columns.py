"""Tests for DataFrame projections, nulls, duplicate columns, type inference and filters."""

from __future__ import annotations

from datetime import date

import pytest

from listinglake.fields import LISTING_FIELDS, LISTING_HEADER, SOLD_FIELDS
from listinglake.operators import columns, counts, filters


def test_projections_conform_to_schema_and_preserve_zero_and_false(spark):
    df = spark.createDataFrame(
        [("", 0, False, "agent@mail.example")],
        "City string, DaysOnMarket int, FireplaceYN boolean, ListAgentEmail string",
    )
    sold_df = columns.project_sold(df)
    assert tuple(sold_df.columns) == SOLD_FIELDS
    values = {
        name: value
        for name, value in sold_df.first().asDict().items()
        if value is not None
    }
    assert values == {"DaysOnMarket": 0, "FireplaceYN": False}
    assert tuple(columns.project_listings(df).columns) == LISTING_FIELDS
    assert (
        tuple(columns.project_listings(df, repeat_columns=True).columns)
        == LISTING_HEADER
    )


def test_only_exact_markers_become_null(spark):
    df = spark.createDataFrame(["None", "N/A", "", "none", " N/A"], "string").toDF(
        "a.b"
    )
    actual = [row[0] for row in columns.normalize_nulls(df).collect()]
    assert actual == [None, None, None, "none", " N/A"]


def test_first_duplicate_column_keeps_original_name(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    df = df.toDF("X", "X", "X.1", "X")
    assert columns.resolve_repeated_columns(df).first().asDict() == {"X": 1, "X.1": 3}
    renamed_df = columns.resolve_repeated_columns(df, keep_repeats=True)
    assert renamed_df.columns == ["X", "X.2", "X.1", "X.3"]


def test_union_by_name_aligns_columns_and_keeps_duplicate_rows(spark):
    first_df = spark.createDataFrame([("a", "b")] * 2, "x string, y string")
    second_df = spark.createDataFrame([("c", "d")], "z string, x string")
    union_df = columns.union_by_name([first_df, second_df])
    assert union_df.columns == ["x", "y", "z"]
    assert union_df.collect() == [("a", "b", None), ("a", "b", None), ("d", None, "c")]
    with pytest.raises(ValueError, match="nothing to stack"):
        columns.union_by_name([])


def test_type_inference_is_lossless(spark):
    cases = {
        "BedroomsTotal": (["3", "3.0"], [3, 3]),
        "YearBuilt": (["1960", "1960s"], ["1960", "1960s"]),
        "PostalCode": (["02134", "90004"], ["02134", "90004"]),
        "whole": (["1", "02"], [1, 2]),
        "mixed.1": (["1", "2.5"], [1.0, 2.5]),
        "flags": (["True", "FALSE"], [True, False]),
        "words": (["1", "x"], ["1", "x"]),
        "nothing": ([None, None], [None, None]),
    }
    schema = ", ".join(f"`{name}` string" for name in cases)
    raw_df = spark.createDataFrame(
        list(zip(*(inputs for inputs, _ in cases.values()))), schema
    )
    typed_df = columns.infer_types(raw_df)
    assert typed_df.toArrow().to_pydict() == {
        col: expected for col, (_, expected) in cases.items()
    }
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "int",
        "string",
        "string",
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]


@pytest.mark.parametrize("held_as", ["string", "timestamp"])
def test_date_range_filter_is_half_open_and_uses_utc(spark, held_as):
    timestamps = [
        "2026-01-31T23:59:59Z",
        "2026-02-01T00:00:00Z",
        "2026-03-01T00:30:00+01:00",
        "2026-03-01T00:00:00Z",
        None,
    ]
    df = spark.createDataFrame(
        list(enumerate(timestamps)), "id int, text string"
    ).selectExpr("id", f"CAST(text AS {held_as}) AS CloseDate")
    filtered_df = filters.filter_closed_between(df, date(2026, 2, 1), date(2026, 3, 1))
    assert [row.id for row in filtered_df.collect()] == [1, 2]


def test_residential_filter_requires_exact_match(spark):
    types = [
        "Residential",
        "Residential",
        "residential",
        "Residential ",
        "ResidentialLease",
        None,
    ]
    df = spark.createDataFrame(
        [(property_type,) for property_type in types], "PropertyType string"
    )
    assert counts.count_before_after(df, filters.IS_RESIDENTIAL).first() == (6, 2)
    assert counts.count_exported(filters.filter_property_type(df)).first() == (2,)
