"""Tests for field layouts, months and parsing strings into typed values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from listinglake import Month
from listinglake.fields import (
    COUNT,
    DAY,
    FIELD_TYPES,
    FLAG,
    IDENTIFIER,
    LISTING_FIELDS,
    LISTING_HEADER,
    MEASURE,
    MONEY,
    SOLD_FIELDS,
)
from listinglake.functions.sql import literal
from listinglake.functions.values import (
    narrowest_type,
    format_number,
    parse,
    possible_types,
)
from listinglake.operators.columns import infer_types

CASES = {
    COUNT: {
        "3": 3,
        "3.0": 3,
        "+03.": 3,
        "-0": 0,
        "3e2": 300,
        "30E-1": 3,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "2.5": None,
        "25e-1": None,
        "3.00000000000000000000001": None,
        " 3": None,
        "3\n": None,
        "1,840": None,
        "٣": None,
        "": None,
        "1e-30": None,
        "0e-99999": 0,
        ".0": 0,
        "1e99999": None,
        "1.20e1": 12,
        "1200e-3": None,
        "1.000000000000000000000001e1": None,
        "1" + "0" * 50 + "e-50": 1,
        "1e-99999999999": None,
    },
    IDENTIFIER: {"9007199254740993.0": 2**53 + 1, "9223372036854775808": None},
    MONEY: {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "1.25E7": Decimal(12_500_000),
        "999999999999.994": Decimal("999999999999.99"),
        "999999999999.995": None,
        "$5": None,
        "1e9999": None,
        "1e-9999": Decimal(0),
        "1e-10000": Decimal(0),
        "0e99999999999": Decimal(0),
    },
    MEASURE: {
        ".5": 0.5,
        "5.": 5.0,
        "1e-3": 0.001,
        "1e999": None,
        "1d": None,
        "NaN": None,
        "0e10000": 0.0,
    },
    FLAG: {"TRUE": True, "fAlse": False, "1": None, "y": None, " true": None},
    DAY: {
        "2024-02-29": date(2024, 2, 29),
        "2026-02-28T20:00:00-08:00": date(2026, 3, 1),
        "2026-03-01T01:00+05:30": date(2026, 2, 28),
        "2026-03-01T00:00:00.000Z": date(2026, 3, 1),
        "1969-12-31T23:59:59.999999Z": date(1969, 12, 31),
        "2026-02-29": None,
        "2026-2-1": None,
        "2026-02-01T10:00:00": None,
        "2026-02-01 x": None,
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("spark_type", CASES)
def test_parse_accepts_only_strictly_valid_values(spark, configure, spark_type, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    df = spark.createDataFrame([(text,) for text in CASES[spark_type]], "text string")
    assert (
        dict(df.selectExpr("text", parse("text", spark_type)).collect())
        == CASES[spark_type]
    )


def test_numbers_exceeding_double_range_or_precision_remain_strings(spark):
    edge_cases = ("12E34567", "1e-400", "9007199254740993", "0e-400")
    df = spark.createDataFrame(
        [edge_cases, ("7.5",) * 4], "a string, b string, c string, d string"
    )
    assert df.selectExpr(narrowest_type(possible_types("a"))).first()[0] == MEASURE
    assert infer_types(df).collect() == [
        (*edge_cases[:3], 0.0),
        ("7.5", "7.5", "7.5", 7.5),
    ]


def test_formats_large_numbers_without_scientific_notation(spark):
    expected = {
        "1.25E7": "12500000.0",
        "-1.23456785E7": "-12345678.5",
        "1.0E-5": "1.0E-5",
        "E": "E",
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.selectExpr("text", format_number("text")).collect()) == expected


def test_literal_escapes_quotes_backslashes_and_variables(spark):
    text = "it's \\n ${spark.app.name} \n % _ \\%"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_field_layouts_match_stored_schema(spark, sample_dir):
    stored_dtypes = spark.read.parquet(f"{sample_dir}/property_records.parquet").dtypes
    assert stored_dtypes[1:-1] == [
        (name.lower(), dtype) for name, dtype in FIELD_TYPES.items()
    ]
    assert (len(SOLD_FIELDS), len(LISTING_HEADER)) == (79, 81)
    assert LISTING_FIELDS == SOLD_FIELDS[7:77]


def test_month_end_equals_next_month_start():
    assert Month("202512").end == Month("202601").start == date(2026, 1, 1)
    assert Month("202402").end == date(2024, 3, 1)


@pytest.mark.parametrize(
    "label", ["202613", "202600", "2026-2", "20262", "000001", "202602\n"]
)
def test_rejects_invalid_month_labels(label):
    with pytest.raises(ValueError, match="YYYYMM"):
        Month(label)
