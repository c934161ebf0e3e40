"""Tests for response validation and record parsing, using synthetic response bodies."""

from __future__ import annotations

from decimal import Decimal
from random import Random

from listinglake.operators.columns import cast_field_types
from listinglake.sources.feed_log import validate_responses, unnest_pages
from tests.support.tables import create_df, replies


def create_feed_pages_df(spark, bodies):
    return create_df(
        spark, "feed_pages", replies(*((1, "p1", 200, body) for body in bodies))
    )


def test_only_json_objects_are_parsed_as_records(spark):
    bodies = [
        '{"value":[null,{"ListingKey":"A"}]}',
        r'{"value":["{\"ListingKey\":\"text\"}","{}"," {}",{"ListingKey":"{B"},[{}],{}]}',
        '{"value":["",null]}',
    ]
    pages = create_feed_pages_df(spark, bodies)
    records = unnest_pages(pages, ["ListingKey"]).select(
        "page_id", "record_no", "ListingKey"
    )
    assert sorted(records.collect()) == [(1, 1, "A"), (2, 1, "{B"), (2, 2, None)]
    assert [
        row.record_count for row in sorted(validate_responses(pages).collect())
    ] == [1, 2, 0]


def test_malformed_json_fails_validation(spark):
    bodies = [
        '{"value":[{"LivingArea":NaN}]}',
        '{"value":[{"LivingArea":-Infinity}]}',
        '{"value":[{"ListingKey":"A"}]}],"x":[1',
        '{"value":[{"ListingKey":"A"}]},{}]}',
        '1],"page":[{"value":[{}]}',
        '{"value":[{1.50:2}]}',
        '{"value":[{"LivingArea":01.50}]}',
    ]
    pages = create_feed_pages_df(spark, bodies)
    assert [row.good for row in validate_responses(pages).collect()] == [False] * len(
        bodies
    )
    assert unnest_pages(pages, ["ListingKey", "LivingArea"]).isEmpty()


def test_preserves_original_number_formatting(spark):
    rng = Random(2)
    values = [
        "7300001234.0",
        "1.50",
        "-0",
        "-0.0",
        "0.00",
        "1e3",
        "1E+03",
        "0.0001",
        "1" * 30,
    ]
    values += ['[1.50,"2.50",{"a":1e400}]', "true"]
    values += [
        f"{10 ** rng.uniform(-5, 9):.{rng.randrange(1, 14)}f}" for _ in range(3000)
    ]
    records = ",".join(
        f'{{"City":"1.50, \\"2.50]\\\\","ListingKey": {text} }}' for text in values
    )
    pages = create_feed_pages_df(spark, [f'{{"value":[{records}]}}'])
    actual = unnest_pages(pages, ["City", "ListingKey"])
    assert [row[-2:] for row in actual.collect()] == [
        ('1.50, "2.50]\\', text) for text in values
    ]


def test_money_is_rounded_without_intermediate_precision_loss(spark):
    body = '{"value":[7,{"ClosePrice":1.00499999999999999999}]}'
    typed = cast_field_types(
        unnest_pages(create_feed_pages_df(spark, [body]), ["ClosePrice"])
    )
    assert typed.first().ClosePrice == Decimal("1.00")
