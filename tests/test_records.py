"""Tests for the tables written by record validation and upserts."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from listinglake.fields import SOLD_FIELDS
from listinglake.plans.records import CurrentListings, validate_records
from tests.support.tables import NOON, create_df


def test_invalid_record_is_quarantined_once_with_all_failed_rules(spark, tmp_path):
    valid_fields = {"ListingKey": "a", "ListingContractDate": date(2026, 1, 1)}
    rows = [
        {"record_id": 1, **valid_fields, "ListPrice": Decimal(0)},
        {"record_id": 2, **valid_fields, "City": "Ayr"},
        {"record_id": 3, "ListingKey": ""},
    ]
    validate_records(create_df(spark, "property_records", rows), str(tmp_path))
    valid = spark.read.parquet(str(tmp_path / "valid"))
    assert tuple(valid.columns) == SOLD_FIELDS and valid.select("City").collect() == [
        ("Ayr",)
    ]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "record_id", "rules"
    )
    assert sorted(quarantine.collect()) == [
        (1, ["repeated_key", "bad_price"]),
        (3, ["no_key", "no_listing_date"]),
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    def make_update(update_id, key, hours, city):
        modified_at = NOON + timedelta(hours=hours)
        return {
            "update_id": update_id,
            "ListingKey": key,
            "modified_at": modified_at,
            "City": city,
        }

    initial = [("a", "old"), ("a", "start"), ("b", "start"), (None, "no key")]
    records = [
        {"record_id": n, "ListingKey": k, "City": city}
        for n, (k, city) in enumerate(initial)
    ]
    batches = [
        [
            make_update(1, "b", 2, None),
            make_update(2, "c", 1, "tied"),
            make_update(3, "", 1, "empty key"),
        ],
        [make_update(4, "b", 1, "late and older"), make_update(5, "c", 1, "tie won")],
    ]
    listings = CurrentListings(spark, str(tmp_path))
    listings.start(create_df(spark, "property_records", records))
    for batch_index in order:
        listings.merge(create_df(spark, "property_updates", batches[batch_index]))
    merged = listings.read().select("ListingKey", "City", "update_id", "origin")
    assert sorted(merged.collect()) == [
        ("a", "start", None, "kept"),
        ("b", None, 1, "updated"),
        ("c", "tie won", 5, "inserted"),
    ]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).select("City")
    assert sorted(quarantine.collect()) == [("empty key",), ("no key",)]
