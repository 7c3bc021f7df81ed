"""A published star schema passes its checks; failing orders are set aside with their reasons."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

import fixtures
from orderlake.operators.orders import dedupe_orders
from orderlake.operators.quality import quality_summary
from orderlake.plans import clean_gold
from orderlake.plans.layers import DIMENSION_NAMES
from orderlake.sources.tables import Lake

AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def rows_of(lake):
    return {name: sorted(map(str, lake.table(name).collect())) for name in clean_gold.PUBLISHED}


def test_failing_orders_are_set_aside_and_nothing_unchecked_is_published(spark, monkeypatch):
    order = fixtures.order
    staged = fixtures.orders(spark, [
        order(1), order(1), order(2, restaurant_id=9, zone_id=None), order(3, total_amount=-0.01, rating=6.0),
        order(4), order(4, order_timestamp="2026-03-02T12:00:00", delivery_time_minutes=181),
        order(5, restaurant_id=None), order(6, delivery_time_minutes=None, total_amount=None),
        order(7, order_id=None, rating=0.0), order(7, order_id=None, rating=0.0), order(8, delivery_time_minutes=1),
    ])
    lookups = fixtures.lookups(spark)
    lookups["map_delivery_zones"] = lookups["map_delivery_zones"].unionByName(lookups["map_delivery_zones"])
    lake = Lake.fresh(spark)
    fact = clean_gold.publish_clean_gold(lake, staged, staged, lookups, AS_OF)
    assert sorted(r.order_id[-1] for r in fact.collect()) == ["1", "2", "6", "8"]
    aside = sorted(((r.order_id or "-")[-1], r.failed_checks) for r in lake.table("orders_set_aside").collect())
    assert aside == [
        ("-", ["null_order_id", "invalid_rating"]), ("-", ["null_order_id", "invalid_rating"]),
        ("3", ["negative_total_amount", "invalid_rating"]), ("4", ["unreasonable_delivery_time"]),
        ("5", ["orphan_restaurant_id"]),
    ]
    assert fact.count() + len(aside) - 2 == dedupe_orders(staged).count()
    dimensions = {name: lake.table(name) for name in DIMENSION_NAMES}
    assert all(r.passed for r in quality_summary(fact, dimensions, staged, staged).collect())

    before = rows_of(lake)
    # A stop while tables are renamed is made good by the next run.
    put = clean_gold._put_in_place
    monkeypatch.setattr(clean_gold, "_put_in_place", lambda lake: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        clean_gold.publish_clean_gold(lake, staged, staged, lookups, AS_OF)
    monkeypatch.setattr(clean_gold, "_put_in_place", put)
    clean_gold.publish_clean_gold(lake, staged, staged, lookups, AS_OF)
    assert rows_of(lake) == before

    with pytest.raises(RuntimeError, match="dimensions_not_empty"):
        clean_gold.publish_clean_gold(lake, staged.where("order_id IS NULL"), staged, lookups, AS_OF)
    assert rows_of(lake) == before
