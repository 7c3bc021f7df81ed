"""Daily sales: any order and grouping of arrivals, stops and repeats give the same table."""

from __future__ import annotations

import random

import pytest

import fixtures
from orderlake.operators.orders import dedupe_orders
from orderlake.sources.tables import Lake
from orderlake.streaming import daily_sales, streams

#: Made-up orders: copies, corrections of amount, restaurant, day and status, bad times, no ids.
ARRIVALS = [
    fixtures.order(1), fixtures.order(1), fixtures.order(1, tip_amount=3.0, total_amount=15.8),
    fixtures.order(2, restaurant_id=None), fixtures.order(2, restaurant_id=2),
    fixtures.order(3, order_timestamp="never"), fixtures.order(3, order_timestamp="2026-03-02T01:00:00"),
    fixtures.order(4, order_status_id=2), fixtures.order(4, order_status_id=1, rating=float("nan")),
    fixtures.order(5, total_amount=None), fixtures.order(6, order_timestamp=None),
    fixtures.order(7, order_id=None), fixtures.order(8, customer_name="é漢", total_amount=0.1),
]


def expected(orders):
    """The same sales by plain Python from the deduplicated orders."""
    sales = {}
    for r in dedupe_orders(orders).collect():
        valid = r.order_timestamp and r.order_timestamp.startswith("2026")
        row = sales.setdefault((r.order_timestamp[:10] if valid else None, r.restaurant_id), [0, 0, 0])
        row[0] += 1
        if r.order_status_id == 1:
            row[1] += 1
            row[2] += round((r.total_amount or 0) * 100)
    return {k: tuple(v) for k, v in sales.items()}


@pytest.mark.parametrize("seed", [0, 1])
def test_any_order_of_arrivals_and_stops_gives_the_same_sales(spark, seed):
    arrivals = list(ARRIVALS)
    random.Random(seed).shuffle(arrivals)
    lake = Lake.fresh(spark)
    for part in (arrivals[:5], arrivals[5:9], arrivals[9:], arrivals[:2]):
        fixtures.orders(spark, part).coalesce(1).write.mode("append").saveAsTable(lake.qualified("stg_orders"))
        streams.drain(daily_sales.keep_daily_sales(lake, trigger=streams.AVAILABLE_NOW, total_every=2))
    got = {
        (str(r.order_date) if r.order_date else None, r.restaurant_id):
            (r.orders, r.delivered, round(r.revenue * 100))
        for r in lake.table("daily_sales").collect()
    }
    assert got == expected(fixtures.orders(spark, ARRIVALS))


def test_a_repeated_trigger_overwrites_its_own_changes(spark):
    lake = Lake.fresh(spark)
    fixtures.orders(spark, ARRIVALS).write.saveAsTable(lake.qualified("stg_orders"))
    streams.drain(daily_sales.keep_daily_sales(lake, trigger=streams.AVAILABLE_NOW))
    before = sorted(map(str, lake.table("daily_sales").collect()))
    version = '{"order_timestamp": "2026-03-01T12:00:00", "restaurant_id": 9, "total_amount": 1.0}'
    changes = spark.createDataFrame([(version, 1)], "version string, change long")
    for _ in range(2):  # as after a failure between writing and committing
        daily_sales._write(lake.qualified(daily_sales.CHANGES), 500, changes, 7)
    after = sorted(map(str, lake.table("daily_sales").collect()))
    assert len(after) == len(before) + 1 and set(before) < set(after)


def test_orders_are_kept_in_a_table_and_not_in_memory(spark):
    lake = Lake.fresh(spark)
    fixtures.orders(spark, ARRIVALS).write.saveAsTable(lake.qualified("stg_orders"))
    query = daily_sales.keep_daily_sales(lake, trigger=streams.AVAILABLE_NOW)
    streams.drain(query)
    assert [p.stateOperators for p in query.recentProgress if p.numInputRows] == [[]]
    assert lake.table(daily_sales.VERSIONS).count() == 7
