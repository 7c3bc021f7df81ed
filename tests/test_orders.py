"""Parsing, publishing, pricing, timelines, key resolution and dedupe."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import fixtures
from orderlake.operators import orders as O
from orderlake.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from orderlake.sources.messages import parse_orders
from orderlake.sources.publish import order_messages


def _parse(spark, payloads):
    raw = spark.createDataFrame([(p,) for p in payloads], "order_raw string")
    return parse_orders(raw).collect()


def test_parse_is_permissive_field_by_field(spark):
    good = dict(zip(ORDER_COLUMNS, fixtures.order(1)))
    mistyped = {**good, "restaurant_id": "R-17", "food_cost": "12,50", "extra": 1}
    whole = {**good, "rating": 4}
    partial = {"order_id": "abc"}
    text = json.dumps(good)
    huge = {**good, "item_count": 10**20}
    rows = _parse(spark, [
        text, json.dumps(mistyped), json.dumps(whole), json.dumps(partial), json.dumps(huge),
        text[:20], None, "[1, 2]", "", text + " " + text, text + "," + text, text + "]",
    ])
    assert tuple(rows[0]) == fixtures.order(1)
    assert rows[1]["restaurant_id"] is None and rows[1]["food_cost"] is None
    assert rows[1]["zone_id"] == good["zone_id"] and rows[1]["order_id"] == good["order_id"]
    assert rows[2]["rating"] == 4.0
    assert rows[3]["order_id"] == "abc" and rows[3]["zone_id"] is None
    assert rows[4]["item_count"] is None and rows[4]["order_id"] == good["order_id"]
    for r in rows[5:]:
        assert all(v is None for v in r)
    assert len(rows) == 12


def test_parse_keeps_text_exactly(spark):
    # Made-up names with padding, accents and CJK characters.
    names = ["  Zoë Ñandú  ", "李小龍", "MIXED case\t"]
    rows = _parse(spark, [json.dumps({"customer_name": n}) for n in names])
    assert [r["customer_name"] for r in rows] == names


_text = st.one_of(st.none(), st.text(max_size=12))
_long = st.one_of(st.none(), st.integers(-(2**62), 2**62))
_cents = st.one_of(st.none(), st.integers(-10**7, 10**7).map(lambda c: c / 100))


def _order_strategy():
    fields = []
    for f in ORDER_SCHEMA.fields:
        kind = f.dataType.typeName()
        fields.append(_long if kind == "long" else _cents if kind == "double" else _text)
    return st.tuples(*fields)


@settings(max_examples=25, deadline=None)
@given(st.lists(_order_strategy(), min_size=1, max_size=8))
def test_publish_then_parse_gives_the_order_back(spark, records):
    df = spark.createDataFrame(records, ORDER_SCHEMA)
    messages = order_messages(df)
    back = parse_orders(messages.withColumnRenamed("value", "order_raw"))
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]
    keys = json.loads(messages.first()["value"]).keys()
    assert list(keys) == ORDER_COLUMNS


def test_price_orders_taxes_the_pre_discount_cost(spark):
    df = fixtures.orders(spark, [
        fixtures.order(1, food_cost=20.0, delivery_fee=3.0, discount=0.0, tip_amount=2.0),
        fixtures.order(2, food_cost=50.0, delivery_fee=5.0, discount=5.0, tip_amount=0.0),
        fixtures.order(3, food_cost=10.0625, delivery_fee=0.0, discount=0.0, tip_amount=0.0),
        fixtures.order(4, food_cost=6.25, delivery_fee=1.0, discount=None, tip_amount=0.0),
    ])
    got = [tuple(r) for r in O.price_orders(df).orderBy("order_id").collect()]
    assert [g[1:] for g in got] == [(1.6, 26.6), (4.0, 54.0), (0.81, 10.87), (0.5, None)]


def test_order_timeline(spark):
    df = fixtures.orders(spark, [
        fixtures.order(1, order_timestamp="2026-02-28T23:50:00", prep_time_minutes=15,
                       delivery_time_minutes=30),
        fixtures.order(2, order_timestamp="2026-03-01 10:00:00.250000Z", prep_time_minutes=0,
                       delivery_time_minutes=1),
        fixtures.order(3, order_timestamp="bad", prep_time_minutes=10),
        fixtures.order(4, prep_time_minutes=None),
    ])
    got = [tuple(r)[1:] for r in O.order_timeline(df).orderBy("order_id").collect()]
    assert got == [
        ("2026-03-01T00:05:00", "2026-03-01T00:35:00"),
        ("2026-03-01T10:00:00.250000", "2026-03-01T10:01:00.250000"),
        (None, None),
        (None, None),
    ]


def test_resolve_order_keys(spark):
    lookups = fixtures.lookups(spark)
    lookups["map_restaurants"] = lookups["map_restaurants"].unionByName(
        spark.createDataFrame([(7, "Rest Two", 9, 30)], lookups["map_restaurants"].schema)
    )
    labels = spark.createDataFrame([
        ("a", "Rest Two", "Cash", "Zone One", None),
        ("b", "rest two", "Card", None, "Kitchen closed"),
    ], "order_id string, restaurant_name string, payment_method string, zone_name string, cancellation_reason string")
    got = [tuple(r) for r in O.resolve_order_keys(labels, lookups).orderBy("order_id").collect()]
    assert got == [("a", 2, 2, 4, 1, 4), ("b", None, None, 1, None, 2)]


def test_dedupe_keeps_the_latest_valid_version(spark):
    df = fixtures.orders(spark, [
        fixtures.order(1, order_timestamp="2026-03-01T10:00:00", tip_amount=1.0),
        fixtures.order(1, order_timestamp="2026-03-01T11:00:00", tip_amount=2.0),
        fixtures.order(1, order_timestamp="garbage", tip_amount=9.0),
        fixtures.order(2, tip_amount=1.0),
        fixtures.order(2, tip_amount=3.0),
        fixtures.order(2, tip_amount=3.0),
        fixtures.order(3, order_id=None),
    ])
    got = {r.order_id: r.tip_amount for r in O.dedupe_orders(df).collect()}
    assert got == {fixtures.order(1)[0]: 2.0, fixtures.order(2)[0]: 3.0}


def test_enrich_keeps_every_order_and_repeats_on_repeated_lookup_keys(spark):
    lookups = fixtures.lookups(spark)
    df = fixtures.orders(spark, [fixtures.order(1), fixtures.order(2, restaurant_id=None),
                                 fixtures.order(3, zone_id=99)])
    obt = O.enrich_orders(df, lookups)
    assert obt.count() == 3
    doubled = dict(lookups)
    doubled["map_restaurants"] = lookups["map_restaurants"].unionByName(
        lookups["map_restaurants"].where(F.col("restaurant_id") == 1)
    )
    assert O.enrich_orders(df, doubled).count() == 5  # orders 1 and 3 use restaurant 1
    rows = {r.order_id: r for r in obt.collect()}
    assert rows[fixtures.order(2)[0]].restaurant_name is None
    assert rows[fixtures.order(3)[0]].zone_name is None


def test_published_bulk_orders_parse_back_exactly(spark, data_dir):
    from orderlake.plans import jobs
    from orderlake.sources.datasets import Datasets

    root = f"{data_dir}/odd"
    messages = jobs.publish_orders(spark, root)
    back = parse_orders(messages.withColumnRenamed("value", "order_raw"))
    bulk = Datasets(spark, root).read("bulk_orders")
    assert back.exceptAll(bulk).count() == 0 and bulk.exceptAll(back).count() == 0
