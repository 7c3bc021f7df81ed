"""The eight reports on five hand-worked orders, and report-level rules."""

from __future__ import annotations

from datetime import datetime

import pytest

import fixtures
from orderlake.operators import dimensions as D
from orderlake.operators import reports as R
from orderlake.operators.orders import enrich_orders


@pytest.fixture(scope="module")
def gold(spark):
    obt = enrich_orders(fixtures.five_orders(spark), fixtures.lookups(spark)).cache()
    return {
        "obt": obt,
        "fact": D.fact_orders(obt),
        "dim_restaurant": D.dim_restaurant(obt),
        "dim_driver": D.dim_driver(obt),
        "dim_payment": D.dim_payment(obt),
        "dim_order_status": D.dim_order_status(obt),
        "dim_location": D.dim_location(obt, datetime(2026, 7, 1)),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_by_restaurant(gold):
    assert rows(R.revenue_by_restaurant(gold["fact"], gold["dim_restaurant"])) == [
        ("Rest One", "Cuisine One", 3, 114.60, 38.20, 2.33),
        ("Rest Two", "Cuisine Two", 2, 51.00, 25.50, 1.50),
    ]


def test_delivery_by_zone_counts_rated_orders_only(gold):
    assert rows(R.delivery_by_zone(gold["fact"], gold["dim_location"])) == [
        ("Zone Two", "City Two", "South", 1, 30.0, 15.0, 3.00),
        ("Zone One", "City One", "North", 2, 12.5, 15.0, 3.50),
    ]


def test_payment_mix_shares_orders_not_revenue(gold):
    assert rows(R.payment_mix(gold["fact"], gold["dim_payment"])) == [
        ("Cash", False, 2, 88.00, 40.0),
        ("Card", True, 3, 77.60, 60.0),
    ]


def test_cancellation_breakdown_counts_each_cancelled_order_once_per_reason(gold):
    got = rows(R.cancellation_breakdown(gold["fact"], gold["dim_order_status"]))
    assert got == [
        ("Delivered", None, 3, 42.9),
        ("Cancelled", "Customer withdrew order", 2, 28.6),
        ("Cancelled", "Kitchen closed", 2, 28.6),
    ]
    assert sum(r[2] for r in got) == 7


def test_cancellation_breakdown_exact_counts_each_order_once(gold):
    assert rows(R.cancellation_breakdown_exact(gold["obt"])) == [
        ("Delivered", None, 3, 60.0),
        ("Cancelled", "Customer withdrew order", 1, 20.0),
        ("Cancelled", "Kitchen closed", 1, 20.0),
    ]


def test_top_drivers(gold):
    assert rows(R.top_drivers(gold["fact"], gold["dim_driver"])) == [
        ("Driver One", 4.5, 3, 20.0, 1.67),
    ]
    assert rows(R.top_drivers(gold["fact"], gold["dim_driver"], min_deliveries=4)) == []


def test_cuisine_by_city(gold):
    assert rows(R.cuisine_by_city(gold["fact"], gold["dim_restaurant"], gold["dim_location"])) == [
        ("City One", "Cuisine One", 2, 80.60, 5.00),
        ("City Two", "Cuisine Two", 1, 13.80, 3.00),
    ]


def test_hourly_pattern(gold):
    assert rows(R.hourly_pattern(gold["fact"])) == [(12, 3, 38.20, 15.0), (19, 2, 25.50, 35.0)]


def test_discount_impact(gold):
    got = rows(R.discount_impact(gold["fact"]))
    assert [(r[0], r[1], r[3]) for r in got] == [
        ("Medium ($5-$10)", 1, 54.00),
        ("Large ($10+)", 1, 37.20),
        ("No discount", 2, 30.30),
        ("Small (under $5)", 1, 13.80),
    ]


def test_discount_bands_at_their_edges(spark):
    df = fixtures.orders(spark, [
        fixtures.order(1, discount=5.0), fixtures.order(2, discount=10.0),
        fixtures.order(3, discount=None), fixtures.order(4, discount=-1.0),
        fixtures.order(5, discount=4.99),
    ])
    got = {r[0]: r[1] for r in R.discount_impact(df).collect()}
    assert got == {"Medium ($5-$10)": 1, "Large ($10+)": 2, "Small (under $5)": 2}


def test_hourly_pattern_groups_unreadable_times_as_null_hour(spark):
    df = fixtures.orders(spark, [
        fixtures.order(1, order_timestamp="2026-03-01 07:10:00.5"),
        fixtures.order(2, order_timestamp="2026-03-01T07:10:00Z"),
        fixtures.order(3, order_timestamp="not a time"),
        fixtures.order(4, order_timestamp="2026-02-30T07:00:00"),
        fixtures.order(5, order_timestamp=None),
    ])
    assert [(r[0], r[1]) for r in R.hourly_pattern(df).collect()] == [(None, 3), (7, 2)]


def test_averages_round_half_away_from_zero_on_the_decimal_value(spark):
    # 1.00 and 1.01 average to 1.005, a tie that binary doubles round down.
    df = fixtures.orders(spark, [
        fixtures.order(1, total_amount=1.00, tip_amount=-1.00),
        fixtures.order(2, total_amount=1.01, tip_amount=-1.01),
    ])
    (row,) = R.hourly_pattern(df).collect()
    assert row["avg_order_value"] == 1.01
    (band,) = R.discount_impact(df).collect()
    assert band["avg_tip"] == -1.01


@pytest.mark.parametrize("name, dims", [
    ("revenue_by_restaurant", ["dim_restaurant"]),
    ("delivery_by_zone", ["dim_location"]),
    ("payment_mix", ["dim_payment"]),
    ("cancellation_breakdown", ["dim_order_status"]),
    ("top_drivers", ["dim_driver"]),
    ("cuisine_by_city", ["dim_restaurant", "dim_location"]),
])
def test_one_pass_form_equals_the_join_of_gold_tables(gold, name, dims):
    joined = getattr(R, name)(gold["fact"], *[gold[d] for d in dims])
    assert rows(getattr(R, f"{name}_one_pass")(gold["obt"])) == rows(joined)
