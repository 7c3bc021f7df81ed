"""Quality checks and validations on small inputs with planted faults."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

import fixtures
from orderlake.operators import dimensions as D
from orderlake.operators import quality as Q
from orderlake.operators.orders import enrich_orders
from orderlake.schemas import DIM_LOCATION_SCHEMA


def rows(df):
    return [tuple(r) for r in df.collect()]


def _faulty(spark):
    return fixtures.orders(spark, [
        fixtures.order(1),
        fixtures.order(1),                                     # repeated row
        fixtures.order(2, order_id=None),
        fixtures.order(3, restaurant_id=None),
        fixtures.order(4, restaurant_id=99),                   # unknown restaurant
        fixtures.order(5, total_amount=-1.0),
        fixtures.order(6, delivery_time_minutes=0),
        fixtures.order(7, delivery_time_minutes=181),
        fixtures.order(8, rating=6.0),
        fixtures.order(9, order_status_id=2, cancellation_reason_id=4),
        fixtures.order(10, order_id="SHORTID"),
    ])


def test_fact_checks_fire_and_pass_with_no_rows(spark):
    fact = D.fact_orders(enrich_orders(_faulty(spark), fixtures.lookups(spark)))
    dim_rest = D.dim_restaurant(enrich_orders(_faulty(spark), fixtures.lookups(spark)))
    assert rows(Q.check_null_order_id(fact)) == [("FAIL: null order_id in fact_orders", 1)]
    assert rows(Q.check_orphan_restaurant(fact, dim_rest)) == [("FAIL: orphan restaurant_id", 1)]
    assert rows(Q.check_negative_total(fact)) == [("FAIL: negative total_amount", 1)]
    assert rows(Q.check_delivery_time(fact)) == [("FAIL: unreasonable delivery_time", 2)]
    assert rows(Q.check_rating_range(fact)) == [("FAIL: invalid rating", 1)]
    assert rows(Q.check_duplicate_order_id(fact)) == [
        ("FAIL: duplicate order_id", fixtures.order(1)[0], 2)]
    clean = fixtures.orders(spark, [fixtures.order(1), fixtures.order(2)])
    for check in (Q.check_null_order_id, Q.check_negative_total, Q.check_delivery_time,
                  Q.check_rating_range, Q.check_duplicate_order_id):
        assert rows(check(clean)) == []


def test_single_current_zone(spark):
    t = datetime(2026, 1, 1)
    dim = spark.createDataFrame([
        (1, "a", "c", "s", "r", t, None, True), (1, "b", "c", "s", "r", t, None, True),
        (2, "a", "c", "s", "r", t, None, True), (None, "n", None, None, None, t, None, True),
        (None, "n", None, None, None, t, None, True), (3, "a", "c", "s", "r", t, t, False),
    ], DIM_LOCATION_SCHEMA)
    got = sorted(rows(Q.check_single_current_zone(dim)), key=str)
    assert got == sorted([("FAIL: multiple current rows in dim_location", 1, 2),
                          ("FAIL: multiple current rows in dim_location", None, 2)], key=str)


def test_validations(spark):
    staged = _faulty(spark)
    lookups = fixtures.lookups(spark)
    identity = dict((r[0], r[1]) for r in rows(Q.validate_order_identity(staged)))
    assert identity == {"required_fields": 2, "order_id_present": 1, "order_id_unique": 2,
                        "order_id_shape": 1}
    refs = dict((r[0], r[1]) for r in rows(Q.validate_order_references(staged, lookups)))
    assert refs == {"restaurant_known": 2, "zone_known": 0, "payment_known": 0}
    reasons = dict((r[0], r[1]) for r in rows(Q.validate_status_reason(staged)))
    assert reasons == {"cancelled_has_reason": 1, "delivered_has_no_reason": 0}
    ranges = dict((r[0], r[1]) for r in rows(Q.validate_order_ranges(staged)))
    assert ranges["total_amount"] == 1 and ranges["delivery_time_minutes"] == 2
    (rate,) = rows(Q.validate_cancellation_rate(staged))
    assert rate == ("cancellation_rate", 1 / 11, True)
    (empty,) = rows(Q.validate_cancellation_rate(staged.limit(0)))
    assert empty == ("cancellation_rate", None, False)


def test_validate_lookups_counts_every_repeated_key_row(spark):
    lookups = fixtures.lookups(spark)
    lookups["map_restaurants"] = lookups["map_restaurants"].unionByName(spark.createDataFrame(
        [(2, "Rest Two again", 2, None), (3, "Rest Three", 99, 10)], lookups["map_restaurants"].schema))
    got = {(r[0], r[1]): r[2] for r in rows(Q.validate_lookups(lookups, {"map_cuisines": 6}))}
    assert got[("map_restaurants", "unique_key")] == 2
    assert got[("map_restaurants", "required")] == 1
    assert got[("map_restaurants", "known_cuisine")] == 1
    assert got[("map_cancellation_reasons", "required")] == 0
    assert got[("map_cuisines", "size")] == 4
    assert ("map_payment_methods", "size") not in got


def test_orphan_order_keys_lists_null_and_unknown_values(spark):
    staged = _faulty(spark)
    got = sorted(rows(Q.orphan_order_keys(staged, fixtures.lookups(spark))), key=str)
    assert got == sorted([("map_restaurants", None, 1), ("map_restaurants", 99, 1)], key=str)


def test_quality_summary_asserts_the_intent(spark):
    obt = enrich_orders(_faulty(spark), fixtures.lookups(spark))
    fact = D.fact_orders(obt)
    dims = {
        "dim_customer": D.dim_customer(obt), "dim_driver": D.dim_driver(obt),
        "dim_restaurant": D.dim_restaurant(obt), "dim_payment": D.dim_payment(obt),
        "dim_location": D.dim_location(obt, datetime(2026, 7, 1)),
        "dim_order_status": D.dim_order_status(obt).where(F.lit(False)),
    }
    got = {r[0]: (r[1], r[2]) for r in rows(Q.quality_summary(fact, dims, obt, obt.limit(20)))}
    assert got == {
        "null_order_id": (1, False), "orphan_restaurant_id": (1, False),
        "negative_total_amount": (1, False), "unreasonable_delivery_time": (2, False),
        "invalid_rating": (1, False), "single_current_zone": (0, True),
        "duplicate_order_id": (1, False), "staged_covers_bulk": (0, True),
        "dimensions_not_empty": (1, False),
    }


def test_orphan_check_one_pass_equals_the_anti_join(spark):
    obt = enrich_orders(_faulty(spark), fixtures.lookups(spark))
    assert rows(Q.check_orphan_restaurant_one_pass(obt)) == rows(
        Q.check_orphan_restaurant(D.fact_orders(obt), D.dim_restaurant(obt)))
    clean = enrich_orders(fixtures.orders(spark, [fixtures.order(1)]), fixtures.lookups(spark))
    assert rows(Q.check_orphan_restaurant_one_pass(clean)) == []
