"""Values and files that must not stop a job or change its result."""

from __future__ import annotations

import datetime as dt
import json
import shutil

import pytest
from pyspark.sql import functions as F

from orderlake.functions import sum_units, units_to_double
from orderlake.operators import dimensions as D
from orderlake.operators import orders as O
from orderlake.operators import reports as R
from orderlake.sources.datasets import Datasets
from orderlake.sources.messages import FileMessageSource, parse_orders, read_messages


@pytest.mark.parametrize("scale, name", [("sf0.001", "order_messages")])
def test_a_stream_reads_only_the_named_dataset(spark, data_dir, tmp_path, scale, name):
    for copy in (f"{name}.parquet", f"{name}.parquet.bak", f"{name}.parquet2"):
        shutil.copyfile(f"{data_dir}/{scale}/{name}.parquet", tmp_path / copy)
    data = Datasets(spark, str(tmp_path))
    stream = read_messages(spark, FileMessageSource(data.stream_path(name)))
    query = stream.writeStream.format("memory").queryName("landed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("landed").count() == data.read(name).count()


def test_payloads_are_strict_json(spark):
    order = json.dumps({"order_id": "a", "food_cost": 1.5})
    payloads = {
        f"\n\t {order} \r\n": ("a", 1.5),
        order.replace("1.5", "NaN"): (None, None),
        order.replace('"', "'"): (None, None),
        order.replace("1.5", '"NaN"'): ("a", None),
    }
    rows = parse_orders(spark.createDataFrame([(p,) for p in payloads], "order_raw string"))
    assert [(r["order_id"], r["food_cost"]) for r in rows.collect()] == list(payloads.values())


def test_amounts_of_any_size(spark):
    table = spark.createDataFrame([(1e18,), (0.25,), (float("nan"),), (float("inf"),), (None,)], "x double")
    total = table.agg(sum_units(F.col("x")).alias("s"), F.count("*").alias("n"))
    assert str(total.first()["s"]) == "100000000000000000025"
    assert total.select(units_to_double(F.col("s"))).first()[0] == 1e18
    fact = table.selectExpr("x AS total_amount", "'2026-01-01T05:00:00' AS order_timestamp",
                            "5L AS delivery_time_minutes", "1L AS order_status_id", "x AS rating")
    assert R.hourly_pattern(fact).count() == 1
    priced = O.price_orders(spark.createDataFrame(
        [("a", 1e21, 0.0, 0.0, 0.0), ("b", 10.0, 1.0, 0.0, 0.0)],
        "order_id string, food_cost double, delivery_fee double, discount double, tip_amount double"))
    assert [r["total_amount"] for r in priced.collect()] == [None, 11.8]


def test_timeline_ignores_the_sessions_zone_and_survives_long_waits(spark):
    orders = spark.createDataFrame([
        ("a", "2026-03-08T02:10:00", 10, 60), ("b", "2026-03-08T02:10:00", 10**15, 1),
        ("c", "2026-03-08T02:10:00\n", 1, 1),
    ], "order_id string, order_timestamp string, prep_time_minutes long, delivery_time_minutes long")
    wanted = [("2026-03-08T02:20:00", "2026-03-08T03:20:00"), (None, None), (None, None)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [tuple(r)[1:] for r in O.order_timeline(orders).collect()] == wanted
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_orders_take_the_zone_version_of_their_time(spark):
    fact = spark.createDataFrame(
        [("a", 1, "2026-01-31T23:59:59"), ("b", 1, "2026-02-01T00:00:00"), ("b", 1, "2026-02-01T00:00:00"),
         ("c", None, "2026-02-01T00:00:00"), ("d", 1, "soon"), ("e", 1, "2025-12-31T00:00:00")],
        "order_id string, zone_id long, order_timestamp string")
    first, second = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    history = spark.createDataFrame(
        [(1, "Old", "C", "S", "R", first, second, False), (1, "New", "C", "S", None, second, None, True)],
        "zone_id long, zone_name string, city string, state string, region string, "
        "effective_from timestamp, effective_to timestamp, is_current boolean")
    rows = D.orders_with_zone_as_of(fact, history).orderBy("order_id").collect()
    assert [(r["order_id"], r["zone_name"]) for r in rows] == [
        ("a", "Old"), ("b", "New"), ("b", "New"), ("c", None), ("d", None), ("e", None)]


def test_retention_counts_each_customer_once_a_month(spark):
    orders = spark.createDataFrame(
        [("a", "2025-12-05T10:00:00"), ("a", "2025-12-06T10:00:00"), ("a", "2026-02-01T00:00:00"),
         ("b", "2025-12-31T23:59:59"), ("c", "2026-02-01T00:00:00"), (None, "2026-02-01T00:00:00"), ("d", "x")],
        "customer_id string, order_timestamp string")
    rows = R.customer_retention(orders).orderBy("cohort_month", "months_later").collect()
    december, february = dt.date(2025, 12, 1), dt.date(2026, 2, 1)
    assert [tuple(r) for r in rows] == [
        (december, 0, 2, 2, 100.0), (december, 2, 2, 1, 50.0), (february, 0, 1, 1, 100.0)]


def test_text_after_an_object_makes_it_unreadable(spark):
    """The payloads are deliberately broken for this test."""
    good = '{"order_id": "a", "zone_id": "x"}'
    broken = [good + tail for tail in (
        "]{}", "],{}", "{}", ",{}", '],"order":[{}', '],"x":null}', '],"x":null}{}', ',"x":{}', "]}{}",
    )]
    raw = spark.createDataFrame([(t,) for t in [good, f" {good}\n", *broken]], "order_raw string")
    found = [r["order_id"] for r in parse_orders(raw).collect()]
    assert found == ["a", "a"] + [None] * len(broken)
