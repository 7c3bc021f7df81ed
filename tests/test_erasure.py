"""Erasing customers: what changes, what stays, and that streams go on without repeating rows."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from lakes import ingest, payload, send
from orderlake.plans import erasure, replacing
from orderlake.streaming import streams


def test_erased_rows_stay_and_streams_take_only_new_ones(spark, filled):
    lake, source, folder = filled
    sales = lake.table("fact_orders").agg(F.sum("total_amount")).first()
    asked = spark.createDataFrame([("cust-1",), ("cust-1",), (None,), ("cust",)], "customer_id string")
    report = {r[0]: tuple(r)[1:] for r in erasure.erase_customers(lake, asked, source).collect()}
    # "cust" is no customer's id, but both broken payloads contain it.
    assert report == {"orders_raw": (3, 5), "bulk_orders": (1, 3), "stg_orders": (2, 8), "silver_obt": (2, 8),
                      "fact_orders": (2, 8), "dim_customer": (1, 3)}
    assert lake.table("fact_orders").agg(F.sum("total_amount")).first() == sales
    for name in erasure.TABLES:
        text = " ".join(map(str, lake.table(name).collect()))
        assert "cust-1" not in text and "c1@example.com" not in text, name
    send(spark, folder, [payload(5), payload(1)], 5)
    for _ in range(2):
        ingest(spark, lake, source)
    assert lake.table("orders_raw").count() == 7 and lake.table("stg_orders").count() == 10
    again = erasure.erase_customers(lake, asked, source).collect()
    assert [r.rows_erased for r in again] == [1, 0, 1, 0, 0, 0]
    assert {r.rows_erased for r in erasure.erase_customers(lake, asked, source).collect()} == {0}


def test_a_stopped_replacement_is_finished_and_late_messages_are_kept(spark, filled, monkeypatch):
    lake, source, folder = filled
    asked = spark.createDataFrame([("cust-2",)], "customer_id string")
    put, pass_over = streams.pass_over_staged, replacing.pass_over_landed

    def late(*arguments):
        send(spark, folder, [payload(6)], 5)
        return pass_over(*arguments)

    monkeypatch.setattr(replacing, "pass_over_landed", late)
    monkeypatch.setattr(streams, "pass_over_staged", lambda lake: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        erasure.erase_customers(lake, asked, source)
    monkeypatch.setattr(streams, "pass_over_staged", put)
    monkeypatch.setattr(replacing, "pass_over_landed", pass_over)
    with pytest.raises(RuntimeError, match="unfinished"):
        ingest(spark, lake, source)
    assert {r.rows_erased for r in erasure.erase_customers(lake, asked, source).collect()} == {0}
    ingest(spark, lake, source)
    assert lake.table("orders_raw").count() == 6 and lake.table("stg_orders").count() == 9
    assert "cust-2" not in str(lake.table("stg_orders").collect())


def test_only_personal_fields_of_a_payload_change():
    text = ' { "a":[1,{"customer_id":"x"}], "customer_id" : "q\\"}",\n"customer_name":{"n":1},"t":1.50 } '
    assert erasure.blank_payload(text) == (
        ' { "a":[1,{"customer_id":"x"}], "customer_id" : null,\n"customer_name":null,"t":1.50 } '
    )
    assert erasure.blank_payload("{}") == "{}" and erasure.blank_payload(None) is None


def test_messages_without_a_key_are_dealt_out_over_all_tasks(spark):
    rows = spark.range(1000).selectExpr("id AS offset", "CAST(NULL AS STRING) AS _text")
    found = spark.createDataFrame([("a",)], "_held string").hint("merge")
    joined = erasure._match(rows, "_text", found, "_held", "offset")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r[0] for r in joined.groupBy(F.spark_partition_id()).count().select("count").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 1000 and max(sizes) < 500
