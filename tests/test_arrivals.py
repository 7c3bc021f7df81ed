"""Broken and repeated messages, cut-off first writes, JSON arrays, stored reports, the forecast."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest

import fixtures
from orderlake.operators import arrivals as A
from orderlake.operators.forecast import forecast_demand
from orderlake.plans import jobs, refresh
from orderlake.schemas import ENVELOPE_SCHEMA, LOOKUP_SCHEMAS
from orderlake.sources import files
from orderlake.sources.datasets import Datasets, read_json_arrays
from orderlake.sources.publish import KafkaSink
from orderlake.sources.tables import Lake


def messages(spark, payloads):
    """Made-up payloads under consecutive offsets, a minute apart."""
    rows = [
        (None, None if p is None else p.encode(), "t", 0, i,
         datetime(2026, 3, 1, 12, i, tzinfo=timezone.utc), 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_every_message_is_either_quarantined_or_clean(spark):
    """The payloads are deliberately broken for this test."""
    sent = messages(spark, [
        '{"order_id": "a", "zone_id": 3, "rating": null, "extra": []}', None, "{} {}",
        '{"order_id": "b", "zone_id": "north", "tip_amount": "x"}', '{"zone_id": 1.5}', "[]",
    ])
    checked = A.with_problems(sent)
    found = sorted((r["offset"], r["field"] or "", r["problem"]) for r in A.quarantined(checked).collect())
    assert found == [
        (1, "", "unreadable"), (2, "", "unreadable"), (3, "tip_amount", "mistyped"),
        (3, "zone_id", "mistyped"), (4, "order_id", "no order_id"), (4, "zone_id", "mistyped"),
        (5, "", "unreadable"),
    ]
    assert [r["order_id"] for r in A.clean_orders(checked).collect()] == ["a"]


def test_fields_are_profiled_by_the_type_they_were_sent_with(spark):
    """The payloads are deliberately odd for this test."""
    sent = messages(spark, [
        '{"order_id": "4", "rating": 4, "Rating": {"rating": 1, "rating": 2}}', None, '{"rating": 4',
        '{"order_id": null, "rating": 4.0, "tags": [], "": true}', '{"rating": "4", "rating": 1e400}', "{}",
    ])
    rows = A.payload_fields(sent).orderBy("field", "json_type").collect()
    assert [(r.field, r.json_type, r.declared, r.messages, r.first_sent.minute, r.last_sent.minute) for r in rows] == [
        ("", "boolean", False, 1, 3, 3), ("Rating", "object", False, 1, 0, 0),
        ("order_id", "null", True, 1, 3, 3), ("order_id", "string", True, 1, 0, 0),
        ("rating", "number", True, 3, 0, 4), ("tags", "array", False, 1, 3, 3),
    ]


def test_redeliveries_are_counted_from_the_first_copy(spark):
    arrivals = spark.createDataFrame(
        [("t", 0, i, datetime(2026, 3, 1, h, m, tzinfo=timezone.utc), p) for i, (h, m, p) in
         enumerate([(12, 0, "x"), (12, 2, "x"), (13, 0, "x"), (13, 1, None), (13, 2, None)])],
        "topic string, partition int, offset long, sent_at timestamp, payload string",
    ).selectExpr("*", "sent_at + INTERVAL 5 SECOND AS landed_at",
                 "IF(offset = 0, sent_at - INTERVAL 30 SECOND, NULL) AS delivered_at")
    rows = [tuple(r)[1:] for r in A.latency_by_hour(arrivals).orderBy("hour").collect()]
    assert rows == [(2, 30.0, 30.0, 1, 120.0, 5.0, 5.0), (3, None, None, 1, 3600.0, 5.0, 5.0)]


def test_a_cut_off_first_write_does_not_block_the_next(spark):
    lake = Lake.fresh(spark)
    folder = f"{lake.root}/warehouse/bulk_orders"
    spark.range(3).write.parquet(folder)  # what a stopped job left behind
    left = set(os.listdir(folder))
    orders = fixtures.five_orders(spark)
    assert files.write_counted(lake, orders, "bulk_orders") == 5
    assert files.write_counted(lake, orders.limit(2), "bulk_orders") == 2
    assert lake.table("bulk_orders").count() == 2
    assert set(os.listdir(folder)) == left


@pytest.mark.parametrize("text, rows", [
    ('[{"zone_id": 1, "city": null}, {"zone_id": 2}]\n', 2), ("[]", 0), ("[{}][{}]", None),
    ('{"zone_id": 1}', None), ('[{"zone_id": 1}', None), (" \n", None),
])
def test_a_file_must_hold_one_whole_array(spark, text, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/part.json", "w", encoding="utf-8") as file:
        file.write(text)
    df = read_json_arrays(spark, folder, LOOKUP_SCHEMAS["map_delivery_zones"])
    if rows is None:
        with pytest.raises(Exception, match="not one JSON array|MALFORMED|Malformed"):
            df.collect()
    else:
        assert len(df.collect()) == rows


def test_reports_need_every_gold_table_and_replace_themselves(spark, data_dir):
    lake = Lake.fresh(spark)
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        refresh.refresh_reports(lake)
    lake.replace(refresh.enrich_orders(Datasets(spark, f"{data_dir}/sf0.001").read("bulk_orders"),
                                       fixtures.lookups(spark)), "silver_obt")
    refresh.refresh_gold(lake)
    first, second = (
        {r["report"]: tuple(r) for r in refresh.refresh_reports(lake).collect()} for _ in range(2)
    )
    assert first == second and len(first) == len(refresh.REPORTS)
    orders = lake.table("fact_orders").count()
    assert first["hourly_pattern"][2] == first["discount_impact"][2] == orders

    # The job on a named lake leaves its gold tables alone.
    lake.replace(lake.table("fact_orders").limit(3).checkpoint(), "fact_orders")
    rows = jobs.refresh_reports(spark, f"{data_dir}/sf0.001", lake).collect()
    assert {r["report"]: r["orders_counted"] for r in rows}["hourly_pattern"] == 3


def test_forecast_repeats_a_steady_week_and_ignores_later_orders(spark):
    start = datetime(2026, 3, 29, tzinfo=timezone.utc)
    every = [(f"2026-03-{d:02d}T09:30:00", 1) for d in range(1, 29) for _ in range(10)]
    late = [("2026-03-29T00:00:00", 1)] * 50 + [(None, 1), ("2026-03-20T10:00:00", None)]
    late.append(("2026-02-05T10:00:00", 99))  # an unknown zone doesn't lengthen the history
    orders = spark.createDataFrame(every + late, "order_timestamp string, zone_id long")
    zones = spark.createDataFrame([(1,), (1,), (2,)], "zone_id long")
    rows = forecast_demand(orders, zones, start).collect()
    assert len(rows) == 2 * 168
    busy = {(r["zone_id"], r["hour"].hour): round(r["forecast"], 6) for r in rows if r["forecast"]}
    assert busy == {(1, 9): 10.0}
    assert len(forecast_demand(orders.limit(0), zones, start).collect()) == 2 * 168


def test_publishing_signs_in_only_with_a_user_name():
    """The name and password are made up for the test."""
    assert set(KafkaSink("host:9", "t").options()) == {"kafka.bootstrap.servers", "topic"}
    login = KafkaSink("host:9", "t", "me", 'a"b\\c').options()["kafka.sasl.jaas.config"]
    assert login.endswith('username="me" password="a\\"b\\\\c";')


def test_a_filter_on_checked_messages_does_not_repeat_their_parse(spark, capsys):
    checked = A.with_problems(messages(spark, ["{}"]))
    for result in (A.clean_orders(checked), A.quarantined(checked)):
        capsys.readouterr()
        result.explain()
        assert capsys.readouterr().out.count("from_json(") <= 2


def test_json_arrays_are_bounded_and_read_back_whole(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/zones"
    zones = fixtures.lookups(spark)["map_delivery_zones"]
    rows = zones.unionByName(zones).coalesce(1)
    files.write_json_arrays(rows, folder, rows_per_array=3)
    texts = [r["value"] for r in spark.read.text(folder, wholetext=True).collect()]
    assert sorted(t.count("zone_id") for t in texts) == [0, 1, 3]
    loaded = read_json_arrays(spark, folder, LOOKUP_SCHEMAS["map_delivery_zones"])
    assert sorted(loaded.collect()) == sorted(rows.collect())
