"""Streams: landing and staging resume without repeating or losing rows."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

import fixtures
from orderlake.operators.orders import enrich_orders
from orderlake.schemas import ENVELOPE_SCHEMA, ORDER_COLUMNS
from orderlake.sources.files import load_bulk_orders
from orderlake.sources.messages import FileMessageSource, read_messages
from orderlake.sources.tables import Lake
from orderlake.streaming import streams


def _envelopes(spark, orders, start):
    rows = [
        (None, json.dumps(dict(zip(ORDER_COLUMNS, o))).encode(), "order-events", 0, start + i,
         None, 0)
        for i, o in enumerate(orders)
    ]
    rows.append((None, None, "order-events", 1, start, None, 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn(
        "timestamp", F.lit("2026-06-01 00:00:00").cast("timestamp")
    )


def _land(spark, lake, folder):
    source = FileMessageSource(folder, "*.parquet")
    streams.drain(streams.land_bronze(read_messages(spark, source), lake,
                                      trigger=streams.AVAILABLE_NOW))
    return lake.table("orders_raw")


def test_landing_resumes_and_takes_appended_files_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/messages"
    _envelopes(spark, [fixtures.order(1), fixtures.order(2)], 0).coalesce(1).write.mode("append").parquet(folder)
    lake = Lake.fresh(spark)
    assert _land(spark, lake, folder).count() == 3
    assert _land(spark, lake, folder).count() == 3
    _envelopes(spark, [fixtures.order(3)], 10).coalesce(1).write.mode("append").parquet(folder)
    landed = _land(spark, lake, folder)
    assert landed.count() == 5
    assert landed.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0
    assert landed.where(F.col("value").isNull()).where(F.col("order_raw").isNull()).count() == 2
    texts = landed.where(F.col("value").isNotNull()).select(
        (F.col("order_raw").cast("binary") == F.col("value")).alias("same")).collect()
    assert all(r.same for r in texts)


def test_staging_equals_the_batch_union_and_resumes(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/messages"
    live = [fixtures.order(1), fixtures.order(2, tip_amount=9.0)]
    _envelopes(spark, live, 0).coalesce(1).write.parquet(folder)
    bulk = fixtures.orders(spark, [fixtures.order(2), fixtures.order(2), fixtures.order(5)])
    lake = Lake.fresh(spark)
    load_bulk_orders(lake, bulk)
    for _ in range(2):
        _land(spark, lake, folder)
        streams.drain(streams.stage_orders(lake, trigger=streams.AVAILABLE_NOW))
    staged = lake.table("stg_orders")
    assert staged.count() == 6
    expected = sorted(map(tuple, fixtures.orders(spark, live).unionByName(bulk).collect()), key=str)
    got = sorted((tuple(r) for r in staged.collect() if r.order_id is not None), key=str)
    assert got == expected

    streams.drain(streams.stream_enriched_orders(lake, fixtures.lookups(spark),
                                                 trigger=streams.AVAILABLE_NOW))
    streams.drain(streams.stream_enriched_orders(lake, fixtures.lookups(spark),
                                                 trigger=streams.AVAILABLE_NOW))
    batch = enrich_orders(staged, fixtures.lookups(spark))
    assert sorted(map(tuple, lake.table("enriched_orders").collect()), key=str) == sorted(
        map(tuple, batch.collect()), key=str)


def test_bounded_micro_batches_still_drain_everything(spark):
    lake = Lake.fresh(spark)
    bulk = fixtures.orders(spark, [fixtures.order(n) for n in range(1, 7)])
    bulk.repartition(6).write.format(lake.fmt).saveAsTable(lake.qualified("bulk_orders"))
    query = streams.start_append(
        streams.stream_table(lake, "bulk_orders", max_files_per_trigger=2), lake, "copy",
        trigger=streams.AVAILABLE_NOW,
    )
    streams.drain(query)
    assert lake.table("copy").count() == 6
    assert len(query.recentProgress) >= 3
