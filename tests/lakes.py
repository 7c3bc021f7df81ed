"""A small lake that streams have filled, for tests of jobs that rewrite its tables."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

import fixtures
from orderlake.operators import dimensions as D
from orderlake.plans import refresh
from orderlake.schemas import ENVELOPE_SCHEMA, ORDER_COLUMNS
from orderlake.sources.files import load_bulk_orders
from orderlake.sources.messages import FileMessageSource, read_messages
from orderlake.sources.tables import Lake
from orderlake.streaming import streams


def send(spark, folder, payloads, start):
    """Made-up payloads appended to the topic's files."""
    rows = [(None, p if p is None else p.encode(), "t", 0, start + i, None, 0) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn(
        "timestamp", F.lit("2026-06-01 00:00:00").cast("timestamp")
    ).coalesce(1).write.mode("append").parquet(folder)


def payload(n, **fields):
    return json.dumps(dict(zip(ORDER_COLUMNS, fixtures.order(n, **fields))))


def ingest(spark, lake, source):
    streams.drain(streams.land_bronze(read_messages(spark, source), lake, trigger=streams.AVAILABLE_NOW))
    streams.drain(streams.stage_orders(lake, trigger=streams.AVAILABLE_NOW))


def enrich(lake):
    streams.drain(streams.stream_enriched_orders(
        lake, refresh.lookup_tables(lake), trigger=streams.AVAILABLE_NOW
    ))


def fill(spark):
    """A lake whose tables hold a few orders and broken payloads, its source and the source's folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/messages"
    source, lake = FileMessageSource(folder, "*.parquet"), Lake.fresh(spark)
    send(spark, folder, [payload(1), payload(2), None, '{"customer_id": "cust-1", cut', '{"x": "cust-'], 0)
    load_bulk_orders(lake, fixtures.orders(spark, [fixtures.order(1), fixtures.order(3), fixtures.order(4, customer_id=None)]))
    ingest(spark, lake, source)
    for name, rows in fixtures.lookups(spark).items():
        lake.replace(rows, name)
    obt = refresh.build_order_obt(lake)
    lake.replace(D.fact_orders(obt), "fact_orders")
    lake.replace(D.dim_customer(obt), "dim_customer")
    return lake, source, folder
