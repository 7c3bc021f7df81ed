"""Fields added to the staged orders: old messages get them, and no row is staged again."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from lakes import enrich, ingest, payload, send
from orderlake.plans.added_fields import add_order_fields
from orderlake.schemas import ORDER_COLUMNS

NEW = T.StructType([T.StructField("device", T.StringType()), T.StructField("stops", T.LongType())])


def rows(lake, *columns):
    return sorted(map(str, lake.table("stg_orders").select(*columns).collect()))


def test_old_and_new_messages_are_staged_once_with_added_fields(spark, filled):
    lake, source, folder = filled
    # Made up for this test: a device whose case and blanks must stay, and a value of the wrong type.
    send(spark, folder, [payload(5)[:-1] + ', "device": " iOS ", "stops": 2}'], 5)
    ingest(spark, lake, source)
    before = rows(lake, *ORDER_COLUMNS)
    enrich(lake)
    added = add_order_fields(lake, NEW)
    assert added.columns == [*ORDER_COLUMNS, "device", "stops"]
    assert rows(lake, *ORDER_COLUMNS) == before
    assert [tuple(r) for r in added.where("device IS NOT NULL").select("device", "stops").collect()] == [(" iOS ", 2)]

    files = sorted(added.inputFiles())
    assert sorted(add_order_fields(lake, NEW).inputFiles()) == files
    with pytest.raises(ValueError, match="already has stops as bigint"):
        add_order_fields(lake, T.StructType([T.StructField("stops", T.StringType())]))

    send(spark, folder, [payload(6)[:-1] + ', "device": "web", "stops": "two"}'], 6)
    for _ in range(2):
        ingest(spark, lake, source)
    assert len(rows(lake, *ORDER_COLUMNS)) == len(before) + 1
    assert "Row(device='web', stops=None)" in rows(lake, "device", "stops")
    enrich(lake)
    assert lake.table("enriched_orders").count() == len(before) + 1
