"""Erase customers' personal data from every table of a lake, without disturbing its streams.

All six tables are rewritten beside the old ones, which stay until then, and put in
place as :mod:`orderlake.plans.replacing` describes. The order streams must be stopped
meanwhile. Tables that other streams derive from the staged orders are dropped and
filled anew when those streams start again.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.plans import replacing
from orderlake.plans.replacing import copy_of
from orderlake.sources.messages import MessageSource, parse_orders, read_messages, with_order
from orderlake.sources.tables import Lake
from orderlake.streaming import streams

#: What identifies or locates a customer in an order.
PERSONAL = (
    "customer_id", "customer_name", "customer_email", "customer_phone", "delivery_address",
    "delivery_latitude", "delivery_longitude",
)
TABLES = ("orders_raw", "bulk_orders", "stg_orders", "silver_obt", "fact_orders", "dim_customer")

_SPACE = re.compile(r"[ \t\r\n]*")
_DECODER = json.JSONDecoder(strict=False)


def blank_payload(text: str | None) -> str | None:
    """A JSON object with its personal fields null and every other character unchanged."""
    if text is None:
        return None
    parts, kept, at = [], 0, text.index("{") + 1
    while text[at := _SPACE.match(text, at).end()] != "}":
        name, at = scanstring(text, at + 1, False)
        begin = _SPACE.match(text, text.index(":", at) + 1).end()
        _, at = _DECODER.raw_decode(text, begin)
        if name in PERSONAL:
            parts += [text[kept:begin], "null"]
            kept = at
        at = _SPACE.match(text, at).end()
        at += text[at] == ","
    return "".join(parts) + text[kept:]


@F.pandas_udf(StringType())
def _blanked(payloads: pd.Series) -> pd.Series:
    return payloads.map(blank_payload, na_action="ignore")


def _holding_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The different ``_text`` values that contain one of ``ids`` anywhere.

    Ids have few different lengths. All pieces of these lengths are compared by equality,
    so no text is searched for one id after another.
    """
    lengths = [r[0] for r in ids.select(F.length("_asked")).distinct().collect() if r[0]]
    size = F.explode(F.array(*map(F.lit, lengths)).cast("array<int>"))
    starts = F.explode(F.sequence(F.lit(1), F.length("_text") - F.col("size") + 1))
    pieces = (
        texts.distinct().select("_text", size.alias("size")).where(F.length("_text") >= F.col("size"))
        .select("_text", "size", starts.alias("start"))
        .select("_text", F.substring("_text", F.col("start"), F.col("size")).alias("_asked"))
    )
    return pieces.join(ids, "_asked", "left_semi").select("_text").distinct()


def _match(rows: DataFrame, key: str, found: DataFrame, to: str, other: str) -> DataFrame:
    """``rows`` left-joined to the texts ``to`` that equal their ``key``.

    Most rows may have no key. They match nothing and are dealt out by the column
    ``other``; as equal keys they would all go to one task.
    """
    at = F.when(F.col(key).isNull(), F.xxhash64(other)).otherwise(F.xxhash64(key))
    equal = (F.col("_at") == F.col("_to")) & (F.col(key) == F.col(to))
    return rows.withColumn("_at", at).join(found.withColumn("_to", F.xxhash64(to)), equal, "left").drop("_at", "_to")


def erase_payloads(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Landed messages without the personal data of ``ids`` (column ``_asked``), and ``_erased``."""
    read = with_order(raw).select(
        *raw.columns, F.col("order.customer_id").alias("_id"),
        F.when(F.col("order").isNull(), F.col("order_raw")).alias("_text"),
    )
    unreadable = _holding_ids(read.where("_text IS NOT NULL").select("_text"), ids).withColumnRenamed("_text", "_held")
    found = _match(_match(read, "_id", ids, "_asked", "offset"), "_text", unreadable, "_held", "offset")
    asked = F.col("_asked").isNotNull()
    blank = F.when(asked, _blanked(F.when(asked, F.col("order_raw"))))
    kept = ~asked & F.col("_held").isNull()
    new = {
        "value": F.when(kept, F.col("value")).otherwise(F.col("_blank").cast("binary")),
        "order_raw": F.when(kept, F.col("order_raw")).otherwise(F.col("_blank")),
    }
    return found.withColumn("_blank", blank).select(
        *[new.get(c, F.col(c)).alias(c) for c in raw.columns], (~kept).alias("_erased")
    )


def erase_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Order rows without the personal data of ``ids`` (column ``_asked``), and ``_erased``."""
    found = _match(rows, "customer_id", ids, "_asked", "order_id")
    kept: Column = F.col("_asked").isNull()
    return found.select(
        *[F.when(kept, F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns],
        (~kept).alias("_erased"),
    )


def erase_customers(lake: Lake, customers: DataFrame, messages: MessageSource) -> DataFrame:
    """Make the personal data of ``customers`` (column ``customer_id``) NULL in all six tables.

    Rows stay, except in ``dim_customer``. Payloads are changed inside their JSON; an
    unreadable one that contains an id becomes NULL. ``messages`` is the source that
    ``orders_raw`` is landed from. Returns (table_name, rows_erased, row_count).
    A second run with the same customers erases nothing and rewrites nothing.
    """
    replacing.finish(lake)
    # All that has landed is staged, so the new checkpoints may pass over it.
    landing = streams.land_bronze(read_messages(lake.spark, messages), lake, trigger=streams.AVAILABLE_NOW)
    streams.drain(landing)
    streams.drain(streams.stage_orders(lake, trigger=streams.AVAILABLE_NOW))
    ids = lake.replace(
        customers.select(F.col("customer_id").alias("_asked")).where("_asked IS NOT NULL").distinct(), "erased_ids"
    )
    report = []
    for name in TABLES:
        rows = lake.table(name)
        if name == "dim_customer":
            changed = rows.join(ids, F.col("customer_id") == F.col("_asked"), "left_anti")
            copy = lake.replace(changed.withColumn("_erased", F.lit(False)), copy_of(name))
            left = copy.count()
            report.append((name, rows.count() - left, left))
        else:
            changed = erase_payloads(rows, ids) if name == "orders_raw" else erase_rows(rows, ids)
            copy = lake.replace(changed, copy_of(name))
            report.append((name, *copy.agg(F.count_if("_erased"), F.count("*")).first()))
    if any(erased for _, erased, _ in report):
        checkpoint = lake.new_checkpoint("orders_raw")
        late = replacing.pass_over_landed(lake, messages, checkpoint)
        if not late.isEmpty():  # sent since landing was stopped: landed and staged with the rest
            for name, rows in (("orders_raw", late), ("stg_orders", parse_orders(late, fields=streams.staged_fields(lake)))):
                rows = rows.withColumn("_erased", F.lit(False))
                rows.write.mode("append").format(lake.fmt).saveAsTable(lake.qualified(copy_of(name)))
        replacing.begin(lake, orders_raw=checkpoint)
        replacing.finish(lake)
    else:
        for name in TABLES:
            lake.spark.sql(f"DROP TABLE {lake.qualified(copy_of(name))}")
    for name in ("erased_ids", "late_messages"):
        lake.spark.sql(f"DROP TABLE IF EXISTS {lake.qualified(name)}")
    return lake.spark.createDataFrame(report, "table_name string, rows_erased long, row_count long")
