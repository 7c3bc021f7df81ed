"""What changed between the messages that were sent for one order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import ORDER_FIELDS
from orderlake.sources.messages import decode_messages, with_order


def plain_number(value: Column) -> Column:
    """A double as the shortest plain decimal text: 4, 12.5, -0.25."""
    digits = F.regexp_replace(value.cast("string").try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(value == 0, "0").otherwise(F.coalesce(digits, value.cast("string")))


def _text(value: Column, kind: T.DataType) -> Column:
    return plain_number(value) if isinstance(kind, T.DoubleType) else value.cast("string")


def order_corrections(messages: DataFrame) -> DataFrame:
    """One row per message and order field that differs from the order's message before.

    An order's messages are taken by the time they were sent, then by topic, partition
    and offset. Unreadable ones and those without an order id are left out. A message
    sent again with the same values gives no row, however its JSON is written.
    """
    read = with_order(decode_messages(messages)).where("order.order_id IS NOT NULL").select(
        "topic", "partition", "offset", "timestamp", "order"
    )
    sent = Window.partitionBy("order.order_id").orderBy("timestamp", "topic", "partition", "offset")
    pairs = read.withColumn("before", F.lag("order").over(sent)).where("before IS NOT NULL")
    changes = [
        F.when(
            ~F.col(f"before.{name}").eqNullSafe(F.col(f"order.{name}")),
            F.struct(F.lit(name).alias("field"), _text(F.col(f"before.{name}"), kind).alias("old_value"),
                     _text(F.col(f"order.{name}"), kind).alias("new_value")),
        )
        for name, kind in ORDER_FIELDS if name != "order_id"
    ]
    return pairs.select("*", F.explode(F.array_compact(F.array(*changes))).alias("c")).select(
        "topic", "partition", "offset", "c.field", "order.order_id", "order.restaurant_id",
        F.col("timestamp").alias("corrected_at"), "c.old_value", "c.new_value",
    )
