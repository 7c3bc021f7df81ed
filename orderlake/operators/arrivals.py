"""What has arrived from the broker: progress, delays, and messages that can't be read in full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import ORDER_COLUMNS, ORDER_FIELDS
from orderlake.sources.messages import PAYLOAD_OPTIONS, computed_once, decode_messages, with_order

#: Fields that a value in the payload may fail to fit. Any value fits a text field.
_TYPED = [name for name, kind in ORDER_FIELDS if not isinstance(kind, T.StringType)]


def landed_offsets(landed: DataFrame) -> DataFrame:
    """Per topic partition: messages landed, the offsets they span, and those missing between."""
    return landed.groupBy("topic", "partition").agg(
        F.count("*").alias("landed"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing_offsets"),
        F.max("timestamp").alias("last_sent"),
    )


def _seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000


def latency_by_hour(arrivals: DataFrame) -> DataFrame:
    """Delays of the messages sent in each UTC hour, from recorded arrivals.

    A message whose payload was sent before is a redelivery; its delay is
    counted from the first copy. Averages and maxima of nothing are NULL.
    """
    sent = F.struct("sent_at", "topic", "partition", "offset")
    first = arrivals.where("payload IS NOT NULL").groupBy("payload").agg(F.min(sent).alias("first"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)
    again = F.when(sent != F.col("first"), _seconds(F.col("sent_at"), F.col("first.sent_at")))
    delivery = _seconds(F.col("sent_at"), F.col("delivered_at"))
    landing = _seconds(F.col("landed_at"), F.col("sent_at"))
    return arrivals.join(first, "payload", "left").groupBy(hour.alias("hour")).agg(
        F.count("*").alias("messages"),
        F.avg(delivery).alias("avg_delivery_lag_s"),
        F.max(delivery).alias("max_delivery_lag_s"),
        F.count(again).alias("redelivered"),
        F.max(again).alias("max_redelivery_s"),
        F.avg(landing).alias("avg_landing_lag_s"),
        F.max(landing).alias("max_landing_lag_s"),
    )


def with_problems(messages: DataFrame) -> DataFrame:
    """Messages with their typed ``order`` and ``problems``, an array of (field, problem).

    A payload that is not one JSON object is ``unreadable``. In others a value
    that doesn't fit its field is ``mistyped``, and an order may have ``no order_id``.
    """
    read = with_order(decode_messages(messages))
    written = F.from_json(
        "order_raw", T.StructType([T.StructField(n, T.StringType()) for n in _TYPED]), PAYLOAD_OPTIONS
    )

    def problems_of(fields: Column, problem: str) -> Column:
        return F.transform(fields, lambda f: F.struct(f.alias("field"), F.lit(problem).alias("problem")))

    mistyped = F.array_compact(F.array(*[
        F.when(F.col(f"written.{n}").isNotNull() & F.col(f"order.{n}").isNull(), F.lit(n)) for n in _TYPED
    ]))
    no_id = F.when(F.col("order.order_id").isNull(), F.array(F.lit("order_id"))).otherwise(F.array())
    problems = F.when(
        F.col("order").isNull(), problems_of(F.array(F.lit(None).cast("string")), "unreadable")
    ).otherwise(F.concat(problems_of(mistyped, "mistyped"), problems_of(no_id, "no order_id")))
    return read.withColumn("written", written).withColumn("problems", computed_once(problems)).drop("written")


def quarantined(checked: DataFrame) -> DataFrame:
    """One row per message and problem, with the payload as it was sent."""
    return checked.select(
        "topic", "partition", "offset", F.explode("problems").alias("found"), "order_raw"
    ).select("topic", "partition", "offset", "found.field", "found.problem", "order_raw")


def clean_orders(checked: DataFrame) -> DataFrame:
    """The typed orders of all messages without a problem."""
    return checked.where(F.size("problems") == 0).select("order.*")


#: JSON types by the first word of the SQL type that a value is read as; all others are numbers.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def payload_fields(messages: DataFrame) -> DataFrame:
    """Every top-level field of readable payloads by JSON type: how many messages carry it, and when.

    ``declared`` tells whether it is one of the order's fields, whose names are
    compared exactly. Of a field that a payload repeats, the last value counts, as
    in parsing. A payload with an inner object that repeats a key is read only
    under ``spark.sql.variant.allowDuplicateKeys``.
    """
    read = with_order(decode_messages(messages), fields=T.MapType(T.StringType(), T.VariantType()))
    entries = F.map_entries("order")
    names = F.map_keys("order")
    last = F.filter(
        entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"])
    )
    once = F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(last)
    read_as = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    json_type = F.coalesce(*[F.when(read_as == k, F.lit(v)) for k, v in _JSON_TYPES.items()], F.lit("number"))
    return (
        read.select("timestamp", F.inline(once).alias("field", "value"))
        .select("timestamp", "field", json_type.alias("json_type"))
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("timestamp").alias("first_sent"),
            F.max("timestamp").alias("last_sent"),
        )
        .select(
            "field", "json_type", F.col("field").isin(ORDER_COLUMNS).alias("declared"),
            "messages", "first_sent", "last_sent",
        )
    )
