"""Declared schemas of the order model.

Every table the pipeline reads or writes has a fixed schema here, so nothing
depends on schema inference (which sorts columns by name, reads whole-number
ratings as ``bigint`` and all-NULL columns as ``string``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()

# The 31 fields of one order record, in record order.
ORDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", _S),
    ("customer_id", _S),
    ("driver_id", _S),
    ("restaurant_id", _L),
    ("cuisine_id", _L),
    ("zone_id", _L),
    ("payment_method_id", _L),
    ("order_status_id", _L),
    ("cancellation_reason_id", _L),
    ("customer_name", _S),
    ("customer_email", _S),
    ("customer_phone", _S),
    ("delivery_address", _S),
    ("driver_name", _S),
    ("driver_rating", _D),
    ("driver_phone", _S),
    ("delivery_latitude", _D),
    ("delivery_longitude", _D),
    ("order_timestamp", _S),
    ("pickup_timestamp", _S),
    ("delivery_timestamp", _S),
    ("item_count", _L),
    ("food_cost", _D),
    ("delivery_fee", _D),
    ("tax_amount", _D),
    ("discount", _D),
    ("tip_amount", _D),
    ("total_amount", _D),
    ("prep_time_minutes", _L),
    ("delivery_time_minutes", _L),
    ("rating", _D),
]

ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_FIELDS])
ORDER_COLUMNS = [n for n, _ in ORDER_FIELDS]

# Fields an order must carry to be usable downstream.
REQUIRED_ORDER_FIELDS = [
    "order_id", "customer_id", "driver_id", "restaurant_id", "cuisine_id",
    "zone_id", "payment_method_id", "order_status_id", "cancellation_reason_id",
    "customer_name", "customer_email", "total_amount", "food_cost",
    "delivery_fee", "order_timestamp", "pickup_timestamp", "delivery_timestamp",
]

# Broker record envelope (the Kafka source schema).
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", _S, True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", _L, True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

BRONZE_MESSAGE_SCHEMA = T.StructType(
    ENVELOPE_SCHEMA.fields + [T.StructField("order_raw", _S, True)]
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The six code lookups, key first.
LOOKUP_SCHEMAS: dict[str, T.StructType] = {
    "map_restaurants": _struct(
        ("restaurant_id", _L), ("restaurant_name", _S), ("cuisine_id", _L),
        ("avg_prep_time_min", _L),
    ),
    "map_cuisines": _struct(("cuisine_id", _L), ("cuisine_type", _S)),
    "map_payment_methods": _struct(
        ("payment_method_id", _L), ("payment_method", _S), ("is_digital", _B),
    ),
    "map_order_statuses": _struct(
        ("order_status_id", _L), ("order_status", _S), ("is_completed", _B),
    ),
    "map_delivery_zones": _struct(
        ("zone_id", _L), ("zone_name", _S), ("city", _S), ("state", _S), ("region", _S),
    ),
    "map_cancellation_reasons": _struct(
        ("cancellation_reason_id", _L), ("cancellation_reason", _S),
    ),
}

LOOKUP_NAMES = list(LOOKUP_SCHEMAS)

ZONE_SNAPSHOT_SCHEMA = _struct(
    ("snapshot_at", T.TimestampType()), ("zone_id", _L), ("zone_name", _S),
    ("city", _S), ("state", _S), ("region", _S),
)

DATASET_SCHEMAS: dict[str, T.StructType] = {
    **LOOKUP_SCHEMAS,
    "bulk_orders": ORDER_SCHEMA,
    "order_messages": ENVELOPE_SCHEMA,
    "order_resends": ENVELOPE_SCHEMA,
    "zone_snapshots": ZONE_SNAPSHOT_SCHEMA,
}

# Columns each enrichment join adds to the order record, per lookup, in order.
ENRICHMENT = [
    ("map_restaurants", "restaurant_id", ["restaurant_name", "avg_prep_time_min"]),
    ("map_cuisines", "cuisine_id", ["cuisine_type"]),
    ("map_payment_methods", "payment_method_id", ["payment_method", "is_digital"]),
    ("map_order_statuses", "order_status_id", ["order_status", "is_completed"]),
    ("map_delivery_zones", "zone_id", ["zone_name", "city", "state", "region"]),
    ("map_cancellation_reasons", "cancellation_reason_id", ["cancellation_reason"]),
]

OBT_COLUMNS = ORDER_COLUMNS + [c for _, _, cols in ENRICHMENT for c in cols]

FACT_COLUMNS = [
    "order_id", "customer_id", "driver_id", "restaurant_id", "payment_method_id",
    "order_status_id", "zone_id", "order_timestamp", "pickup_timestamp",
    "delivery_timestamp", "item_count", "food_cost", "delivery_fee", "tax_amount",
    "discount", "tip_amount", "total_amount", "prep_time_minutes",
    "delivery_time_minutes", "rating",
]

LOCATION_ATTRS = ["zone_name", "city", "state", "region"]

DIM_LOCATION_SCHEMA = T.StructType(
    [T.StructField("zone_id", _L, True)]
    + [T.StructField(c, _S, True) for c in LOCATION_ATTRS]
    + [
        T.StructField("effective_from", T.TimestampType(), True),
        T.StructField("effective_to", T.TimestampType(), True),
        T.StructField("is_current", _B, True),
    ]
)
