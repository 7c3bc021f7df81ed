"""Order-level operators: union, enrichment, pricing, timeline, key resolution, dedupe."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.times import add_minutes, format_order_time, parse_order_time
from orderlake.operators.relational import latest_per_key
from orderlake.schemas import ENRICHMENT, OBT_COLUMNS, ORDER_COLUMNS, ORDER_SCHEMA
from orderlake.sources.datasets import conform


def merge_orders(*orders: DataFrame) -> DataFrame:
    """Union order sources by column name under the order schema, duplicates kept.

    Works for batch and streaming inputs alike.
    """
    parts = [conform(df, ORDER_SCHEMA) for df in orders]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enrich_orders(orders: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """The one big table: each order left-joined to all six lookups on its own keys.

    A NULL or unknown key gives NULL attributes; a key present twice in a lookup
    repeats the order once per match. Cuisine comes from the order's own
    ``cuisine_id``. Lookups are code tables, so the planner broadcasts them by
    their size and the orders are never shuffled; a lookup past the broadcast
    threshold falls back to a shuffle join (skew-split by AQE).
    """
    out = orders
    for name, key, attrs in ENRICHMENT:
        out = out.join(lookups[name].select(key, *attrs), key, "left")
    return out.select(*OBT_COLUMNS)


def order_time(column: str = "order_timestamp") -> Column:
    """Parsed order time of a record (NULL when invalid)."""
    return parse_order_time(F.col(column))


def price_orders(orders: DataFrame, tax_rate: float | str | Decimal = "0.08") -> DataFrame:
    """Recompute tax and total from food cost, fee, discount and tip.

    ``tax = round(food_cost * tax_rate, 2)`` on the pre-discount cost, and
    ``total = round(food_cost + delivery_fee + tax - discount + tip_amount, 2)``,
    in exact decimal arithmetic, rounded half away from zero. What follows from
    an amount that is NaN or has over 20 digits before the point is NULL.
    """
    rate = F.lit(Decimal(str(tax_rate)))

    def dec(c: str):
        return F.col(c).try_cast("decimal(30,10)")

    tax = F.round(dec("food_cost") * rate, 2)
    total = F.round(dec("food_cost") + dec("delivery_fee") + tax - dec("discount") + dec("tip_amount"), 2)
    return orders.select(
        "order_id",
        tax.cast("double").alias("tax_amount"),
        total.cast("double").alias("total_amount"),
    )


def order_timeline(orders: DataFrame) -> DataFrame:
    """Pickup = order time + prep minutes; delivery = pickup + delivery minutes, as ISO text."""
    placed = order_time()
    pickup = add_minutes(placed, F.col("prep_time_minutes"))
    arrival = add_minutes(pickup, F.col("delivery_time_minutes"))
    return orders.select(
        "order_id",
        format_order_time(pickup).alias("pickup_timestamp"),
        format_order_time(arrival).alias("delivery_timestamp"),
    )


def resolve_order_keys(
    labels: DataFrame, lookups: Mapping[str, DataFrame], no_reason: int = 4
) -> DataFrame:
    """Resolve order labels back to lookup keys, and the restaurant to its cuisine.

    Labels match exactly as stored. A label held by several lookup rows takes
    the smallest key (and that restaurant's cuisine). Unmatched or NULL labels
    give NULL, except that a NULL cancellation reason gives the key ``no_reason``.
    """
    restaurants = (
        lookups["map_restaurants"].where(F.col("restaurant_name").isNotNull())
        .groupBy("restaurant_name")
        .agg(F.min(F.struct("restaurant_id", "cuisine_id")).alias("_r"))
        .select("restaurant_name", "_r.restaurant_id", "_r.cuisine_id")
    )
    payments = lookups["map_payment_methods"].groupBy("payment_method").agg(
        F.min("payment_method_id").alias("payment_method_id")
    )
    zones = lookups["map_delivery_zones"].groupBy("zone_name").agg(F.min("zone_id").alias("zone_id"))
    reasons = (
        lookups["map_cancellation_reasons"].groupBy("cancellation_reason")
        .agg(F.min("cancellation_reason_id").alias("_reason_id"))
    )
    out = (
        labels.join(restaurants, "restaurant_name", "left")
        .join(payments, "payment_method", "left")
        .join(zones, "zone_name", "left")
        .join(reasons, "cancellation_reason", "left")
    )
    reason = F.when(F.col("cancellation_reason").isNull(), F.lit(no_reason).cast("long"))
    return out.select(
        "order_id", "restaurant_id", "cuisine_id", "payment_method_id", "zone_id",
        reason.otherwise(F.col("_reason_id")).alias("cancellation_reason_id"),
    )


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """One row per non-NULL ``order_id`` (compared exactly), keeping the latest version.

    The kept row has the latest valid order time (invalid or NULL counts as
    earliest), then the greatest values of the other fields in schema order,
    NULL losing at each step; exact repeats collapse into one.
    """
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    latest = latest_per_key(
        orders.where(F.col("order_id").isNotNull()), ["order_id"], others, [order_time()]
    )
    return latest.select(*ORDER_COLUMNS)
