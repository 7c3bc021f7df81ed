"""Small hand-built inputs. All names, addresses and ids here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import LOOKUP_SCHEMAS, ORDER_COLUMNS, ORDER_SCHEMA


def lookups(spark: SparkSession) -> dict[str, DataFrame]:
    """Two restaurants (restaurant n has cuisine n) and two zones in different cities."""
    rows = {
        "map_restaurants": [(1, "Rest One", 1, 15), (2, "Rest Two", 2, 20)],
        "map_cuisines": [(1, "Cuisine One"), (2, "Cuisine Two")],
        "map_payment_methods": [(1, "Card", True), (4, "Cash", False)],
        "map_order_statuses": [(1, "Delivered", True), (2, "Cancelled", False), (3, "Refunded", False)],
        "map_delivery_zones": [(1, "Zone One", "City One", "S1", "North"),
                               (2, "Zone Two", "City Two", "S2", "South")],
        "map_cancellation_reasons": [(1, "Customer withdrew order"), (2, "Kitchen closed"),
                                     (3, "No courier available"), (4, None)],
    }
    return {name: spark.createDataFrame(r, LOOKUP_SCHEMAS[name]) for name, r in rows.items()}


def order(n: int, **fields) -> tuple:
    """One order record with defaults for every field not given."""
    base = {
        "order_id": f"00000000-0000-0000-0000-00000000000{n}",
        "customer_id": f"cust-{n}",
        "driver_id": "drv-1",
        "restaurant_id": 1, "cuisine_id": 1, "zone_id": 1, "payment_method_id": 1,
        "order_status_id": 1, "cancellation_reason_id": 4,
        "customer_name": f"Customer {n}", "customer_email": f"c{n}@example.com",
        "customer_phone": "555-0100", "delivery_address": "1 Test Lane",
        "driver_name": "Driver One", "driver_rating": 4.5, "driver_phone": "555-0199",
        "delivery_latitude": 40.0, "delivery_longitude": -100.0,
        "order_timestamp": "2026-03-01T12:00:00", "pickup_timestamp": "2026-03-01T12:15:00",
        "delivery_timestamp": "2026-03-01T12:30:00",
        "item_count": 2, "food_cost": 10.0, "delivery_fee": 2.0, "tax_amount": 0.8,
        "discount": 0.0, "tip_amount": 0.0, "total_amount": 12.8,
        "prep_time_minutes": 15, "delivery_time_minutes": 15, "rating": None,
    }
    base.update(fields)
    return tuple(base[c] for c in ORDER_COLUMNS)


def orders(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def five_orders(spark: SparkSession) -> DataFrame:
    """Five worked orders, one driver; restaurant n delivers to zone n."""

    def o(n, rest, pay, status, reason, hour, food, fee, tax, disc, tip, total, minutes, rating):
        return order(
            n, restaurant_id=rest, cuisine_id=rest, zone_id=rest, payment_method_id=pay,
            order_status_id=status, cancellation_reason_id=reason,
            order_timestamp=f"2026-03-0{n}T{hour}:00:00", food_cost=food, delivery_fee=fee,
            tax_amount=tax, discount=disc, tip_amount=tip, total_amount=total,
            delivery_time_minutes=minutes, rating=rating,
        )

    return orders(spark, [
        o(1, 1, 1, 1, 4, 12, 20.00, 3.00, 1.60, 0.0, 2.00, 26.60, 10, 5.0),
        o(2, 1, 4, 1, 4, 12, 50.00, 5.00, 4.00, 5.00, 0.0, 54.00, 20, None),
        o(3, 2, 1, 1, 4, 19, 10.00, 2.00, 0.80, 2.00, 3.00, 13.80, 30, 3.0),
        o(4, 2, 1, 2, 1, 19, 40.00, 4.00, 3.20, 10.00, 0.0, 37.20, 40, None),
        o(5, 1, 4, 2, 2, 12, 25.00, 2.00, 2.00, 0.0, 5.00, 34.00, 15, 2.0),
    ])
