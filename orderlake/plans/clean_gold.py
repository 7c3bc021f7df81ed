"""Publish a star schema that passes every quality check.

Orders that would fail a check are set aside with the reason instead of being
repaired or dropped. All tables are written beside the published ones and
checked there, and take their places only if every check passes. Readers never
see a table that is half written or unchecked.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators import dimensions as D
from orderlake.operators import quality as Q
from orderlake.operators.orders import dedupe_orders, enrich_orders
from orderlake.plans.layers import DIMENSION_NAMES
from orderlake.schemas import FACT_COLUMNS, ORDER_COLUMNS
from orderlake.sources.tables import Lake

SET_ASIDE = "orders_set_aside"
PUBLISHED = (*DIMENSION_NAMES, "fact_orders", SET_ASIDE)
#: The lake's setting while checked tables take the places of published ones.
PUBLISHING = "publishing"


def with_failed_checks(orders: DataFrame) -> DataFrame:
    """Add ``failed_checks``, the names of the quality checks that an order's own values fail."""
    checks = {
        "null_order_id": Q.null_order_id(orders),
        "orphan_restaurant_id": F.col("restaurant_id").isNull(),
        "negative_total_amount": Q.negative_total(orders),
        "unreasonable_delivery_time": Q.unreasonable_delivery_time(orders),
        "invalid_rating": Q.invalid_rating(orders),
    }
    failed = F.array(*[F.when(bad, F.lit(name)) for name, bad in checks.items()])
    return orders.withColumn("failed_checks", F.array_compact(failed))


def _next(name: str) -> str:
    return f"{name}__next"


def _put_in_place(lake: Lake) -> None:
    """Rename the checked tables to the published names; can be repeated from any point."""
    for name in PUBLISHED:
        if lake.exists(_next(name)):
            lake.spark.sql(f"DROP TABLE IF EXISTS {lake.qualified(name)}")
            lake.spark.sql(f"ALTER TABLE {lake.qualified(_next(name))} RENAME TO {lake.qualified(name)}")
    lake.set(PUBLISHING, "")


def publish_clean_gold(
    lake: Lake, staged: DataFrame, bulk: DataFrame, lookups: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Build the gold tables from the orders that pass all checks, and publish them; returns the fact.

    Each order counts in its kept version only (see ``dedupe_orders``): if that one
    fails, no older one takes its place. The fact has one row per accepted order
    even where a lookup repeats a key. Failing orders go to ``orders_set_aside``
    with every check they fail. If a check fails on the new tables, the job fails,
    the published tables stay as they are, and the new ones stay beside them under
    ``<name>__next`` until the next run.
    """
    if lake.setting(PUBLISHING):
        _put_in_place(lake)
    no_id = staged.where("order_id IS NULL").select(*ORDER_COLUMNS)
    # Written once, since deduplication shuffles all orders and eight tables are made from them.
    judged = lake.replace(with_failed_checks(dedupe_orders(staged).unionByName(no_id)), "orders_judged")
    accepted = judged.where(F.size("failed_checks") == 0).select(*ORDER_COLUMNS)
    obt = enrich_orders(accepted, lookups)
    lake.recover("dim_location")
    if lake.exists("dim_location"):
        zones = D.scd2_merge(lake.table("dim_location"), D.zones_seen(obt), as_of)
    else:
        zones = D.dim_location(obt, as_of)
    tables = {
        "dim_customer": D.dim_customer(obt),
        "dim_driver": D.dim_driver(obt),
        "dim_restaurant": D.dim_restaurant(obt),
        "dim_payment": D.dim_payment(obt),
        "dim_order_status": D.dim_order_status(obt),
        "dim_location": zones,
        "fact_orders": accepted.select(*FACT_COLUMNS),
        SET_ASIDE: judged.where(F.size("failed_checks") > 0),
    }
    new = {name: lake.replace(rows, _next(name)) for name, rows in tables.items()}
    dimensions = {name: new[name] for name in DIMENSION_NAMES}
    checks = Q.quality_summary(new["fact_orders"], dimensions, staged, bulk)
    failed = [row["check"] for row in checks.where("NOT passed").collect()]  # nine checks at most
    if failed:
        raise RuntimeError(f"nothing published; the new gold tables fail {', '.join(failed)}")
    lake.set(PUBLISHING, "yes")
    _put_in_place(lake)
    lake.spark.sql(f"DROP TABLE {lake.qualified('orders_judged')}")
    return lake.table("fact_orders")
