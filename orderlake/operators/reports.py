"""The eight order reports over the star schema.

Each report that joins the fact to a dimension first aggregates the fact by
the join key. That aggregate is partial on the map side, so the shuffle
carries one row per key per task, whatever the skew (one restaurant takes a
tenth of all orders), and the join then meets one row per key. Sums and
counts are exact integers (cents, minutes), so regrouping them after the
join gives the same figures as joining first; averages and shares are taken
last with exact half-away-from-zero rounding.

Every joining report comes in two forms sharing one roll-up:

- ``report(fact, dim, ...)`` over gold tables (as the refresh writes them);
- ``report_one_pass(obt)`` over the enriched orders the gold tables are built
  from. There the dimension's attributes are one more aggregate of the same
  ``groupBy`` as the fact's per-key sums, so the orders are scanned and
  shuffled once. A dimension built from the same rows has exactly one row per
  non-NULL key, so this equals the inner join of the two.

Sorts put NULL first ascending and last descending, with the group keys as
tie-breakers, so every report has one defined row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.exact import avg_from_units, percent, sum_units, units, units_to_double
from orderlake.functions.times import order_hour, parse_order_time
from orderlake.operators import dimensions as D
from orderlake.operators.relational import (
    delivered,
    join_current,
    join_dimension,
    latest_of,
    rated,
    share_of_total,
    top_k,
)
from orderlake.schemas import LOCATION_ATTRS


def _measure(name: str, col: str, scale: int, when: Column | None = None) -> list[Column]:
    """Partial aggregates for an exact average of ``col``: unit sum and count of amounts.

    With ``when``, only rows meeting it are counted.
    """
    value = F.col(col) if when is None else F.when(when, F.col(col))
    return [
        F.sum(units(value, scale)).alias(f"{name}_s"),
        F.count(units(value, scale)).alias(f"{name}_n"),
    ]


def _rows(when: Column | None = None) -> Column:
    return (F.count(F.lit(1)) if when is None else F.count_if(when)).alias("n")


def _regroup(name: str) -> list[Column]:
    return [F.sum(f"{name}_s").alias(f"{name}_s"), F.sum(f"{name}_n").alias(f"{name}_n")]


def _avg(name: str, scale: int, places: int) -> Column:
    return avg_from_units(F.col(f"{name}_s"), F.col(f"{name}_n"), scale, places)


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _seen(keys: list[str]) -> list[Column]:
    """Aggregates counting each key's non-NULL values in the group (0 only for the NULL key)."""
    return [F.count(k).alias(f"_seen_{k}") for k in keys]


def _with_latest(
    obt: DataFrame, keys: list[str], measures: list[Column], attrs: list[str]
) -> DataFrame:
    """Per key: ``measures`` and the latest row's ``attrs``, in one aggregate."""
    out = obt.groupBy(*keys).agg(
        *measures, *_seen(keys), latest_of(attrs, D.latest_order()).alias("_best")
    )
    return out.select("*", *[F.col(f"_best.{a}").alias(a) for a in attrs]).drop("_best")


def _known(per_key: DataFrame, *keys: str) -> DataFrame:
    """Groups an inner join on ``keys`` keeps: every key non-NULL.

    Tested on the ``_seen_*`` counts rather than on the keys, because a filter
    on a grouping key is pushed below the aggregate into the message parsing,
    which would then parse every payload twice.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"_seen_{k}") > 0)
    return per_key.where(cond)


# --- revenue by restaurant ---------------------------------------------------

def _revenue_measures() -> list[Column]:
    return [_rows(), *_measure("total", "total_amount", 2), *_measure("tip", "tip_amount", 2)]


def _revenue_rollup(joined: DataFrame) -> DataFrame:
    out = joined.groupBy("restaurant_name", "cuisine_type").agg(
        F.sum("n").alias("total_orders"), *_regroup("total"), *_regroup("tip")
    )
    return out.select(
        "restaurant_name", "cuisine_type", "total_orders",
        units_to_double(F.col("total_s")).alias("total_revenue"),
        _avg("total", 2, 2).alias("avg_order_value"),
        _avg("tip", 2, 2).alias("avg_tip"),
    ).orderBy(_desc("total_revenue"), _asc("restaurant_name"), _asc("cuisine_type"))


def revenue_by_restaurant(fact: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Orders, revenue, average order value and average tip by restaurant name and cuisine."""
    per_key = fact.groupBy("restaurant_id").agg(*_revenue_measures())
    joined = join_dimension(
        per_key, dim_restaurant.select("restaurant_id", "restaurant_name", "cuisine_type"),
        "restaurant_id",
    )
    return _revenue_rollup(joined)


def revenue_by_restaurant_one_pass(obt: DataFrame) -> DataFrame:
    per_key = _with_latest(obt, ["restaurant_id"], _revenue_measures(), D.RESTAURANT_ATTRS)
    return _revenue_rollup(_known(per_key, "restaurant_id"))


# --- delivery by zone --------------------------------------------------------

def _zone_measures(when: Column | None = None) -> list[Column]:
    return [
        _rows(when),
        *_measure("deliv", "delivery_time_minutes", 0, when),
        *_measure("prep", "prep_time_minutes", 0, when),
        *_measure("rating", "rating", 2, when),
    ]


def _zone_rollup(joined: DataFrame) -> DataFrame:
    out = joined.groupBy("zone_name", "city", "region").agg(
        F.sum("n").alias("total_orders"), *_regroup("deliv"), *_regroup("prep"),
        *_regroup("rating"),
    )
    return out.select(
        "zone_name", "city", "region", "total_orders",
        _avg("deliv", 0, 1).alias("avg_delivery_min"),
        _avg("prep", 0, 1).alias("avg_prep_min"),
        _avg("rating", 2, 2).alias("avg_rating"),
    ).orderBy(_desc("avg_delivery_min"), _asc("zone_name"), _asc("city"), _asc("region"))


def delivery_by_zone(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Rated orders' delivery time, prep time and rating by current zone, slowest first."""
    per_key = rated(fact).groupBy("zone_id").agg(*_zone_measures())
    joined = join_current(
        per_key, dim_location.select("zone_id", "zone_name", "city", "region", "is_current"),
        "zone_id",
    )
    return _zone_rollup(joined)


def delivery_by_zone_one_pass(obt: DataFrame) -> DataFrame:
    """As :func:`delivery_by_zone` with the zone dimension's first load from ``obt``."""
    per_key = _with_latest(
        obt, ["zone_id"], _zone_measures(F.col("rating").isNotNull()), LOCATION_ATTRS
    )
    return _zone_rollup(_known(per_key, "zone_id").where(F.col("n") > 0))


# --- payment mix -------------------------------------------------------------

def _payment_measures() -> list[Column]:
    return [_rows(), sum_units(F.col("total_amount")).alias("total_s")]


def _payment_rollup(joined: DataFrame) -> DataFrame:
    out = joined.groupBy("payment_method", "is_digital").agg(
        F.sum("n").alias("order_count"), F.sum("total_s").alias("total_s")
    )
    out = share_of_total(out, "order_count", "pct_of_orders")
    return out.select(
        "payment_method", "is_digital", "order_count",
        units_to_double(F.col("total_s")).alias("total_revenue"), "pct_of_orders",
    ).orderBy(_desc("total_revenue"), _asc("payment_method"), _asc("is_digital"))


def payment_mix(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Orders, revenue and share of orders (not of revenue) by payment method."""
    per_key = fact.groupBy("payment_method_id").agg(*_payment_measures())
    joined = join_dimension(
        per_key, dim_payment.select("payment_method_id", "payment_method", "is_digital"),
        "payment_method_id",
    )
    return _payment_rollup(joined)


def payment_mix_one_pass(obt: DataFrame) -> DataFrame:
    per_key = _with_latest(obt, ["payment_method_id"], _payment_measures(), D.PAYMENT_ATTRS)
    return _payment_rollup(_known(per_key, "payment_method_id"))


# --- cancellations -----------------------------------------------------------

def _breakdown(counts: DataFrame) -> DataFrame:
    out = share_of_total(counts, "order_count", "pct_of_total")
    return out.select("order_status", "cancellation_reason", "order_count", "pct_of_total").orderBy(
        _desc("order_count"), _asc("order_status"), _asc("cancellation_reason")
    )


def _breakdown_rollup(joined: DataFrame) -> DataFrame:
    counts = joined.groupBy("order_status", "cancellation_reason").agg(
        F.sum("n").alias("order_count")
    )
    return _breakdown(counts)


def cancellation_breakdown(fact: DataFrame, dim_order_status: DataFrame) -> DataFrame:
    """Counts and shares by status and reason, joining the fact on status alone.

    The dimension has one row per (status, reason text) and the fact carries no
    reason key, so each order is counted once per reason seen with its status.
    Kept for comparison; :func:`cancellation_breakdown_exact` counts each order once.
    """
    per_key = fact.groupBy("order_status_id").agg(_rows())
    joined = join_dimension(
        per_key, dim_order_status.select("order_status_id", "order_status", "cancellation_reason"),
        "order_status_id",
    )
    return _breakdown_rollup(joined)


def cancellation_breakdown_one_pass(obt: DataFrame) -> DataFrame:
    """As :func:`cancellation_breakdown`, from one aggregate per (status, reason text).

    Each dimension row of a status joins every order of that status, so its
    count is the status total: a sum over the status's pairs, taken with a
    window over the (few) aggregated pairs.
    """
    pairs = _with_latest(
        obt, ["order_status_id", "cancellation_reason"], [_rows()], D.STATUS_ATTRS
    )
    joined = _known(pairs, "order_status_id").withColumn(
        "n", F.sum("n").over(Window.partitionBy("order_status_id"))
    )
    return _breakdown_rollup(joined)


def cancellation_breakdown_exact(obt: DataFrame) -> DataFrame:
    """Counts and shares by status and reason, each enriched order counted once."""
    counts = obt.groupBy("order_status", "cancellation_reason").agg(
        F.count(F.lit(1)).alias("order_count")
    )
    return _breakdown(counts)


# --- top drivers -------------------------------------------------------------

def _driver_measures(when: Column | None = None) -> list[Column]:
    return [
        _rows(when),
        *_measure("deliv", "delivery_time_minutes", 0, when),
        *_measure("tip", "tip_amount", 2, when),
    ]


def _drivers_rollup(joined: DataFrame, min_deliveries: int, k: int) -> DataFrame:
    out = (
        joined.groupBy("driver_name", "driver_rating")
        .agg(F.sum("n").alias("deliveries"), *_regroup("deliv"), *_regroup("tip"))
        .where(F.col("deliveries") >= min_deliveries)
    )
    out = out.select(
        "driver_name", "driver_rating", "deliveries",
        _avg("deliv", 0, 1).alias("avg_delivery_min"),
        _avg("tip", 2, 2).alias("avg_tip_received"),
    )
    return top_k(out, k, _desc("driver_rating"), _desc("avg_tip_received"), _asc("driver_name"))


def top_drivers(
    fact: DataFrame, dim_driver: DataFrame, min_deliveries: int = 3, k: int = 10
) -> DataFrame:
    """Best drivers by rating, then average tip, among those with enough deliveries.

    Groups are (driver_name, driver_rating) from the dimension, so drivers
    sharing both share a row.
    """
    per_key = delivered(fact).groupBy("driver_id").agg(*_driver_measures())
    joined = join_dimension(
        per_key, dim_driver.select("driver_id", "driver_name", "driver_rating"), "driver_id"
    )
    return _drivers_rollup(joined, min_deliveries, k)


def top_drivers_one_pass(obt: DataFrame, min_deliveries: int = 3, k: int = 10) -> DataFrame:
    per_key = _with_latest(
        obt, ["driver_id"], _driver_measures(F.col("order_status_id") == 1), D.DRIVER_ATTRS
    )
    return _drivers_rollup(_known(per_key, "driver_id").where(F.col("n") > 0), min_deliveries, k)


# --- cuisine by city ---------------------------------------------------------

def _city_measures(when: Column | None = None) -> list[Column]:
    total = F.col("total_amount") if when is None else F.when(when, F.col("total_amount"))
    return [_rows(when), F.sum(units(total)).alias("total_s"), *_measure("rating", "rating", 2, when)]


def _city_rollup(joined: DataFrame) -> DataFrame:
    out = joined.groupBy("city", "cuisine_type").agg(
        F.sum("n").alias("orders"), F.sum("total_s").alias("total_s"), *_regroup("rating")
    )
    return out.select(
        "city", "cuisine_type", "orders",
        units_to_double(F.col("total_s")).alias("revenue"),
        _avg("rating", 2, 2).alias("avg_rating"),
    ).orderBy(_asc("city"), _desc("revenue"), _asc("cuisine_type"))


def cuisine_by_city(
    fact: DataFrame, dim_restaurant: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """Delivered orders, revenue and rating by current city and cuisine."""
    per_key = delivered(fact).groupBy("restaurant_id", "zone_id").agg(*_city_measures())
    joined = join_current(
        join_dimension(per_key, dim_restaurant.select("restaurant_id", "cuisine_type"),
                       "restaurant_id"),
        dim_location.select("zone_id", "city", "is_current"),
        "zone_id",
    )
    return _city_rollup(joined)


def cuisine_by_city_one_pass(obt: DataFrame) -> DataFrame:
    """As :func:`cuisine_by_city`, with both dimensions from the same single aggregate.

    One pass groups by (restaurant, zone) and keeps each pair's latest
    restaurant and zone attributes. A restaurant's latest are the greatest over
    its pairs, of which there are no more than zones. Zones have as many pairs
    as restaurants, so those are first summed by zone and cuisine; a zone's
    latest attributes are then the greatest over a row per cuisine.
    """
    rank = D.latest_order()
    pairs = obt.groupBy("restaurant_id", "zone_id").agg(
        *_city_measures(F.col("order_status_id") == 1),
        *_seen(["restaurant_id", "zone_id"]),
        latest_of(D.RESTAURANT_ATTRS, rank).alias("_rest"),
        latest_of(LOCATION_ATTRS, rank).alias("_zone"),
    )
    by_cuisine = (
        pairs.withColumn("_rest", F.max("_rest").over(Window.partitionBy("restaurant_id")))
        # Orders without a restaurant are not reported, but still tell of their zone.
        .groupBy("zone_id", F.col("_rest.cuisine_type").alias("cuisine_type"),
                 (F.col("_seen_restaurant_id") > 0).alias("_has_restaurant"))
        .agg(F.sum("n").alias("n"), F.sum("total_s").alias("total_s"), *_regroup("rating"),
             F.sum("_seen_zone_id").alias("_seen_zone_id"), F.max("_zone").alias("_zone"))
    )
    joined = by_cuisine.withColumn(
        "city", F.max("_zone").over(Window.partitionBy("zone_id"))["city"]
    )
    return _city_rollup(_known(joined, "zone_id").where("_has_restaurant AND n > 0"))


# --- reports over the fact alone ---------------------------------------------

def hourly_pattern(fact: DataFrame) -> DataFrame:
    """Orders, average order value and delivery time by hour placed; NULL hour for bad times."""
    out = fact.groupBy(order_hour(F.col("order_timestamp")).alias("order_hour")).agg(
        F.count(F.lit(1)).alias("order_count"),
        *_measure("total", "total_amount", 2),
        *_measure("deliv", "delivery_time_minutes", 0),
    )
    return out.select(
        "order_hour", "order_count",
        _avg("total", 2, 2).alias("avg_order_value"),
        _avg("deliv", 0, 1).alias("avg_delivery_min"),
    ).orderBy(_asc("order_hour"))


def discount_band(discount: Column) -> Column:
    """Discount size band. Exactly 5 is Medium, exactly 10 and NULL are Large."""
    return (
        F.when(discount == 0, "No discount")
        .when(discount < 5, "Small (under $5)")
        .when(discount < 10, "Medium ($5-$10)")
        .otherwise("Large ($10+)")
    )


def discount_impact(fact: DataFrame) -> DataFrame:
    """Orders and average food cost, total and tip by discount band."""
    out = fact.groupBy(discount_band(F.col("discount")).alias("discount_category")).agg(
        F.count(F.lit(1)).alias("order_count"),
        *_measure("food", "food_cost", 2),
        *_measure("total", "total_amount", 2),
        *_measure("tip", "tip_amount", 2),
    )
    return out.select(
        "discount_category", "order_count",
        _avg("food", 2, 2).alias("avg_food_cost"),
        _avg("total", 2, 2).alias("avg_total"),
        _avg("tip", 2, 2).alias("avg_tip"),
    ).orderBy(_desc("avg_total"), _asc("discount_category"))


# --- customers over time -----------------------------------------------------

def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in later months.

    ``orders`` has one row per order. Those without a customer or a valid time
    are left out. One row per cohort and month with an order of one of its
    customers; each customer counts once a month.
    """
    month = F.trunc(parse_order_time(F.col("order_timestamp")).cast("date"), "month")
    active = orders.select("customer_id", month.alias("month")).where(
        "customer_id IS NOT NULL AND month IS NOT NULL"
    )
    # A customer's months are few, however many orders they place.
    months = active.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    each = months.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    later = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    )
    counted = each.groupBy("cohort_month", later.alias("months_later")).agg(
        F.count("*").alias("active_customers")
    )
    first = F.when(F.col("months_later") == 0, F.col("active_customers"))
    size = F.max(first).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "active_customers",
        percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )
