"""Data-quality checks across the layers.

The fact checks return ``(check_result, bad_rows)`` and no row at all on a
pass. The validations return ``(check, bad_rows, passed)`` rows, one per rule,
and :func:`quality_summary` folds everything into one row per check. Checks
over the same table are fused into one aggregate, so each table is scanned
once per report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.relational import orphans, row_counts, top_k
from orderlake.schemas import LOOKUP_SCHEMAS, REQUIRED_ORDER_FIELDS

FACT_CHECK_LABELS = {
    "null_order_id": "FAIL: null order_id in fact_orders",
    "orphan_restaurant_id": "FAIL: orphan restaurant_id",
    "negative_total_amount": "FAIL: negative total_amount",
    "unreasonable_delivery_time": "FAIL: unreasonable delivery_time",
    "invalid_rating": "FAIL: invalid rating",
}
SINGLE_CURRENT_LABEL = "FAIL: multiple current rows in dim_location"
DUPLICATE_LABEL = "FAIL: duplicate order_id"


def _fail_if_any(df: DataFrame, label: str, bad: Column) -> DataFrame:
    counted = df.agg(F.count_if(F.coalesce(bad, F.lit(False))).alias("bad_rows"))
    return counted.where(F.col("bad_rows") > 0).select(
        F.lit(label).alias("check_result"), "bad_rows"
    )


def null_order_id(fact: DataFrame) -> Column:
    return F.col("order_id").isNull()


def negative_total(fact: DataFrame) -> Column:
    return F.col("total_amount") < 0


def unreasonable_delivery_time(fact: DataFrame) -> Column:
    m = F.col("delivery_time_minutes")
    return (m < 1) | (m > 180)


def invalid_rating(fact: DataFrame) -> Column:
    r = F.col("rating")
    return r.isNotNull() & ((r < 1) | (r > 5))


def check_null_order_id(fact: DataFrame) -> DataFrame:
    return _fail_if_any(fact, FACT_CHECK_LABELS["null_order_id"], null_order_id(fact))


def check_negative_total(fact: DataFrame) -> DataFrame:
    return _fail_if_any(fact, FACT_CHECK_LABELS["negative_total_amount"], negative_total(fact))


def check_delivery_time(fact: DataFrame) -> DataFrame:
    return _fail_if_any(
        fact, FACT_CHECK_LABELS["unreasonable_delivery_time"], unreasonable_delivery_time(fact)
    )


def check_rating_range(fact: DataFrame) -> DataFrame:
    return _fail_if_any(fact, FACT_CHECK_LABELS["invalid_rating"], invalid_rating(fact))


def check_orphan_restaurant(fact: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Fact rows with no equal ``restaurant_id`` in the dimension (NULL counts).

    The fact is reduced to one count per key before the anti join.
    """
    per_key = fact.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n"))
    missing = orphans(per_key, dim_restaurant, "restaurant_id")
    counted = missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("bad_rows"))
    return counted.where(F.col("bad_rows") > 0).select(
        F.lit(FACT_CHECK_LABELS["orphan_restaurant_id"]).alias("check_result"), "bad_rows"
    )


def check_orphan_restaurant_one_pass(obt: DataFrame) -> DataFrame:
    """As :func:`check_orphan_restaurant` with the dimension built from ``obt`` itself.

    That dimension holds every non-NULL ``restaurant_id`` of the rows, so the
    orphans are the rows of the NULL-key group of one per-key count (the key
    is tested through a count, so the filter is not pushed into the scan).
    """
    per_key = obt.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("restaurant_id").alias("_seen")
    )
    missing = per_key.where(F.col("_seen") == 0)
    counted = missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("bad_rows"))
    return counted.where(F.col("bad_rows") > 0).select(
        F.lit(FACT_CHECK_LABELS["orphan_restaurant_id"]).alias("check_result"), "bad_rows"
    )


def check_single_current_zone(dim_location: DataFrame) -> DataFrame:
    """Zones (NULL as one) with more than one current version."""
    return (
        dim_location.where(F.col("is_current"))
        .groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("current_count"))
        .where(F.col("current_count") > 1)
        .select(F.lit(SINGLE_CURRENT_LABEL).alias("check_result"), "zone_id", "current_count")
    )


def check_duplicate_order_id(fact: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` order ids (exact, NULL as one) occurring more than once, most repeated first."""
    return top_k(
        fact.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("duplicates"))
        .where(F.col("duplicates") > 1)
        .select(F.lit(DUPLICATE_LABEL).alias("check_result"), "order_id", "duplicates"),
        k, F.col("duplicates").desc(), F.col("order_id").asc_nulls_first(),
    )


def _check_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """``(check, bad_rows)`` rows with ``passed``, in the given check order."""
    pos = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("check"))
    return rows.select(
        "check", F.col("bad_rows").cast("long").alias("bad_rows"),
        (F.col("bad_rows") == 0).alias("passed"),
    ).orderBy(pos)


def _unpivot(counts: DataFrame, names: list[str]) -> DataFrame:
    """One-row frame of counts named ``names`` to ``(check, bad_rows)`` rows."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (check, bad_rows)").select(
        "check", F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long").alias("bad_rows")
    )


def validate_order_identity(orders: DataFrame) -> DataFrame:
    """Required fields filled; order_id present, unique (exact) and UUID-shaped."""
    oid = F.col("order_id")
    any_null = F.lit(False)
    for c in REQUIRED_ORDER_FIELDS:
        any_null = any_null | F.col(c).isNull()
    shape_bad = oid.isNotNull() & (
        (F.length(oid) != 36) | (F.length(oid) - F.length(F.regexp_replace(oid, "-", "")) != 4)
    )
    per_id = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(any_null).alias("required_fields"),
        F.count_if(shape_bad).alias("order_id_shape"),
    )
    totals = per_id.agg(
        F.sum("required_fields").alias("required_fields"),
        F.sum(F.when(F.col("order_id").isNull(), F.col("n")).otherwise(0)).alias("order_id_present"),
        F.sum(F.when(F.col("order_id").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0))
        .alias("order_id_unique"),
        F.sum("order_id_shape").alias("order_id_shape"),
    )
    names = ["required_fields", "order_id_present", "order_id_unique", "order_id_shape"]
    return _check_rows(_unpivot(totals, names), names)


def validate_order_references(orders: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Restaurant, zone and payment keys NULL or absent from their lookups."""
    refs = [
        ("restaurant_known", "restaurant_id", "map_restaurants"),
        ("zone_known", "zone_id", "map_delivery_zones"),
        ("payment_known", "payment_method_id", "map_payment_methods"),
    ]
    # Count orders per key combination first (a map-side partial aggregate),
    # so the joins meet one row per combination, not one per order.
    out = orders.groupBy(*[key for _, key, _ in refs]).agg(F.count(F.lit(1)).alias("_n"))
    for check, key, table in refs:
        known = lookups[table].select(key).distinct().withColumn(f"_{check}", F.lit(True))
        out = out.join(known, key, "left")
    totals = out.agg(*[
        F.sum(F.when(F.col(f"_{c}").isNull(), F.col("_n")).otherwise(0)).alias(c)
        for c, _, _ in refs
    ])
    names = [c for c, _, _ in refs]
    return _check_rows(_unpivot(totals, names), names)


DEFAULT_RANGES: dict[str, tuple[float | None, float | None, bool]] = {
    # field: (low, high, low is exclusive)
    "total_amount": (0.0, None, True),
    "food_cost": (0.0, None, True),
    "delivery_fee": (0.0, None, True),
    "driver_rating": (3.5, 5.0, False),
    "item_count": (1, 6, False),
    "delivery_time_minutes": (8, 40, False),
    "delivery_latitude": (25.0, 48.0, False),
    "delivery_longitude": (-122.0, -73.0, False),
}


def validate_order_ranges(
    orders: DataFrame, bounds: Mapping[str, tuple[float | None, float | None, bool]] = DEFAULT_RANGES
) -> DataFrame:
    """Rows outside each field's range; bounds inclusive unless marked, NULLs not counted."""
    aggs = []
    for field, (low, high, low_open) in bounds.items():
        c = F.col(field)
        bad = F.lit(False)
        if low is not None:
            bad = bad | ((c <= low) if low_open else (c < low))
        if high is not None:
            bad = bad | (c > high)
        aggs.append(F.count_if(c.isNotNull() & bad).alias(field))
    names = list(bounds)
    return _check_rows(_unpivot(orders.agg(*aggs), names), names)


def validate_status_reason(
    orders: DataFrame,
    cancelled: int = 2,
    delivered: int = 1,
    reasons: tuple[int, ...] = (1, 2, 3),
    no_reason: int = 4,
) -> DataFrame:
    """Cancelled orders carry one of ``reasons``; delivered orders carry ``no_reason``.

    A NULL reason is bad in both; other statuses are not checked.
    """
    status, reason = F.col("order_status_id"), F.col("cancellation_reason_id")
    totals = orders.agg(
        F.count_if((status == cancelled) & ~F.coalesce(reason.isin(*reasons), F.lit(False)))
        .alias("cancelled_has_reason"),
        F.count_if((status == delivered) & ~F.coalesce(reason == no_reason, F.lit(False)))
        .alias("delivered_has_no_reason"),
    )
    names = ["cancelled_has_reason", "delivered_has_no_reason"]
    return _check_rows(_unpivot(totals, names), names)


def validate_cancellation_rate(orders: DataFrame, low: float = 0.05, high: float = 0.18) -> DataFrame:
    """Share of cancelled rows (status 2) over all rows, strictly between ``low`` and ``high``."""
    rate = F.try_divide(
        F.count_if(F.col("order_status_id") == 2).cast("double"), F.count(F.lit(1)).cast("double")
    )
    return orders.agg(rate.alias("rate")).select(
        F.lit("cancellation_rate").alias("check"), "rate",
        F.coalesce((F.col("rate") > low) & (F.col("rate") < high), F.lit(False)).alias("passed"),
    )


def validate_lookups(
    lookups: Mapping[str, DataFrame], expected_sizes: Mapping[str, int] | None = None
) -> DataFrame:
    """Per lookup: required columns filled, unique first-column key, known cuisine, size.

    For ``map_cancellation_reasons`` only the key is required, since the
    no-reason key has no text.
    """
    parts = []
    for table, schema in LOOKUP_SCHEMAS.items():
        df = lookups[table]
        key = schema.fields[0].name
        required = [key] if table == "map_cancellation_reasons" else schema.fieldNames()
        any_null = F.lit(False)
        for c in required:
            any_null = any_null | F.col(c).isNull()
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.count_if(any_null).alias("nulls"))
        totals = per_key.agg(
            F.sum("nulls").alias("required"),
            F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("unique_key"),
            F.sum("n").alias("_rows"),
        )
        names = ["required", "unique_key"]
        if expected_sizes and table in expected_sizes:
            totals = totals.withColumn(
                "size", F.abs(F.coalesce(F.col("_rows"), F.lit(0)) - F.lit(expected_sizes[table]))
            )
            names.append("size")
        rows = _unpivot(totals, names)
        if table == "map_restaurants":
            unknown = orphans(df.select("cuisine_id"), lookups["map_cuisines"], "cuisine_id")
            rows = _union([rows, _one("known_cuisine", unknown, F.count(F.lit(1)))])
        parts.append(rows.select(F.lit(table).alias("table_name"), "check", "bad_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "check", "bad_rows", (F.col("bad_rows") == 0).alias("passed")
    )


ORDER_KEY_LOOKUPS = [
    ("map_restaurants", "restaurant_id"),
    ("map_cuisines", "cuisine_id"),
    ("map_payment_methods", "payment_method_id"),
    ("map_order_statuses", "order_status_id"),
    ("map_delivery_zones", "zone_id"),
    ("map_cancellation_reasons", "cancellation_reason_id"),
]


def orphan_order_keys(orders: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Every order key value (NULL included) with no equal key in its lookup, with its order count.

    One scan: each order is unpivoted into six (lookup, key) pairs, which are
    counted with a map-side partial aggregate before anything is shuffled,
    then anti-joined to the union of lookup keys.
    """
    pairs = ", ".join(f"'{t}', `{k}`" for t, k in ORDER_KEY_LOOKUPS)
    used = (
        orders.selectExpr(f"stack({len(ORDER_KEY_LOOKUPS)}, {pairs}) AS (lookup, key_value)")
        .groupBy("lookup", "key_value")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    known = None
    for table, key in ORDER_KEY_LOOKUPS:
        keys = lookups[table].select(F.lit(table).alias("lookup"), F.col(key).alias("key_value"))
        known = keys if known is None else known.unionByName(keys)
    missing = used.join(known.distinct(), ["lookup", "key_value"], "left_anti")
    return missing.select("lookup", "key_value", "order_count").orderBy(
        "lookup", F.col("key_value").asc_nulls_first()
    )


SUMMARY_CHECKS = [
    "null_order_id",
    "orphan_restaurant_id",
    "negative_total_amount",
    "unreasonable_delivery_time",
    "invalid_rating",
    "single_current_zone",
    "duplicate_order_id",
    "staged_covers_bulk",
    "dimensions_not_empty",
]


def _one(label: str, df: DataFrame, value: Column) -> DataFrame:
    """A one-row ``(check, bad_rows)`` frame: ``value`` aggregated over ``df``."""
    return df.agg(F.coalesce(value, F.lit(0)).cast("long").alias("bad_rows")).select(
        F.lit(label).alias("check"), "bad_rows"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_summary(
    fact: DataFrame,
    dims: Mapping[str, DataFrame],
    staged: DataFrame,
    bulk: DataFrame,
) -> DataFrame:
    """One row per check with its bad-row count and ``passed = bad_rows == 0``.

    Asserts what the individual checks intend: every zone has exactly one
    current version, no order id repeats, staging holds at least the bulk
    history, and no dimension is empty. ``dims`` maps the six dimension
    names to their tables.
    """
    # One pass over the fact: per restaurant, the row-level checks and the
    # row count (for the orphan check).
    row_checks = ["null_order_id", "negative_total_amount", "unreasonable_delivery_time",
                  "invalid_rating"]
    per_rest = fact.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(null_order_id(fact)).alias("null_order_id"),
        F.count_if(negative_total(fact)).alias("negative_total_amount"),
        F.count_if(unreasonable_delivery_time(fact)).alias("unreasonable_delivery_time"),
        F.count_if(invalid_rating(fact)).alias("invalid_rating"),
    )
    fact_rows = _unpivot(per_rest.agg(*[F.sum(c).alias(c) for c in row_checks]), row_checks)
    orphan = _one(
        "orphan_restaurant_id", orphans(per_rest, dims["dim_restaurant"], "restaurant_id"),
        F.sum("n"),
    )
    per_zone = dims["dim_location"].groupBy("zone_id").agg(
        F.count_if(F.col("is_current")).alias("c")
    )
    zones = _one("single_current_zone", per_zone, F.count_if(F.col("c") != 1))
    per_id = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("c"))
    dupes = _one("duplicate_order_id", per_id, F.count_if(F.col("c") > 1))
    layer = row_counts(fact.sparkSession, {"staged": staged, "bulk": bulk})
    covers = _one(
        "staged_covers_bulk", layer,
        F.when(
            F.sum(F.when(F.col("table_name") == "staged", F.col("row_count")))
            < F.sum(F.when(F.col("table_name") == "bulk", F.col("row_count"))),
            1,
        ).otherwise(0),
    )
    dim_rows = row_counts(fact.sparkSession, dict(dims))
    empty = _one("dimensions_not_empty", dim_rows, F.count_if(F.col("row_count") == 0))
    rows = _union([fact_rows, orphan, zones, dupes, covers, empty])
    return _check_rows(rows, SUMMARY_CHECKS)
