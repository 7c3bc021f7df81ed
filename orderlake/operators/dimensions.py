"""The star schema: Type 1 dimensions, the Type 2 zone dimension and the order fact.

Type 1 dimensions keep, per key, the attributes of the latest order: the row
with the latest valid order time, then the greatest ``order_id``, then the
greatest attribute values in column order, NULL losing at each step. This is
deterministic, unlike ``dropDuplicates``, and runs as a partial aggregate.

The Type 2 zone dimension is kept without ``MERGE``: current versions are
full-outer-joined to a snapshot holding one row per zone, and the result is
unioned with the closed history.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.times import as_utc, parse_order_time
from orderlake.operators.relational import latest_per_key
from orderlake.schemas import DIM_LOCATION_SCHEMA, FACT_COLUMNS, LOCATION_ATTRS


# Attributes of each Type 1 dimension, in column order (the order breaks ties).
CUSTOMER_ATTRS = ["customer_name", "customer_email", "customer_phone"]
DRIVER_ATTRS = ["driver_name", "driver_rating", "driver_phone"]
RESTAURANT_ATTRS = ["restaurant_name", "cuisine_id", "cuisine_type", "avg_prep_time_min"]
PAYMENT_ATTRS = ["payment_method", "is_digital"]
STATUS_ATTRS = ["order_status", "is_completed"]

# Columns of the enriched orders that the fact and the dimensions are made from.
GOLD_INPUTS = list(dict.fromkeys([
    *FACT_COLUMNS, "order_timestamp", "customer_id", "driver_id", "restaurant_id",
    "payment_method_id", "order_status_id", "cancellation_reason", "zone_id", *CUSTOMER_ATTRS,
    *DRIVER_ATTRS, *RESTAURANT_ATTRS, *PAYMENT_ATTRS, *STATUS_ATTRS, *LOCATION_ATTRS,
]))


def latest_order() -> list[Column]:
    """Ranking of enriched rows for "latest": valid order time, then order id."""
    return [parse_order_time(F.col("order_timestamp")), F.col("order_id")]


def scd1(obt: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """Type 1 dimension over the enriched orders: one row per distinct key."""
    return latest_per_key(obt, keys, attrs, latest_order())


def dim_customer(obt: DataFrame) -> DataFrame:
    return scd1(obt, ["customer_id"], CUSTOMER_ATTRS)


def dim_driver(obt: DataFrame) -> DataFrame:
    return scd1(obt, ["driver_id"], DRIVER_ATTRS)


def dim_restaurant(obt: DataFrame) -> DataFrame:
    """Every restaurant seen in orders; unknown ids get NULL name and prep time."""
    return scd1(obt, ["restaurant_id"], RESTAURANT_ATTRS)


def dim_payment(obt: DataFrame) -> DataFrame:
    return scd1(obt, ["payment_method_id"], PAYMENT_ATTRS)


def dim_order_status(obt: DataFrame) -> DataFrame:
    """One row per (status key, reason text) pair seen."""
    out = scd1(obt, ["order_status_id", "cancellation_reason"], STATUS_ATTRS)
    return out.select("order_status_id", "cancellation_reason", *STATUS_ATTRS)


def zones_seen(obt: DataFrame) -> DataFrame:
    """One row per zone seen in orders (NULL included) with its latest attributes."""
    return scd1(obt, ["zone_id"], LOCATION_ATTRS)


def _instant(as_of: datetime | Column) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


def open_versions(zones: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Zones as current versions valid from ``as_of``."""
    return zones.select(
        "zone_id", *LOCATION_ATTRS,
        _instant(as_of).alias("effective_from"),
        F.lit(None).cast("timestamp").alias("effective_to"),
        F.lit(True).alias("is_current"),
    )


def dim_location(obt: DataFrame, as_of: datetime | Column) -> DataFrame:
    """First load of the Type 2 zone dimension: one current version per zone seen."""
    return open_versions(zones_seen(obt), as_of)


def latest_snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """One row per zone of a load: a repeated zone keeps its greatest attributes, NULL last."""
    return latest_per_key(snapshot, ["zone_id"], LOCATION_ATTRS, [])


def _differs(a: Column, b: Column, null_safe: bool) -> Column:
    if null_safe:
        return ~a.eqNullSafe(b)
    return F.coalesce(a != b, F.lit(False))


def scd2_merge(
    dim: DataFrame,
    snapshot: DataFrame,
    as_of: datetime | Column,
    tracked: tuple[str, ...] = ("region", "zone_name"),
    compat: bool = False,
) -> DataFrame:
    """Merge one zone snapshot (one row per zone) into a Type 2 dimension.

    A current version whose ``tracked`` values differ from the snapshot's is
    closed at ``as_of`` and a new current version opens with the snapshot's
    values in the same merge; zones with no current version open one; zones
    absent from the snapshot stay current; changes to untracked columns alone
    change nothing. Keys and values compare NULL-safely, so a change to or
    from NULL counts and a NULL zone is one key.

    ``compat=True`` keeps the older merge rules: a changed version is closed
    but its successor opens only at the next merge that contains the zone,
    and comparisons use plain equality, so changes to or from NULL are missed
    and a NULL zone never matches (it opens again at every merge).
    """
    ts = _instant(as_of)
    history = dim.where(~F.col("is_current"))
    cur = dim.where(F.col("is_current")).withColumn("_o", F.lit(True)).alias("o")
    src = snapshot.select("zone_id", *LOCATION_ATTRS).withColumn("_n", F.lit(True)).alias("n")

    o_key, n_key = F.col("o.zone_id"), F.col("n.zone_id")
    match = n_key == o_key if compat else o_key.eqNullSafe(n_key)
    joined = cur.join(src, match, "full_outer")

    has_old = F.col("o._o").isNotNull()
    has_new = F.col("n._n").isNotNull()
    null_safe = not compat
    changed = F.lit(False)
    for c in tracked:
        changed = changed | _differs(F.col(f"o.{c}"), F.col(f"n.{c}"), null_safe)
    changed = has_old & has_new & changed

    kept_or_closed = F.when(
        has_old,
        F.struct(
            F.col("o.zone_id").alias("zone_id"),
            *[F.col(f"o.{c}").alias(c) for c in LOCATION_ATTRS],
            F.col("o.effective_from").alias("effective_from"),
            F.when(changed, ts).otherwise(F.col("o.effective_to")).alias("effective_to"),
            F.when(changed, F.lit(False)).otherwise(F.col("o.is_current")).alias("is_current"),
        ),
    )
    opens = ~has_old if compat else (~has_old | changed)
    opened = F.when(
        has_new & opens,
        F.struct(
            F.col("n.zone_id").alias("zone_id"),
            *[F.col(f"n.{c}").alias(c) for c in LOCATION_ATTRS],
            ts.alias("effective_from"),
            F.lit(None).cast("timestamp").alias("effective_to"),
            F.lit(True).alias("is_current"),
        ),
    )
    merged = (
        joined.select(F.explode(F.array(kept_or_closed, opened)).alias("_v"))
        .where(F.col("_v").isNotNull())
        .select("_v.*")
    )
    cols = [f.name for f in DIM_LOCATION_SCHEMA.fields]
    return history.select(*cols).unionByName(merged.select(*cols))


def zone_history(
    snapshots: DataFrame, tracked: tuple[str, ...] = ("region", "zone_name"), compat: bool = False
) -> DataFrame:
    """The Type 2 dimension that merging all loads in ``snapshot_at`` order gives, in one pass.

    The rules are those of :func:`scd2_merge`. A zone's history depends on no other
    zone, so each zone's loads (one row per load) are folded into its versions.
    """
    loads = latest_per_key(snapshots, ["snapshot_at", "zone_id"], LOCATION_ATTRS, [])
    per_zone = loads.groupBy("zone_id").agg(
        F.array_sort(F.collect_list(F.struct("snapshot_at", *LOCATION_ATTRS))).alias("loads")
    )
    version = "struct<" + ",".join(
        f"{f.name}:{f.dataType.simpleString()}" for f in DIM_LOCATION_SCHEMA.fields if f.name != "zone_id"
    ) + ">"

    def opened(load: Column) -> Column:
        return F.struct(*[load[c].alias(c) for c in LOCATION_ATTRS], load["snapshot_at"].alias("effective_from"),
                        F.lit(None).cast("timestamp").alias("effective_to"), F.lit(True).alias("is_current"))

    def merge(state: Column, load: Column) -> Column:
        current = state["current"]
        changed = reduce(Column.__or__, [_differs(current[c], load[c], not compat) for c in tracked])
        closed = current.withField("effective_to", load["snapshot_at"]).withField("is_current", F.lit(False))
        following = F.lit(None).cast(version) if compat else opened(load)
        return (
            F.when(current.isNull(), F.struct(state["past"].alias("past"), opened(load).alias("current")))
            .when(changed, F.struct(F.concat(state["past"], F.array(closed)).alias("past"), following.alias("current")))
            .otherwise(state)
        )

    nothing = F.struct(F.array().cast(f"array<{version}>").alias("past"), F.lit(None).cast(version).alias("current"))
    versions = F.aggregate("loads", nothing, merge, lambda s: F.array_compact(F.concat(s["past"], F.array(s["current"]))))
    if compat:  # a NULL zone never matches, so every load opens it again
        versions = F.when(F.col("zone_id").isNull(), F.transform("loads", opened)).otherwise(versions)
    return per_zone.select("zone_id", F.inline(versions))


def fact_orders(obt: DataFrame) -> DataFrame:
    """The 20-column order fact: one row per enriched row, values unchanged."""
    return obt.select(*FACT_COLUMNS)


def orders_with_zone_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the zone version that was valid when it was placed.

    ``history`` is a Type 2 zone dimension. A version holds from
    ``effective_from`` until just before ``effective_to``; order times are read
    as UTC. Orders without a valid time, a known zone or a version at that time
    keep NULLs. The history is small, so the orders aren't shuffled.
    """
    version = ["zone_name", "city", "state", "region", "effective_from", "effective_to", "is_current"]
    orders = fact.withColumn("_placed", as_utc(parse_order_time(F.col("order_timestamp"))))
    versions = history.select(F.col("zone_id").alias("_zone"), *version)
    valid = (
        (F.col("zone_id") == F.col("_zone"))
        & (F.col("_placed") >= F.col("effective_from"))
        & (F.col("effective_to").isNull() | (F.col("_placed") < F.col("effective_to")))
    )
    return orders.join(versions, valid, "left").select(*fact.columns, *version)
