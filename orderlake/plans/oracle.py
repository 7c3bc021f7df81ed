"""SQL for DuckDB: an independent statement of what each query returns.

The SQL runs over the datasets registered as views under their own names
(``order_messages``, ``bulk_orders``, the six ``map_*`` lookups and
``zone_snapshots``). It is written the plain way (join first, then
aggregate; window functions for "latest row per key"; the Type 2 history in
closed form) so that it checks the Spark plans rather than restating them.
Averages and shares use exact integer arithmetic with half-away-from-zero
rounding, as the reports do.
"""

from __future__ import annotations

from pyspark.sql import types as T

from orderlake.schemas import (
    FACT_COLUMNS,
    LOOKUP_SCHEMAS,
    ORDER_COLUMNS,
    ORDER_FIELDS,
    REQUIRED_ORDER_FIELDS,
)

_COLS = ", ".join(ORDER_COLUMNS)


def _field(name: str, dtype: T.DataType) -> str:
    path = f"'$.{name}'"
    kind = f"json_type(doc, {path})"
    if isinstance(dtype, T.LongType):
        value = f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, {path}) AS BIGINT) END"
    elif isinstance(dtype, T.DoubleType):
        value = (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                 f"THEN CAST(json_extract(doc, {path}) AS DOUBLE) END")
    else:
        value = (f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(doc, {path}) "
                 f"WHEN {kind} <> 'NULL' THEN CAST(json_extract(doc, {path}) AS VARCHAR) END")
    return f"{value} AS {name}"


def _placed_at(col: str) -> str:
    """Valid order time as a TIMESTAMP, else NULL."""
    shape = r"'\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?'"
    return (f"CASE WHEN regexp_full_match({col}, {shape}) "
            f"THEN TRY_CAST(replace(rtrim({col}, 'Z'), 'T', ' ') AS TIMESTAMP) END")


def _units(col: str, scale: int = 2) -> str:
    return f"CAST(round({col} * {10 ** scale}) AS BIGINT)"


def _ratio(num: str, den: str, places: int) -> str:
    """``num / den`` (whole numbers) rounded half away from zero to ``places`` decimals."""
    n = f"CAST({num} AS HUGEINT) * {10 ** places}"
    d = f"CAST({den} AS HUGEINT)"
    return (f"CASE WHEN {d} > 0 THEN CAST(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) AS DOUBLE)"
            f" / {float(10 ** places)} END")


def _avg(col: str, scale: int, places: int) -> str:
    """Aggregate: exact average of ``col`` (``scale`` decimals) rounded to ``places``."""
    return _ratio(f"SUM({_units(col, scale)})", f"COUNT({col}) * {10 ** scale}", places)


def _sum2(col: str) -> str:
    return f"CAST(SUM({_units(col)}) AS DOUBLE) / 100.0"


def _pct(part: str, whole: str) -> str:
    return _ratio(f"100 * {part}", whole, 1)


PARSED_MESSAGES = f"""
SELECT {", ".join(_field(n, t) for n, t in ORDER_FIELDS)}
FROM (
    SELECT CASE WHEN json_valid(raw) THEN CASE WHEN json_type(raw) = 'OBJECT' THEN raw END END AS doc
    FROM (SELECT TRY(decode(value)) AS raw FROM order_messages)
)
"""

STAGED_ORDERS = f"""
SELECT * FROM parsed_messages
UNION ALL
SELECT {_COLS} FROM bulk_orders
"""

ORDER_OBT = """
SELECT s.*, r.restaurant_name, r.avg_prep_time_min, c.cuisine_type, p.payment_method,
       p.is_digital, st.order_status, st.is_completed, z.zone_name, z.city, z.state, z.region,
       cr.cancellation_reason
FROM staged_orders s
LEFT JOIN map_restaurants r ON s.restaurant_id = r.restaurant_id
LEFT JOIN map_cuisines c ON s.cuisine_id = c.cuisine_id
LEFT JOIN map_payment_methods p ON s.payment_method_id = p.payment_method_id
LEFT JOIN map_order_statuses st ON s.order_status_id = st.order_status_id
LEFT JOIN map_delivery_zones z ON s.zone_id = z.zone_id
LEFT JOIN map_cancellation_reasons cr ON s.cancellation_reason_id = cr.cancellation_reason_id
"""

OBT_TIMED = f"SELECT *, {_placed_at('order_timestamp')} AS placed_at FROM order_obt"

FACT = f"SELECT {', '.join(FACT_COLUMNS)} FROM order_obt"


def _latest(keys: list[str], attrs: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["placed_at", "order_id", *attrs])
    return (f"SELECT {', '.join(keys + attrs)} FROM obt_timed "
            f"QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) = 1")


DIM_CUSTOMER = _latest(["customer_id"], ["customer_name", "customer_email", "customer_phone"])
DIM_DRIVER = _latest(["driver_id"], ["driver_name", "driver_rating", "driver_phone"])
DIM_RESTAURANT = _latest(
    ["restaurant_id"], ["restaurant_name", "cuisine_id", "cuisine_type", "avg_prep_time_min"]
)
DIM_PAYMENT = _latest(["payment_method_id"], ["payment_method", "is_digital"])
DIM_ORDER_STATUS = _latest(["order_status_id", "cancellation_reason"], ["order_status", "is_completed"])
LOAD_TIME = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
ZONES_SEEN = _latest(["zone_id"], ["zone_name", "city", "state", "region"])
DIM_LOCATION = f"""
SELECT zone_id, zone_name, city, state, region, {LOAD_TIME} AS effective_from,
       CAST(NULL AS TIMESTAMPTZ) AS effective_to, true AS is_current
FROM zones_seen
"""

# Type 2 history in closed form. Per zone, over the loads that contain it in
# time order, a version opens at the first load and wherever zone_name or
# region differ NULL-safely from the previous load's; it lasts until the next
# version opens.
ZONE_LOADS = """
SELECT snapshot_at, zone_id, zone_name, city, state, region FROM zone_snapshots
QUALIFY row_number() OVER (
    PARTITION BY snapshot_at, zone_id
    ORDER BY zone_name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
             region DESC NULLS LAST) = 1
"""

ZONE_HISTORY = """
SELECT zone_id, zone_name, city, state, region, snapshot_at AS effective_from,
       lead(snapshot_at) OVER w AS effective_to, lead(snapshot_at) OVER w IS NULL AS is_current
FROM (
    SELECT *, lag(zone_name) OVER p AS prev_name, lag(region) OVER p AS prev_region,
           row_number() OVER p AS nth
    FROM zone_loads
    WINDOW p AS (PARTITION BY zone_id ORDER BY snapshot_at)
)
WHERE nth = 1 OR prev_name IS DISTINCT FROM zone_name OR prev_region IS DISTINCT FROM region
WINDOW w AS (PARTITION BY zone_id ORDER BY snapshot_at)
"""

# Layers each query may build on, in dependency order.
_LAYERS = [
    ("parsed_messages", PARSED_MESSAGES),
    ("staged_orders", STAGED_ORDERS),
    ("order_obt", ORDER_OBT),
    ("obt_timed", OBT_TIMED),
    ("fact", FACT),
    ("dim_customer", DIM_CUSTOMER),
    ("dim_driver", DIM_DRIVER),
    ("dim_restaurant", DIM_RESTAURANT),
    ("dim_payment", DIM_PAYMENT),
    ("dim_order_status", DIM_ORDER_STATUS),
    ("zones_seen", ZONES_SEEN),
    ("dim_location", DIM_LOCATION),
]

_DIMS = ["dim_customer", "dim_driver", "dim_restaurant", "dim_payment", "dim_location",
         "dim_order_status"]


def _with(body: str) -> str:
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in _LAYERS)
    return f"WITH {ctes}\n{body}"


def _counts(label_col: str, count_col: str, pairs: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{label}' AS {label_col}, COUNT(*) AS {count_col} FROM {table}"
        for label, table in pairs
    )


def _fail(label: str, cond: str) -> str:
    return (f"SELECT '{label}' AS check_result, COUNT(*) AS bad_rows FROM fact WHERE {cond} "
            f"HAVING COUNT(*) > 0")


REVENUE_BY_RESTAURANT = f"""
SELECT d.restaurant_name, d.cuisine_type, COUNT(*) AS total_orders,
       {_sum2('f.total_amount')} AS total_revenue,
       {_avg('f.total_amount', 2, 2)} AS avg_order_value,
       {_avg('f.tip_amount', 2, 2)} AS avg_tip
FROM fact f JOIN dim_restaurant d ON f.restaurant_id = d.restaurant_id
GROUP BY d.restaurant_name, d.cuisine_type
ORDER BY total_revenue DESC NULLS LAST, restaurant_name NULLS FIRST, cuisine_type NULLS FIRST
"""

DELIVERY_BY_ZONE = f"""
SELECT l.zone_name, l.city, l.region, COUNT(*) AS total_orders,
       {_avg('f.delivery_time_minutes', 0, 1)} AS avg_delivery_min,
       {_avg('f.prep_time_minutes', 0, 1)} AS avg_prep_min,
       {_avg('f.rating', 2, 2)} AS avg_rating
FROM fact f JOIN dim_location l ON f.zone_id = l.zone_id AND l.is_current
WHERE f.rating IS NOT NULL
GROUP BY l.zone_name, l.city, l.region
ORDER BY avg_delivery_min DESC NULLS LAST, zone_name NULLS FIRST, city NULLS FIRST,
         region NULLS FIRST
"""

PAYMENT_MIX = f"""
SELECT payment_method, is_digital, order_count, total_revenue,
       {_pct('order_count', 'SUM(order_count) OVER ()')} AS pct_of_orders
FROM (
    SELECT d.payment_method, d.is_digital, COUNT(*) AS order_count,
           {_sum2('f.total_amount')} AS total_revenue
    FROM fact f JOIN dim_payment d ON f.payment_method_id = d.payment_method_id
    GROUP BY d.payment_method, d.is_digital
)
ORDER BY total_revenue DESC NULLS LAST, payment_method NULLS FIRST, is_digital NULLS FIRST
"""

_BREAKDOWN = f"""
SELECT order_status, cancellation_reason, order_count,
       {_pct('order_count', 'SUM(order_count) OVER ()')} AS pct_of_total
FROM ({{inner}})
ORDER BY order_count DESC, order_status NULLS FIRST, cancellation_reason NULLS FIRST
"""

CANCELLATION_BREAKDOWN = _BREAKDOWN.format(inner="""
    SELECT d.order_status, d.cancellation_reason, COUNT(*) AS order_count
    FROM fact f JOIN dim_order_status d ON f.order_status_id = d.order_status_id
    GROUP BY d.order_status, d.cancellation_reason
""")

CANCELLATION_BREAKDOWN_EXACT = _BREAKDOWN.format(inner="""
    SELECT order_status, cancellation_reason, COUNT(*) AS order_count
    FROM order_obt GROUP BY order_status, cancellation_reason
""")

TOP_DRIVERS = f"""
SELECT d.driver_name, d.driver_rating, COUNT(*) AS deliveries,
       {_avg('f.delivery_time_minutes', 0, 1)} AS avg_delivery_min,
       {_avg('f.tip_amount', 2, 2)} AS avg_tip_received
FROM fact f JOIN dim_driver d ON f.driver_id = d.driver_id
WHERE f.order_status_id = 1
GROUP BY d.driver_name, d.driver_rating
HAVING COUNT(*) >= 3
ORDER BY driver_rating DESC NULLS LAST, avg_tip_received DESC NULLS LAST, driver_name NULLS FIRST
LIMIT 10
"""

CUISINE_BY_CITY = f"""
SELECT l.city, r.cuisine_type, COUNT(*) AS orders, {_sum2('f.total_amount')} AS revenue,
       {_avg('f.rating', 2, 2)} AS avg_rating
FROM fact f
JOIN dim_restaurant r ON f.restaurant_id = r.restaurant_id
JOIN dim_location l ON f.zone_id = l.zone_id AND l.is_current
WHERE f.order_status_id = 1
GROUP BY l.city, r.cuisine_type
ORDER BY city NULLS FIRST, revenue DESC NULLS LAST, cuisine_type NULLS FIRST
"""

HOURLY_PATTERN = f"""
SELECT CAST(hour({_placed_at('order_timestamp')}) AS INTEGER) AS order_hour,
       COUNT(*) AS order_count, {_avg('total_amount', 2, 2)} AS avg_order_value,
       {_avg('delivery_time_minutes', 0, 1)} AS avg_delivery_min
FROM fact GROUP BY 1 ORDER BY order_hour NULLS FIRST
"""

DISCOUNT_IMPACT = f"""
SELECT discount_category, COUNT(*) AS order_count, {_avg('food_cost', 2, 2)} AS avg_food_cost,
       {_avg('total_amount', 2, 2)} AS avg_total, {_avg('tip_amount', 2, 2)} AS avg_tip
FROM (
    SELECT *, CASE WHEN discount = 0 THEN 'No discount'
                   WHEN discount < 5 THEN 'Small (under $5)'
                   WHEN discount < 10 THEN 'Medium ($5-$10)'
                   ELSE 'Large ($10+)' END AS discount_category
    FROM fact
)
GROUP BY discount_category
ORDER BY avg_total DESC NULLS LAST, discount_category NULLS FIRST
"""

CHECK_NULL_ORDER_ID = _fail("FAIL: null order_id in fact_orders", "order_id IS NULL")
CHECK_NEGATIVE_TOTAL = _fail("FAIL: negative total_amount", "total_amount < 0")
CHECK_DELIVERY_TIME = _fail(
    "FAIL: unreasonable delivery_time", "delivery_time_minutes < 1 OR delivery_time_minutes > 180"
)
CHECK_RATING_RANGE = _fail(
    "FAIL: invalid rating", "rating IS NOT NULL AND (rating < 1 OR rating > 5)"
)
CHECK_ORPHAN_RESTAURANT = """
SELECT 'FAIL: orphan restaurant_id' AS check_result, COUNT(*) AS bad_rows
FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_restaurant d WHERE d.restaurant_id = f.restaurant_id)
HAVING COUNT(*) > 0
"""
CHECK_DUPLICATE_ORDER_ID = """
SELECT 'FAIL: duplicate order_id' AS check_result, order_id, COUNT(*) AS duplicates
FROM fact GROUP BY order_id HAVING COUNT(*) > 1
ORDER BY duplicates DESC, order_id NULLS FIRST LIMIT 5
"""

LAYER_COUNTS = _counts("layer", "row_count", [
    ("Bronze bulk_orders", "bulk_orders"), ("Silver stg_orders", "staged_orders"),
    ("Silver silver_obt", "order_obt"), ("Gold fact_orders", "fact"),
])

DIMENSION_COUNTS = _counts("dim_table", "rows", [(d, d) for d in _DIMS])

GOLD_COUNTS = _counts("table_name", "row_count", [
    *[(d, d) for d in ["dim_customer", "dim_driver", "dim_restaurant", "dim_payment",
                       "dim_order_status", "dim_location"]],
    ("fact_orders", "fact"),
])

_LOOKUPS = ["map_restaurants", "map_cuisines", "map_payment_methods", "map_order_statuses",
            "map_delivery_zones", "map_cancellation_reasons"]

BRONZE_COUNTS = _counts("table_name", "row_count", [
    ("orders_raw", "order_messages"), ("bulk_orders", "bulk_orders"), *[(t, t) for t in _LOOKUPS]
])

MANIFEST_COUNTS = _counts("table_name", "row_count", [
    *[(t, t) for t in _LOOKUPS], ("bulk_orders", "bulk_orders")
])

QUALITY_SUMMARY = f"""
SELECT check_name AS "check", bad_rows, bad_rows = 0 AS passed FROM (
    SELECT 1 AS pos, 'null_order_id' AS check_name, COUNT(*) FILTER (WHERE order_id IS NULL) AS bad_rows FROM fact
    UNION ALL SELECT 2, 'orphan_restaurant_id', COUNT(*) FROM fact f
        WHERE NOT EXISTS (SELECT 1 FROM dim_restaurant d WHERE d.restaurant_id = f.restaurant_id)
    UNION ALL SELECT 3, 'negative_total_amount', COUNT(*) FILTER (WHERE total_amount < 0) FROM fact
    UNION ALL SELECT 4, 'unreasonable_delivery_time',
        COUNT(*) FILTER (WHERE delivery_time_minutes < 1 OR delivery_time_minutes > 180) FROM fact
    UNION ALL SELECT 5, 'invalid_rating',
        COUNT(*) FILTER (WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)) FROM fact
    UNION ALL SELECT 6, 'single_current_zone', COUNT(*) FROM (
        SELECT zone_id FROM dim_location GROUP BY zone_id
        HAVING COUNT(*) FILTER (WHERE is_current) <> 1)
    UNION ALL SELECT 7, 'duplicate_order_id', COUNT(*) FROM (
        SELECT order_id FROM fact GROUP BY order_id HAVING COUNT(*) > 1)
    UNION ALL SELECT 8, 'staged_covers_bulk',
        CASE WHEN (SELECT COUNT(*) FROM staged_orders) < (SELECT COUNT(*) FROM bulk_orders)
             THEN 1 ELSE 0 END
    UNION ALL SELECT 9, 'dimensions_not_empty', COUNT(*) FILTER (WHERE n = 0) FROM (
        {" UNION ALL ".join(f"SELECT COUNT(*) AS n FROM {d}" for d in _DIMS)})
)
ORDER BY pos
"""

DIM_LOCATION_HISTORY = f"""
, zone_loads AS ({ZONE_LOADS})
SELECT * FROM ({ZONE_HISTORY})
"""

DIM_LOCATION_MERGE = f"""
, zone_loads AS (
    {ZONE_LOADS}
    UNION ALL
    SELECT {LOAD_TIME} AS snapshot_at, zone_id, zone_name, city, state, region FROM zones_seen
)
SELECT * FROM ({ZONE_HISTORY})
"""

# The older merge rules as a walk over each zone's loads in time order: with
# no current version the load opens one; a current version whose zone_name or
# region differ by plain inequality (NULL never differs) is closed, and the
# zone waits for its next load to open again.
ZONE_HISTORY_COMPAT = f"""
WITH RECURSIVE zone_loads AS ({ZONE_LOADS}),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY snapshot_at) AS rn FROM zone_loads
),
walk(zone_id, rn, cur_from, cur_name, cur_city, cur_state, cur_region, closed_from, closed_at) AS (
    SELECT zone_id, rn, snapshot_at, zone_name, city, state, region,
           CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS TIMESTAMPTZ)
    FROM ordered WHERE rn = 1
    UNION ALL
    SELECT w.zone_id, l.rn,
           CASE WHEN w.cur_from IS NULL THEN l.snapshot_at
                WHEN COALESCE(w.cur_region <> l.region OR w.cur_name <> l.zone_name, false) THEN NULL
                ELSE w.cur_from END,
           CASE WHEN w.cur_from IS NULL THEN l.zone_name
                WHEN COALESCE(w.cur_region <> l.region OR w.cur_name <> l.zone_name, false) THEN NULL
                ELSE w.cur_name END,
           CASE WHEN w.cur_from IS NULL THEN l.city
                WHEN COALESCE(w.cur_region <> l.region OR w.cur_name <> l.zone_name, false) THEN NULL
                ELSE w.cur_city END,
           CASE WHEN w.cur_from IS NULL THEN l.state
                WHEN COALESCE(w.cur_region <> l.region OR w.cur_name <> l.zone_name, false) THEN NULL
                ELSE w.cur_state END,
           CASE WHEN w.cur_from IS NULL THEN l.region
                WHEN COALESCE(w.cur_region <> l.region OR w.cur_name <> l.zone_name, false) THEN NULL
                ELSE w.cur_region END,
           CASE WHEN w.cur_from IS NOT NULL
                 AND COALESCE(w.cur_region <> l.region OR w.cur_name <> l.zone_name, false)
                THEN w.cur_from END,
           CASE WHEN w.cur_from IS NOT NULL
                 AND COALESCE(w.cur_region <> l.region OR w.cur_name <> l.zone_name, false)
                THEN l.snapshot_at END
    FROM walk w JOIN ordered l ON l.zone_id = w.zone_id AND l.rn = w.rn + 1
),
versions AS (
    SELECT DISTINCT zone_id, cur_from, cur_name, cur_city, cur_state, cur_region
    FROM walk WHERE cur_from IS NOT NULL
),
closes AS (SELECT zone_id, closed_from, closed_at FROM walk WHERE closed_from IS NOT NULL),
history AS (
    SELECT v.zone_id, v.cur_name AS zone_name, v.cur_city AS city, v.cur_state AS state,
           v.cur_region AS region, v.cur_from AS effective_from, c.closed_at AS effective_to,
           c.closed_at IS NULL AS is_current
    FROM versions v LEFT JOIN closes c ON v.zone_id = c.zone_id AND v.cur_from = c.closed_from
)
"""

DIM_LOCATION_HISTORY_COMPAT = ZONE_HISTORY_COMPAT + "SELECT * FROM history"

CHECK_SINGLE_CURRENT_ZONE = ZONE_HISTORY_COMPAT + """
SELECT 'FAIL: multiple current rows in dim_location' AS check_result, zone_id,
       COUNT(*) AS current_count
FROM history WHERE is_current GROUP BY zone_id HAVING COUNT(*) > 1
"""

VALIDATE_ORDER_IDENTITY = """
SELECT "check", bad_rows, bad_rows = 0 AS passed FROM (
    SELECT 1 AS pos, 'required_fields' AS "check", COUNT(*) FILTER (WHERE {required}) AS bad_rows
    FROM staged_orders
    UNION ALL SELECT 2, 'order_id_present', COUNT(*) FILTER (WHERE order_id IS NULL) FROM staged_orders
    UNION ALL SELECT 3, 'order_id_unique', COALESCE(SUM(n), 0) FROM (
        SELECT COUNT(*) AS n FROM staged_orders WHERE order_id IS NOT NULL
        GROUP BY order_id HAVING COUNT(*) > 1)
    UNION ALL SELECT 4, 'order_id_shape', COUNT(*) FILTER (
        WHERE order_id IS NOT NULL AND (length(order_id) <> 36
              OR length(order_id) - length(replace(order_id, '-', '')) <> 4))
    FROM staged_orders
) ORDER BY pos
"""


def _required() -> str:
    return " OR ".join(f"{c} IS NULL" for c in REQUIRED_ORDER_FIELDS)


VALIDATE_ORDER_IDENTITY = VALIDATE_ORDER_IDENTITY.format(required=_required())


def _known(check: str, key: str, table: str, pos: int) -> str:
    return (f"SELECT {pos} AS pos, '{check}' AS \"check\", COUNT(*) FILTER (WHERE {key} IS NULL OR "
            f"{key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)) AS bad_rows "
            f"FROM staged_orders")


VALIDATE_ORDER_REFERENCES = f"""
SELECT "check", bad_rows, bad_rows = 0 AS passed FROM (
    {_known('restaurant_known', 'restaurant_id', 'map_restaurants', 1)}
    UNION ALL {_known('zone_known', 'zone_id', 'map_delivery_zones', 2)}
    UNION ALL {_known('payment_known', 'payment_method_id', 'map_payment_methods', 3)}
) ORDER BY pos
"""

_RANGES = [
    ("total_amount", "total_amount <= 0"),
    ("food_cost", "food_cost <= 0"),
    ("delivery_fee", "delivery_fee <= 0"),
    ("driver_rating", "driver_rating < 3.5 OR driver_rating > 5.0"),
    ("item_count", "item_count < 1 OR item_count > 6"),
    ("delivery_time_minutes", "delivery_time_minutes < 8 OR delivery_time_minutes > 40"),
    ("delivery_latitude", "delivery_latitude < 25.0 OR delivery_latitude > 48.0"),
    ("delivery_longitude", "delivery_longitude < -122.0 OR delivery_longitude > -73.0"),
]

VALIDATE_ORDER_RANGES = "SELECT \"check\", bad_rows, bad_rows = 0 AS passed FROM (\n" + "\nUNION ALL ".join(
    f"SELECT {i} AS pos, '{name}' AS \"check\", COUNT(*) FILTER (WHERE {cond}) AS bad_rows FROM staged_orders"
    for i, (name, cond) in enumerate(_RANGES)
) + "\n) ORDER BY pos"

VALIDATE_STATUS_REASON = """
SELECT "check", bad_rows, bad_rows = 0 AS passed FROM (
    SELECT 1 AS pos, 'cancelled_has_reason' AS "check",
           COUNT(*) FILTER (WHERE order_status_id = 2
                            AND (cancellation_reason_id IS NULL OR cancellation_reason_id NOT IN (1, 2, 3)))
           AS bad_rows FROM staged_orders
    UNION ALL SELECT 2, 'delivered_has_no_reason',
           COUNT(*) FILTER (WHERE order_status_id = 1
                            AND (cancellation_reason_id IS NULL OR cancellation_reason_id <> 4))
           FROM staged_orders
) ORDER BY pos
"""

VALIDATE_CANCELLATION_RATE = """
SELECT 'cancellation_rate' AS "check", rate, COALESCE(rate > 0.05 AND rate < 0.18, false) AS passed
FROM (SELECT CAST(COUNT(*) FILTER (WHERE order_status_id = 2) AS DOUBLE) / NULLIF(COUNT(*), 0) AS rate
      FROM staged_orders)
"""


def _lookup_checks(table: str, key: str, cols: list[str]) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    return (
        f"SELECT '{table}' AS table_name, 'required' AS \"check\", COUNT(*) FILTER (WHERE {nulls}) AS bad_rows FROM {table}\n"
        f"UNION ALL SELECT '{table}', 'unique_key', COALESCE(SUM(n), 0) FROM "
        f"(SELECT COUNT(*) AS n FROM {table} GROUP BY {key} HAVING COUNT(*) > 1)"
    )


def _validate_lookups() -> str:
    parts = []
    for table, schema in LOOKUP_SCHEMAS.items():
        cols = schema.fieldNames()
        required = cols[:1] if table == "map_cancellation_reasons" else cols
        parts.append(_lookup_checks(table, cols[0], required))
    parts.append(
        "SELECT 'map_restaurants', 'known_cuisine', COUNT(*) FROM map_restaurants r "
        "WHERE NOT EXISTS (SELECT 1 FROM map_cuisines c WHERE c.cuisine_id = r.cuisine_id)"
    )
    return ("SELECT table_name, \"check\", bad_rows, bad_rows = 0 AS passed FROM (\n"
            + "\nUNION ALL\n".join(parts) + "\n)")


VALIDATE_LOOKUPS = _validate_lookups()

_ORDER_KEYS = [
    ("map_restaurants", "restaurant_id"), ("map_cuisines", "cuisine_id"),
    ("map_payment_methods", "payment_method_id"), ("map_order_statuses", "order_status_id"),
    ("map_delivery_zones", "zone_id"), ("map_cancellation_reasons", "cancellation_reason_id"),
]

ORPHAN_ORDER_KEYS = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS lookup, s.{k} AS key_value, COUNT(*) AS order_count FROM staged_orders s "
    f"WHERE NOT EXISTS (SELECT 1 FROM {t} l WHERE l.{k} = s.{k}) GROUP BY s.{k}"
    for t, k in _ORDER_KEYS
) + "\n) ORDER BY lookup, key_value NULLS FIRST"


def _dec(col: str) -> str:
    return f"CAST({col} AS DECIMAL(18, 2))"


PRICE_ORDERS = f"""
SELECT order_id, CAST(tax AS DOUBLE) AS tax_amount,
       CAST(round({_dec('food_cost')} + {_dec('delivery_fee')} + tax - {_dec('discount')}
                  + {_dec('tip_amount')}, 2) AS DOUBLE) AS total_amount
FROM (SELECT *, round({_dec('food_cost')} * 0.08, 2) AS tax FROM bulk_orders)
"""


def _iso(ts: str) -> str:
    return (f"strftime({ts}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us({ts}) % 1000000 = 0 THEN '' "
            f"ELSE '.' || lpad(CAST(epoch_us({ts}) % 1000000 AS VARCHAR), 6, '0') END")


ORDER_TIMELINE = f"""
SELECT order_id, {_iso('pickup')} AS pickup_timestamp, {_iso('arrival')} AS delivery_timestamp
FROM (
    SELECT order_id, pickup, pickup + delivery_time_minutes * INTERVAL 1 MINUTE AS arrival
    FROM (SELECT *, {_placed_at('order_timestamp')} + prep_time_minutes * INTERVAL 1 MINUTE AS pickup
          FROM bulk_orders)
)
"""

RESOLVE_ORDER_KEYS = """
SELECT o.order_id, r.restaurant_id, r.cuisine_id, p.payment_method_id, z.zone_id,
       c.cancellation_reason_id
FROM order_obt o
LEFT JOIN (SELECT restaurant_name, min(restaurant_id) AS restaurant_id,
                  arg_min(cuisine_id, restaurant_id) AS cuisine_id
           FROM map_restaurants WHERE restaurant_name IS NOT NULL GROUP BY restaurant_name) r
  ON o.restaurant_name = r.restaurant_name
LEFT JOIN (SELECT payment_method, min(payment_method_id) AS payment_method_id
           FROM map_payment_methods GROUP BY payment_method) p ON o.payment_method = p.payment_method
LEFT JOIN (SELECT zone_name, min(zone_id) AS zone_id FROM map_delivery_zones GROUP BY zone_name) z
  ON o.zone_name = z.zone_name
LEFT JOIN (SELECT cancellation_reason, min(cancellation_reason_id) AS cancellation_reason_id
           FROM map_cancellation_reasons GROUP BY cancellation_reason) c
  ON o.cancellation_reason IS NOT DISTINCT FROM c.cancellation_reason
"""

DEDUPE_ORDERS = "SELECT {cols} FROM (SELECT *, {placed} AS placed_at FROM staged_orders) " \
    "WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {order}) = 1"
DEDUPE_ORDERS = DEDUPE_ORDERS.format(
    cols=_COLS,
    placed=_placed_at("order_timestamp"),
    order=", ".join(f"{c} DESC NULLS LAST" for c in
                    ["placed_at", *[c for c in ORDER_COLUMNS if c != "order_id"]]),
)

LANDED_MESSAGES = "SELECT *, TRY(decode(value)) AS order_raw FROM order_messages"


LANDED_OFFSETS = """
SELECT topic, partition, COUNT(*) AS landed, MIN("offset") AS first_offset,
       MAX("offset") AS last_offset,
       MAX("offset") - MIN("offset") + 1 - COUNT(DISTINCT "offset") AS missing_offsets,
       MAX("timestamp") AS last_sent
FROM order_messages GROUP BY topic, partition
"""

_PROBLEMS = [
    f"SELECT topic, partition, \"offset\", '{name}' AS field, 'mistyped' AS problem, raw FROM docs "
    f"WHERE json_type(doc, '$.{name}') <> 'NULL' AND ({_field(name, kind).removesuffix(f' AS {name}')}) IS NULL"
    for name, kind in ORDER_FIELDS
]

QUARANTINED_MESSAGES = f"""
WITH docs AS (
    SELECT *, CASE WHEN json_valid(raw) THEN CASE WHEN json_type(raw) = 'OBJECT' THEN raw END END AS doc
    FROM (SELECT *, TRY(decode(value)) AS raw FROM order_messages)
)
SELECT topic, partition, "offset", NULL AS field, 'unreadable' AS problem, raw FROM docs
WHERE doc IS NULL
UNION ALL
SELECT topic, partition, "offset", 'order_id', 'no order_id', raw FROM docs
WHERE doc IS NOT NULL AND json_extract_string(doc, '$.order_id') IS NULL
UNION ALL
{" UNION ALL ".join(_PROBLEMS)}
"""


DAILY_SALES = f"""
SELECT CAST({_placed_at('order_timestamp')} AS DATE) AS order_date, restaurant_id,
       count(*) AS orders, count(*) FILTER (order_status_id = 1) AS delivered,
       coalesce(sum({_units('total_amount')}) FILTER (order_status_id = 1), 0) / 100.0 AS revenue
FROM ({DEDUPE_ORDERS}) GROUP BY ALL
"""


_DELIVERIES = f"""
SELECT * FROM (
    SELECT zone_id, driver_id, {_placed_at('pickup_timestamp')} AS b, {_placed_at('delivery_timestamp')} AS e
    FROM ({DEDUPE_ORDERS}) WHERE order_status_id = 1
) WHERE e - b BETWEEN INTERVAL 1 MINUTE AND INTERVAL 180 MINUTE
"""

DELIVERIES_UNDER_WAY = f"""
SELECT n.zone_id, CAST(n.hour AS TIMESTAMPTZ), n.deliveries, p.peak, CAST(p.peak_at AS TIMESTAMPTZ)
FROM (SELECT zone_id, hour, count(*) AS deliveries FROM pieces GROUP BY ALL) n
JOIN (
    SELECT x.zone_id, x.hour, x.b AS peak_at, count(*) AS peak
    FROM (SELECT DISTINCT zone_id, hour, b FROM pieces) x
    JOIN pieces y ON x.zone_id IS NOT DISTINCT FROM y.zone_id AND x.hour = y.hour AND y.b <= x.b AND y.e > x.b
    GROUP BY x.zone_id, x.hour, x.b
    QUALIFY row_number() OVER (PARTITION BY x.zone_id, x.hour ORDER BY count(*) DESC, x.b) = 1
) p ON n.zone_id IS NOT DISTINCT FROM p.zone_id AND n.hour = p.hour
"""
_PIECES = f"""
SELECT zone_id, hour, greatest(b, hour) AS b, e
FROM (SELECT *, unnest(range(date_trunc('hour', b), e, INTERVAL 1 HOUR)) AS hour FROM ({_DELIVERIES}))
"""

DRIVER_SHIFTS = f"""
SELECT driver_id, CAST(min(b) AS TIMESTAMPTZ), CAST(max(e) AS TIMESTAMPTZ), count(*),
       sum(greatest(0, epoch_us(e) - greatest(epoch_us(b), coalesce(epoch_us(until), 0)))) / 1e6
FROM (
    SELECT *, count(*) FILTER (until IS NULL OR b > until + INTERVAL 4 HOUR)
              OVER (PARTITION BY driver_id ORDER BY b, e ROWS UNBOUNDED PRECEDING) AS shift
    FROM (SELECT *, max(e) OVER (PARTITION BY driver_id ORDER BY b, e
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
          FROM ({_DELIVERIES}) WHERE driver_id IS NOT NULL)
) GROUP BY driver_id, shift
"""


def _order_corrections() -> str:
    def text(name: str, dtype: T.DataType) -> str:
        plain = f"CAST({name} AS VARCHAR)"
        return f"regexp_replace({plain}, '\\.0$', '')" if isinstance(dtype, T.DoubleType) else plain

    changed = " UNION ALL ".join(
        f"""SELECT topic, partition, "offset", '{name}', order_id, restaurant_id, "timestamp",
        {text('old.' + name, dtype)}, {text(name, dtype)} FROM pairs
        WHERE old IS NOT NULL AND old.{name} IS DISTINCT FROM {name}"""
        for name, dtype in ORDER_FIELDS if name != "order_id"
    )
    fields = ", ".join(_field(n, t) for n, t in ORDER_FIELDS)
    return f"""
    WITH docs AS (
        SELECT *, CASE WHEN json_valid(raw) THEN CASE WHEN json_type(raw) = 'OBJECT' THEN raw END END AS doc
        FROM (SELECT *, TRY(decode(value)) AS raw
              FROM (SELECT * FROM order_messages UNION ALL SELECT * FROM order_resends))
    ), sent AS (SELECT topic, partition, "offset", "timestamp", {fields} FROM docs WHERE doc IS NOT NULL),
    pairs AS (
        SELECT *, lag(s) OVER (PARTITION BY order_id ORDER BY "timestamp", topic, partition, "offset") AS old
        FROM sent s WHERE order_id IS NOT NULL
    )
    {changed}
    """


def oracle_queries() -> dict[str, str]:
    """SQL per query name, each a complete statement over the dataset views."""
    dim = {d: f"SELECT * FROM {d}" for d in _DIMS}
    return {
        "parse_order_messages": _with("SELECT * FROM parsed_messages"),
        "land_order_messages": LANDED_MESSAGES,
        "load_bulk_orders": f"SELECT {_COLS} FROM bulk_orders",
        "stage_orders": _with("SELECT * FROM staged_orders"),
        "build_order_obt": _with("SELECT * FROM order_obt"),
        "stream_enriched_orders": _with("SELECT * FROM order_obt"),
        "fact_orders": _with("SELECT * FROM fact"),
        "dim_customer": _with(dim["dim_customer"]),
        "dim_driver": _with(dim["dim_driver"]),
        "dim_restaurant": _with(dim["dim_restaurant"]),
        "dim_payment": _with(dim["dim_payment"]),
        "dim_order_status": _with(dim["dim_order_status"]),
        "dim_location_initial": _with(dim["dim_location"]),
        "dim_location_history": _with(DIM_LOCATION_HISTORY),
        "dim_location_merge": _with(DIM_LOCATION_MERGE),
        "dim_location_history_compat": DIM_LOCATION_HISTORY_COMPAT,
        "check_single_current_zone": CHECK_SINGLE_CURRENT_ZONE,
        "dedupe_orders": _with(DEDUPE_ORDERS),
        "stream_daily_sales": _with(DAILY_SALES),
        "revenue_by_restaurant": _with(REVENUE_BY_RESTAURANT),
        "delivery_by_zone": _with(DELIVERY_BY_ZONE),
        "payment_mix": _with(PAYMENT_MIX),
        "cancellation_breakdown": _with(CANCELLATION_BREAKDOWN),
        "cancellation_breakdown_exact": _with(CANCELLATION_BREAKDOWN_EXACT),
        "top_drivers": _with(TOP_DRIVERS),
        "cuisine_by_city": _with(CUISINE_BY_CITY),
        "hourly_pattern": _with(HOURLY_PATTERN),
        "discount_impact": _with(DISCOUNT_IMPACT),
        "check_null_order_id": _with(CHECK_NULL_ORDER_ID),
        "check_orphan_restaurant": _with(CHECK_ORPHAN_RESTAURANT),
        "check_negative_total": _with(CHECK_NEGATIVE_TOTAL),
        "check_delivery_time": _with(CHECK_DELIVERY_TIME),
        "check_rating_range": _with(CHECK_RATING_RANGE),
        "check_duplicate_order_id": _with(CHECK_DUPLICATE_ORDER_ID),
        "layer_counts": _with(LAYER_COUNTS),
        "dimension_counts": _with(DIMENSION_COUNTS),
        "refresh_gold": _with(GOLD_COUNTS),
        "refresh_bronze": BRONZE_COUNTS,
        "load_lookup_manifest": MANIFEST_COUNTS,
        "export_orders_json": MANIFEST_COUNTS,
        "quality_summary": _with(QUALITY_SUMMARY),
        "run_refresh": _with(QUALITY_SUMMARY),
        "validate_lookups": VALIDATE_LOOKUPS,
        "validate_order_identity": _with(VALIDATE_ORDER_IDENTITY),
        "validate_order_references": _with(VALIDATE_ORDER_REFERENCES),
        "validate_order_ranges": _with(VALIDATE_ORDER_RANGES),
        "validate_status_reason": _with(VALIDATE_STATUS_REASON),
        "validate_cancellation_rate": _with(VALIDATE_CANCELLATION_RATE),
        "orphan_order_keys": _with(ORPHAN_ORDER_KEYS),
        "price_orders": PRICE_ORDERS,
        "order_timeline": ORDER_TIMELINE,
        "resolve_order_keys": _with(RESOLVE_ORDER_KEYS),
        "ingest_live": LANDED_OFFSETS,
        "quarantine_messages": QUARANTINED_MESSAGES,
        "order_corrections": _order_corrections(),
        "deliveries_under_way": _with(f"SELECT * FROM (WITH pieces AS ({_PIECES}) {DELIVERIES_UNDER_WAY})"),
        "driver_shifts": _with(DRIVER_SHIFTS),
    }
