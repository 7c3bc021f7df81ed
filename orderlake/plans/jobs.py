"""Every query of the library as a job over a folder of datasets.

Each function takes a session and the folder holding the order datasets
(``order_messages``, ``bulk_orders``, the six ``map_*`` lookups and
``zone_snapshots``) and returns the query's result as a DataFrame over the
whole of that data.

Reports and checks are declared over :class:`~orderlake.plans.layers.Layers`,
one lazy plan from the raw files to the result. Jobs that read the enriched
orders many times write them once to a table first. Jobs whose purpose is to
write (tables, streams) take the :class:`Lake` to write to, where a rerun
resumes or replaces what is there; without one they open a fresh lake under the
session's shared checkpoint folder. They return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import arrivals as A
from orderlake.operators import corrections, customers, deliveries
from orderlake.operators import dimensions as D
from orderlake.operators import orders as O
from orderlake.operators import quality as Q
from orderlake.operators import reports as R
from orderlake.operators.forecast import forecast_demand as forecast
from orderlake.operators.relational import row_counts
from orderlake.plans import added_fields, clean_gold, erasure, refresh
from orderlake.plans.layers import DEFAULT_LOAD_TIME, Layers
from orderlake.schemas import LOOKUP_NAMES
from orderlake.sources import files
from orderlake.sources.datasets import Datasets
from orderlake.sources.messages import FileMessageSource, read_messages
from orderlake.sources.publish import FileSink, order_messages, publish
from orderlake.sources.tables import Lake
from orderlake.streaming import streams
from orderlake.streaming.daily_sales import keep_daily_sales


def _messages(spark: SparkSession, root: str) -> FileMessageSource:
    """The order messages of a dataset folder, followed as a file stream."""
    return FileMessageSource(Datasets(spark, root).stream_path("order_messages"))


def _config(spark: SparkSession, root: str) -> refresh.RefreshConfig:
    return refresh.RefreshConfig(
        datasets=Datasets(spark, root),
        messages=_messages(spark, root),
        trigger=streams.AVAILABLE_NOW,
        as_of=DEFAULT_LOAD_TIME,
    )


# --- quality checks ---------------------------------------------------------

def check_null_order_id(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_null_order_id(Layers(spark, root).fact)


def check_orphan_restaurant(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_orphan_restaurant_one_pass(Layers(spark, root).obt)


def check_negative_total(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_negative_total(Layers(spark, root).fact)


def check_delivery_time(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_delivery_time(Layers(spark, root).fact)


def check_rating_range(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_rating_range(Layers(spark, root).fact)


def check_single_current_zone(spark: SparkSession, root: str) -> DataFrame:
    """Zones with several current versions in the zone history kept by the older merge rules."""
    return Q.check_single_current_zone(dim_location_history_compat(spark, root))


def check_duplicate_order_id(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_duplicate_order_id(Layers(spark, root).fact)


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return row_counts(
        spark,
        {
            "Bronze bulk_orders": L.bulk,
            "Silver stg_orders": L.staged,
            "Silver silver_obt": L.obt,
            "Gold fact_orders": L.fact,
        },
        "layer",
        "row_count",
    )


def _with_obt_written(
    spark: SparkSession, root: str, summary: Callable[[Layers], DataFrame]
) -> DataFrame:
    """A summary of a few rows, for which the enriched orders are written once and then dropped."""
    lake = Lake.fresh(spark)
    result = summary(Layers(spark, root).with_obt_written(lake, D.GOLD_INPUTS))
    rows = result.collect()  # a row per table or check
    lake.drop_own()
    return spark.createDataFrame(rows, result.schema)


def dimension_counts(spark: SparkSession, root: str) -> DataFrame:
    return _with_obt_written(
        spark, root, lambda L: row_counts(spark, L.dimensions(), "dim_table", "rows")
    )


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return _with_obt_written(
        spark, root, lambda L: Q.quality_summary(L.fact, L.dimensions(), L.staged, L.bulk)
    )


# --- gold -------------------------------------------------------------------

def _write_dimension(spark: SparkSession, root: str, name: str, lake: Lake | None) -> DataFrame:
    L = Layers(spark, root)
    return (lake or Lake.fresh(spark)).replace(getattr(L, name), name)


def dim_customer(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return _write_dimension(spark, root, "dim_customer", lake)


def dim_driver(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return _write_dimension(spark, root, "dim_driver", lake)


def dim_restaurant(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return _write_dimension(spark, root, "dim_restaurant", lake)


def dim_payment(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return _write_dimension(spark, root, "dim_payment", lake)


def dim_order_status(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return _write_dimension(spark, root, "dim_order_status", lake)


def dim_location_initial(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    L = Layers(spark, root)
    return (lake or Lake.fresh(spark)).write_new(L.dim_location, "dim_location")


def dim_location_history(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return refresh.replay_zone_history(Lake.fresh(spark), L.zone_snapshots)


def dim_location_history_compat(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return refresh.replay_zone_history(Lake.fresh(spark), L.zone_snapshots, compat=True)


def dim_location_merge(spark: SparkSession, root: str) -> DataFrame:
    """Zones seen in orders merged into the replayed zone history at the default load time."""
    L = Layers(spark, root)
    lake = Lake.fresh(spark)
    refresh.replay_zone_history(lake, L.zone_snapshots)
    merged = D.scd2_merge(lake.table("dim_location"), D.zones_seen(L.obt), DEFAULT_LOAD_TIME)
    return lake.replace_via_staging(merged, "dim_location")


def fact_orders(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    L = Layers(spark, root)
    return (lake or Lake.fresh(spark)).replace(L.fact, "fact_orders")


def refresh_gold(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or Lake.fresh(spark)
    Layers(spark, root).with_obt_written(lake)
    return refresh.refresh_gold(lake, DEFAULT_LOAD_TIME)


def publish_clean_gold(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """The order fact of a star schema that passes every quality check."""
    L = Layers(spark, root)
    return clean_gold.publish_clean_gold(
        lake or Lake.fresh(spark), L.staged, L.bulk, L.lookups, DEFAULT_LOAD_TIME
    )


# --- bronze and silver ------------------------------------------------------

def land_order_messages(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or Lake.fresh(spark)
    streams.drain(streams.land_bronze(
        read_messages(spark, _messages(spark, root)), lake, trigger=streams.AVAILABLE_NOW
    ))
    return lake.table("orders_raw")


def parse_order_messages(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).parsed


def load_bulk_orders(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return files.load_bulk_orders(lake or Lake.fresh(spark), Layers(spark, root).bulk)


def load_lookup_manifest(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return files.load_manifest(lake or Lake.fresh(spark), Datasets(spark, root), files.DEFAULT_MANIFEST)


def _staged_lake(spark: SparkSession, root: str, lake: Lake | None) -> Lake:
    lake = lake or Lake.fresh(spark)
    config = _config(spark, root)
    files.load_bulk_orders(lake, config.datasets.read("bulk_orders"), only_if_absent=True)
    streams.drain(
        streams.land_bronze(read_messages(spark, config.messages), lake, trigger=streams.AVAILABLE_NOW)
    )
    streams.drain(streams.stage_orders(lake, trigger=streams.AVAILABLE_NOW))
    return lake


def stage_orders(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return _staged_lake(spark, root, lake).table("stg_orders")


def build_order_obt(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    L = Layers(spark, root)
    return (lake or Lake.fresh(spark)).replace(L.obt, "silver_obt")


def stream_enriched_orders(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    lake = _staged_lake(spark, root, lake)
    files.load_manifest(lake, Datasets(spark, root), LOOKUP_NAMES)
    streams.drain(
        streams.stream_enriched_orders(
            lake, refresh.lookup_tables(lake), trigger=streams.AVAILABLE_NOW
        )
    )
    return lake.table("enriched_orders")


def dedupe_orders(spark: SparkSession, root: str) -> DataFrame:
    return O.dedupe_orders(Layers(spark, root).staged)


def publish_orders(spark: SparkSession, root: str) -> DataFrame:
    """Bulk orders as order-topic messages, written as message files."""
    messages = order_messages(Layers(spark, root).bulk)
    lake = Lake.fresh(spark)
    publish(messages, FileSink(lake.folder("order_topic")))
    return messages


def export_orders_json(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    tables = {"bulk_orders": L.bulk, **L.lookups}
    lake = Lake.fresh(spark)
    return files.export_json(spark, tables, lake.folder("export"))


def refresh_bronze(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return refresh.refresh_bronze(lake or Lake.fresh(spark), _config(spark, root))


def run_refresh(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return refresh.run_refresh(lake or Lake.fresh(spark), _config(spark, root))


def ingest_live(
    spark: SparkSession, root: str, lake: Lake | None = None,
    trigger: str = streams.DEFAULT_TRIGGER,
) -> DataFrame:
    """Both order streams run together until they have caught up; what has landed by partition."""
    lake = lake or Lake.fresh(spark)
    config = _config(spark, root)
    files.load_bulk_orders(lake, config.datasets.read("bulk_orders"), only_if_absent=True)
    running = streams.start_ingest(read_messages(spark, config.messages), lake, trigger)
    try:
        for query in running:
            query.processAllAvailable()
    finally:
        for query in running:
            query.stop()
    return A.landed_offsets(lake.table("orders_raw"))


def stream_daily_sales(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Sales per day and restaurant, each order counted once in its latest version."""
    lake = _staged_lake(spark, root, lake)
    streams.drain(keep_daily_sales(lake, trigger=streams.AVAILABLE_NOW))
    return lake.table("daily_sales")


def erase_customers(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Personal data of every customer whose id ends in 0 erased from all tables of a full lake."""
    lake = _staged_lake(spark, root, lake)
    if not lake.exists("silver_obt"):
        files.load_manifest(lake, Datasets(spark, root), LOOKUP_NAMES)
        obt = refresh.build_order_obt(lake)
        lake.replace(D.fact_orders(obt), "fact_orders")
        lake.replace(D.dim_customer(obt), "dim_customer")
    asked = lake.table("stg_orders").where(F.col("customer_id").endswith("0")).select("customer_id")
    return erasure.erase_customers(lake, asked, _messages(spark, root))


def add_order_fields(
    spark: SparkSession, root: str, lake: Lake | None = None,
    fields: str = "app_version string, promo_code string, device string",
) -> DataFrame:
    """Staged orders with further ``fields`` of their payloads, for messages landed before too."""
    lake = _staged_lake(spark, root, lake)
    return added_fields.add_order_fields(lake, spark.createDataFrame([], fields).schema)


def stream_order_latency(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """By hour, how long after delivery messages were sent, landed and sent again."""
    lake = lake or Lake.fresh(spark)
    streams.drain(streams.land_arrivals(
        read_messages(spark, _messages(spark, root)), lake, trigger=streams.AVAILABLE_NOW
    ))
    return A.latency_by_hour(lake.table("message_arrivals"))


def quarantine_messages(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Messages that lose data in parsing, set aside; all others are written as clean orders."""
    lake = lake or Lake.fresh(spark)
    checked = A.with_problems(Layers(spark, root).messages)
    lake.replace(A.clean_orders(checked), "clean_orders")
    return lake.replace(A.quarantined(checked), "quarantine")


def profile_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field and value type that live messages carry."""
    return A.payload_fields(Layers(spark, root).messages)


# --- reports ----------------------------------------------------------------
# Over the raw datasets the dimensions are built from the same enriched rows as
# the fact, so each report takes its one-pass form: one scan, one aggregate.

def revenue_by_restaurant(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_by_restaurant_one_pass(Layers(spark, root).obt)


def delivery_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return R.delivery_by_zone_one_pass(Layers(spark, root).obt)


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return R.payment_mix_one_pass(Layers(spark, root).obt)


def cancellation_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return R.cancellation_breakdown_one_pass(Layers(spark, root).obt)


def cancellation_breakdown_exact(spark: SparkSession, root: str) -> DataFrame:
    return R.cancellation_breakdown_exact(Layers(spark, root).obt)


def top_drivers(spark: SparkSession, root: str) -> DataFrame:
    return R.top_drivers_one_pass(Layers(spark, root).obt)


def cuisine_by_city(spark: SparkSession, root: str) -> DataFrame:
    return R.cuisine_by_city_one_pass(Layers(spark, root).obt)


def hourly_pattern(spark: SparkSession, root: str) -> DataFrame:
    return R.hourly_pattern(Layers(spark, root).fact)


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    return R.discount_impact(Layers(spark, root).fact)


# --- validations ------------------------------------------------------------

def validate_lookups(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_lookups(Layers(spark, root).lookups)


def validate_order_identity(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_order_identity(Layers(spark, root).staged)


def validate_order_references(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return Q.validate_order_references(L.staged, L.lookups)


def validate_order_ranges(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_order_ranges(Layers(spark, root).staged)


def validate_status_reason(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_status_reason(Layers(spark, root).staged)


def validate_cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_cancellation_rate(Layers(spark, root).staged)


def orphan_order_keys(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    return Q.orphan_order_keys(L.staged, L.lookups)


# --- order-level derivations -------------------------------------------------

def price_orders(spark: SparkSession, root: str) -> DataFrame:
    return O.price_orders(Layers(spark, root).bulk)


def order_timeline(spark: SparkSession, root: str) -> DataFrame:
    return O.order_timeline(Layers(spark, root).bulk)


def resolve_order_keys(spark: SparkSession, root: str) -> DataFrame:
    L = Layers(spark, root)
    labels = L.obt.select(
        "order_id", "restaurant_name", "payment_method", "zone_name", "cancellation_reason"
    )
    return O.resolve_order_keys(labels, L.lookups)


def zone_history_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every order with its zone as it was when the order was placed."""
    return D.orders_with_zone_as_of(Layers(spark, root).fact, dim_location_history(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-order month who order again, by month."""
    return R.customer_retention(O.dedupe_orders(Layers(spark, root).staged))


def deliveries_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries under way at once, per zone and hour."""
    return deliveries.deliveries_under_way(O.dedupe_orders(Layers(spark, root).staged))


def driver_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Every driver's shifts, with the time spent delivering."""
    return deliveries.driver_shifts(O.dedupe_orders(Layers(spark, root).staged))


def order_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Fields that changed when an order's message was sent again."""
    L = Layers(spark, root)
    return corrections.order_corrections(L.messages.unionByName(L.read("order_resends")))


def active_customers(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Distinct customers of the 1, 7 and 30 days up to each day, from stored daily summaries."""
    lake = lake or Lake.fresh(spark)
    return customers.active_customers(customers.summarise_days(lake, Layers(spark, root).staged), (1, 7, 30))


def refresh_reports(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """All business reports written as tables from the gold tables stored in ``lake``.

    Without a lake there are no stored tables yet, so a fresh one is filled first.
    """
    if lake is None:
        lake = Lake.fresh(spark)
        refresh_gold(spark, root, lake)
    return refresh.refresh_reports(lake)


#: The first hour to forecast: a week before the order history ends.
FORECAST_START = datetime(2026, 6, 24, tzinfo=timezone.utc)


def forecast_demand(spark: SparkSession, root: str) -> DataFrame:
    """Expected orders per zone and hour of a week, from the orders before it."""
    L = Layers(spark, root)
    return forecast(O.dedupe_orders(L.staged), L.read("map_delivery_zones"), FORECAST_START)
