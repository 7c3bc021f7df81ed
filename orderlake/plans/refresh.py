"""The refresh jobs: bronze, silver and gold written as tables, checks last.

A refresh is rerunnable. Lookups are replaced on every run; the bulk history
is loaded only once, because the staging stream reads that table and would
take a reloaded copy again; streams resume from their checkpoints, so a rerun
on unchanged input stages nothing twice; the OBT and the Type 1 dimensions
and fact are rebuilt whole; the zone dimension is merged, adding versions
only for real changes.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators import dimensions as D
from orderlake.operators import reports as R
from orderlake.operators.orders import enrich_orders
from orderlake.operators.quality import quality_summary
from orderlake.operators.relational import row_counts
from orderlake.plans.layers import DIMENSION_NAMES
from orderlake.schemas import LOOKUP_NAMES
from orderlake.sources.datasets import Datasets
from orderlake.sources.files import load_bulk_orders, load_manifest
from orderlake.sources.messages import MessageSource, read_messages
from orderlake.sources.tables import Lake
from orderlake.streaming.streams import AVAILABLE_NOW, drain, land_bronze, stage_orders

BRONZE_TABLES = ["orders_raw", "bulk_orders", *LOOKUP_NAMES]
GOLD_TABLES = [*DIMENSION_NAMES[:4], "dim_order_status", "dim_location", "fact_orders"]


@dataclass(frozen=True)
class RefreshConfig:
    """Where a refresh reads from and how it paces its streams.

    ``datasets`` holds the bulk history and the lookups by name; ``messages``
    is the live order source. ``as_of`` stamps new zone versions and defaults
    to the run's start.
    """

    datasets: Datasets
    messages: MessageSource
    trigger: str = AVAILABLE_NOW
    as_of: datetime | None = None
    lookups: tuple[str, ...] = field(default_factory=lambda: tuple(LOOKUP_NAMES))


def lookup_tables(lake: Lake, names: Iterable[str] = LOOKUP_NAMES) -> dict[str, DataFrame]:
    return {name: lake.table(name) for name in names}


def table_counts(lake: Lake, names: Iterable[str]) -> DataFrame:
    """``(table_name, row_count)`` for lake tables, repeated rows counted."""
    return row_counts(lake.spark, {name: lake.table(name) for name in names})


def refresh_bronze(lake: Lake, config: RefreshConfig) -> DataFrame:
    """Start landing messages, load the bulk history once, replace the lookups.

    With an ``AVAILABLE_NOW`` trigger the landing stream is drained before the
    counts are taken; with a processing-time trigger it keeps running.
    Returns the rows of each bronze table.
    """
    load_manifest(lake, config.datasets, config.lookups)
    load_bulk_orders(lake, config.datasets.read("bulk_orders"), only_if_absent=True)
    landing = land_bronze(read_messages(lake.spark, config.messages), lake, trigger=config.trigger)
    if config.trigger == AVAILABLE_NOW:
        drain(landing)
    return table_counts(lake, BRONZE_TABLES)


def build_order_obt(lake: Lake, staged_table: str = "stg_orders") -> DataFrame:
    """Replace ``silver_obt`` with the staged orders enriched by the lookup tables."""
    obt = enrich_orders(lake.table(staged_table), lookup_tables(lake))
    return lake.replace(obt, "silver_obt")


def refresh_dim_location(lake: Lake, obt: DataFrame, as_of: datetime) -> DataFrame:
    """First load of ``dim_location``, or the corrected Type 2 merge of the zones seen."""
    lake.recover("dim_location")
    if not lake.exists("dim_location"):
        return lake.write_new(D.dim_location(obt, as_of), "dim_location")
    merged = D.scd2_merge(lake.table("dim_location"), D.zones_seen(obt), as_of)
    return lake.replace_via_staging(merged, "dim_location")


def refresh_gold(lake: Lake, as_of: datetime | None = None) -> DataFrame:
    """Rebuild the star schema from ``silver_obt``; returns each gold table's rows."""
    as_of = as_of or datetime.now(timezone.utc)
    obt = lake.table("silver_obt")
    lake.replace(D.dim_customer(obt), "dim_customer")
    lake.replace(D.dim_driver(obt), "dim_driver")
    lake.replace(D.dim_restaurant(obt), "dim_restaurant")
    lake.replace(D.dim_payment(obt), "dim_payment")
    lake.replace(D.dim_order_status(obt), "dim_order_status")
    refresh_dim_location(lake, obt, as_of)
    lake.replace(D.fact_orders(obt), "fact_orders")
    return table_counts(lake, GOLD_TABLES)


#: Per report: how it is made from the gold tables, and its column of order counts.
REPORTS = {
    "revenue_by_restaurant": (R.revenue_by_restaurant, ["dim_restaurant"], "total_orders"),
    "delivery_by_zone": (R.delivery_by_zone, ["dim_location"], "total_orders"),
    "payment_mix": (R.payment_mix, ["dim_payment"], "order_count"),
    "cancellation_breakdown": (R.cancellation_breakdown, ["dim_order_status"], "order_count"),
    "top_drivers": (R.top_drivers, ["dim_driver"], "deliveries"),
    "cuisine_by_city": (R.cuisine_by_city, ["dim_restaurant", "dim_location"], "orders"),
    "hourly_pattern": (R.hourly_pattern, [], "order_count"),
    "discount_impact": (R.discount_impact, [], "order_count"),
}


def refresh_reports(lake: Lake) -> DataFrame:
    """Write the business reports as tables from the lake's gold tables, rebuilding nothing.

    A missing gold table fails the job before any report is replaced. Returns
    the rows of each report and the orders it counts.
    """
    gold = {name: lake.table(name) for name in GOLD_TABLES}
    parts = []
    for name, (report, dimensions, orders) in REPORTS.items():
        written = lake.replace(report(gold["fact_orders"], *[gold[d] for d in dimensions]), name)
        parts.append(written.agg(
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(orders), F.lit(0)).alias("orders_counted"),
        ).select(F.lit(name).alias("report"), "row_count", "orders_counted"))
    return reduce(DataFrame.unionByName, parts)


def replay_zone_history(
    lake: Lake, snapshots: DataFrame, table: str = "dim_location", compat: bool = False
) -> DataFrame:
    """Write the history that all zone loads in ``snapshots`` give as a new Type 2 table."""
    return lake.write_new(D.zone_history(snapshots, compat=compat), table)


def run_refresh(lake: Lake, config: RefreshConfig) -> DataFrame:
    """Bronze, silver, gold, then the quality checks, as one rerunnable job.

    Streams are drained before the batch layers. Returns one row per check.
    """
    as_of = config.as_of or datetime.now(timezone.utc)
    load_manifest(lake, config.datasets, config.lookups)
    load_bulk_orders(lake, config.datasets.read("bulk_orders"), only_if_absent=True)
    drain(land_bronze(read_messages(lake.spark, config.messages), lake, trigger=AVAILABLE_NOW))
    drain(stage_orders(lake, trigger=AVAILABLE_NOW))
    build_order_obt(lake)
    refresh_gold(lake, as_of)
    dims = {name: lake.table(name) for name in DIMENSION_NAMES}
    return quality_summary(
        lake.table("fact_orders"), dims, lake.table("stg_orders"), lake.table("bulk_orders")
    )
