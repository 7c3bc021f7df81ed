"""The medallion layers as lazily derived DataFrames over a folder of datasets.

:class:`Layers` declares bronze, silver and gold as one logical plan: the
batch union of parsed messages and bulk history (what the staging stream
converges to), its enrichment, and the star schema over it. Nothing is
computed until an action, so Catalyst prunes every scan to the columns a
report needs and pushes its filters down. The refresh jobs in
:mod:`orderlake.plans.refresh` materialize the same definitions as tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import dimensions as D
from orderlake.operators.orders import enrich_orders, merge_orders
from orderlake.schemas import LOOKUP_NAMES, OBT_COLUMNS
from orderlake.sources.datasets import Datasets
from orderlake.sources.messages import parse_messages
from orderlake.sources.tables import Lake

# Load time stamped on first-load zone versions when none is given: the day
# after the order history ends.
DEFAULT_LOAD_TIME = datetime(2026, 7, 1, tzinfo=timezone.utc)

DIMENSION_NAMES = [
    "dim_customer", "dim_driver", "dim_restaurant", "dim_payment", "dim_location",
    "dim_order_status",
]


class Layers:
    """Bronze, silver and gold frames derived from the datasets under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, fmt: str = "parquet",
        load_time: datetime = DEFAULT_LOAD_TIME, obt: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.datasets = Datasets(spark, root, fmt)
        self.load_time = load_time
        self._obt = obt

    def with_obt_written(self, lake: Lake, columns: Sequence[str] = OBT_COLUMNS) -> Layers:
        """The same layers with the enriched orders written once to ``lake`` and read back.

        For jobs that read the enriched orders many times (a fact and several
        dimensions): the messages are parsed once, each reader scans only the
        Parquet columns it needs, and the lineage is cut at a durable table.
        Only ``columns`` are written.
        """
        obt = lake.replace(self.obt.select(*columns), "silver_obt")
        return Layers(self.spark, self.datasets.root, self.datasets.fmt, self.load_time, obt)

    def read(self, name: str) -> DataFrame:
        return self.datasets.read(name)

    @cached_property
    def lookups(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in LOOKUP_NAMES}

    @cached_property
    def messages(self) -> DataFrame:
        return self.read("order_messages")

    @cached_property
    def bulk(self) -> DataFrame:
        return self.read("bulk_orders")

    @cached_property
    def zone_snapshots(self) -> DataFrame:
        return self.read("zone_snapshots")

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_messages(self.messages)

    @cached_property
    def staged(self) -> DataFrame:
        return merge_orders(self.parsed, self.bulk)

    @property
    def obt(self) -> DataFrame:
        if self._obt is None:
            self._obt = enrich_orders(self.staged, self.lookups)
        return self._obt

    @cached_property
    def fact(self) -> DataFrame:
        return D.fact_orders(self.obt)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return D.dim_customer(self.obt)

    @cached_property
    def dim_driver(self) -> DataFrame:
        return D.dim_driver(self.obt)

    @cached_property
    def dim_restaurant(self) -> DataFrame:
        return D.dim_restaurant(self.obt)

    @cached_property
    def dim_payment(self) -> DataFrame:
        return D.dim_payment(self.obt)

    @cached_property
    def dim_order_status(self) -> DataFrame:
        return D.dim_order_status(self.obt)

    @cached_property
    def dim_location(self) -> DataFrame:
        return D.dim_location(self.obt, self.load_time)

    def dimensions(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DIMENSION_NAMES}
