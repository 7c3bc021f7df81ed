"""Distinct customers of any range of days, from one small stored summary per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.times import parse_order_time
from orderlake.sources.tables import Lake

#: A summary has at most 2^15 registers, some 20 KB: estimates are about 0.6% off.
REGISTERS = 15


def summarise_days(lake: Lake, orders: DataFrame, table: str = "customer_days") -> DataFrame:
    """Take orders into the stored summaries (day, customers) of their own days.

    Orders without a customer or a valid time are left out. Taking an order in again
    changes nothing, and summaries of other days aren't rewritten.
    """
    day = parse_order_time(F.col("order_timestamp")).cast("date")
    new = (
        orders.select("customer_id", day.alias("day")).where("customer_id IS NOT NULL AND day IS NOT NULL")
        .groupBy("day").agg(F.hll_sketch_agg("customer_id", REGISTERS).alias("customers"))
    )
    if lake.exists(table):
        new = new.checkpoint()  # a row per day; read twice below
        stored = lake.table(table).join(new.select("day"), "day", "left_semi").select("day", "customers")
        # A table's partitions can't be overwritten by a plan that reads them.
        new = new.unionByName(stored).groupBy("day").agg(F.hll_union_agg("customers").alias("customers")).checkpoint()
    else:
        lake.spark.sql(
            f"CREATE TABLE {lake.qualified(table)} (customers BINARY, day DATE) USING {lake.fmt} PARTITIONED BY (day)"
        )
    lake.replace_partitions(new.select("customers", "day"), table)
    return lake.table(table)


def active_customers(summaries: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Estimated distinct customers of the ``lengths`` days up to each day that has a summary."""
    lasts = summaries.select(F.col("day").alias("last_day"))
    ranges = lasts.select("last_day", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    days = ranges.select(
        "*", F.explode(F.sequence(F.date_sub("last_day", F.col("days") - 1), F.col("last_day"))).alias("day")
    )
    return days.join(summaries, "day").groupBy("last_day", "days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("active_customers")
    )
