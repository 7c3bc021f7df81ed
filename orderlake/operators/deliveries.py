"""Deliveries over time: how many are under way at once, and the shifts they make up."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.times import as_utc, parse_order_time
from orderlake.operators.relational import delivered

#: Deliveries that last less or more, in minutes, are taken for wrong times.
SHORTEST, LONGEST = 1, 180
_SECOND, _HOUR, _DAY = 1_000_000, 3_600_000_000, 86_400_000_000


def delivery_times(orders: DataFrame) -> DataFrame:
    """Delivered orders with the microseconds ``begins`` (pickup) and ``ends`` (delivery), read as UTC.

    ``orders`` has one row per order. Those without two valid times, or with times
    under :data:`SHORTEST` or over :data:`LONGEST` minutes apart, are left out.
    """
    begins, ends = (
        F.unix_micros(as_utc(parse_order_time(F.col(c)))) for c in ("pickup_timestamp", "delivery_timestamp")
    )
    return (
        delivered(orders).select("zone_id", "driver_id", begins.alias("begins"), ends.alias("ends"))
        .where((F.col("ends") - F.col("begins")).between(SHORTEST * 60 * _SECOND, LONGEST * 60 * _SECOND))
    )


def _cut(times: DataFrame, size: int, name: str) -> DataFrame:
    """Each delivery once per clock period it is under way in, cut to that period; ``name`` is its start."""
    def period(at: Column) -> Column:
        return at - F.pmod(at, F.lit(size))

    first = period(F.col("begins"))
    periods = F.sequence(first, period(F.col("ends") - 1), F.lit(size))
    return times.select("*", F.explode(periods).alias("_from")).select(
        *[c for c in times.columns if c not in ("begins", "ends")],
        F.col("_from").alias(name),
        (first == F.col("_from")).cast("long").alias("starts_here"),
        F.greatest("begins", "_from").alias("begins"),
        F.least(F.col("ends"), F.col("_from") + size).alias("ends"),
    )


def deliveries_under_way(orders: DataFrame) -> DataFrame:
    """Per zone and hour: deliveries under way at any moment, most at the same moment, and when.

    A delivery is under way from its pickup until just before its delivery time, so
    one that ends as another begins doesn't overlap it.
    """
    pieces = _cut(delivery_times(orders), _HOUR, "hour")
    change = F.explode(F.array(
        F.struct(F.col("begins").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("ends").alias("moment"), F.lit(-1).alias("change")),
    ))
    # Changes at the same moment are added up first: only the count after all of them holds.
    moments = pieces.select("zone_id", "hour", change.alias("c")).groupBy("zone_id", "hour", "c.moment").agg(
        F.sum("c.change").alias("change"), F.count_if(F.col("c.change") > 0).alias("begun")
    )
    so_far = F.sum("change").over(Window.partitionBy("zone_id", "hour").orderBy("moment"))
    peak = F.max(F.struct("level", (-F.col("moment")).alias("earliness")))
    return moments.withColumn("level", so_far).groupBy("zone_id", "hour").agg(
        F.sum("begun").alias("deliveries"), peak.alias("peak")
    ).select(
        "zone_id", F.timestamp_micros("hour").alias("hour"), "deliveries", F.col("peak.level").alias("peak"),
        F.timestamp_micros(-F.col("peak.earliness")).alias("peak_at"),
    )


def _join_up(parts: DataFrame, keys: list[str], longest_break: int) -> DataFrame:
    """Join parts (begins, ends, deliveries, busy) of the same keys unless a longer break lies between."""
    earlier = Window.partitionBy(*keys).orderBy("begins", "ends")
    until = F.max("ends").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("begins") - F.col("_until") > longest_break, F.lit(True))
    # Time that an earlier part covers already is not busy a second time.
    busy = F.least("busy", F.greatest(F.col("ends") - F.coalesce("_until", "begins"), F.lit(0)))
    return (
        parts.withColumn("_until", until)
        .select("*", F.sum(new.cast("long")).over(earlier).alias("_shift"), busy.alias("_busy"))
        .groupBy(*keys, "_shift").agg(
            F.min("begins").alias("begins"), F.max("ends").alias("ends"),
            F.sum("deliveries").alias("deliveries"), F.sum("_busy").alias("busy"),
        ).drop("_shift")
    )


def driver_shifts(orders: DataFrame, longest_break: timedelta = timedelta(hours=4)) -> DataFrame:
    """Each driver's shifts: a break of more than ``longest_break`` between deliveries ends one.

    ``busy_s`` counts the seconds with at least one delivery under way. Deliveries
    are cut at midnight and joined up by driver and day first, which leaves a few
    rows a day, so a driver with very many deliveries doesn't fill one task.
    """
    pause = int(longest_break.total_seconds() * _SECOND)
    days = _cut(delivery_times(orders).where("driver_id IS NOT NULL"), _DAY, "day").withColumn(
        "busy", F.col("ends") - F.col("begins")
    ).withColumnRenamed("starts_here", "deliveries")
    shifts = _join_up(_join_up(days, ["driver_id", "day"], pause), ["driver_id"], pause)
    return shifts.select(
        "driver_id", F.timestamp_micros("begins").alias("shift_start"), F.timestamp_micros("ends").alias("shift_end"),
        "deliveries", (F.col("busy") / _SECOND).alias("busy_s"),
    )
