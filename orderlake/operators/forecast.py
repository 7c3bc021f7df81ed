"""Expected orders per zone and hour of the coming week."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.times import as_utc, parse_order_time

#: Past weeks that a forecast is based on.
WEEKS = 8
#: Orders that a zone's daily pattern counts for beside those of the same hour of the week.
DAILY_WEIGHT = 40.0
_HOURS = 7 * 24


def forecast_demand(orders: DataFrame, zones: DataFrame, start: datetime) -> DataFrame:
    """Expected orders (zone_id, hour, forecast) for the seven days from ``start``.

    ``orders`` has one row per order; ``start`` has a time zone and order times
    are read as UTC. The forecast is a zone's average at the same hour of past
    weeks, drawn towards its average at that hour of any day, which steadies it
    where orders are few. Only orders before ``start`` in one of ``zones`` count.
    Every zone has a row per hour, with 0 if nothing was ordered at that hour of the day.
    """
    zones = zones.select("zone_id").distinct()
    begin = int(start.timestamp())
    placed = F.unix_seconds(as_utc(parse_order_time(F.col("order_timestamp"))))
    past = orders.join(zones, "zone_id", "left_semi").select("zone_id", F.floor((placed - begin) / 3600).alias("hour")).where(
        F.col("hour").between(-WEEKS * _HOURS, -1)
    )
    # At most one row per zone and hour of the past weeks is left after this.
    hourly = past.groupBy("zone_id", "hour").count()
    oldest = hourly.agg(F.min("hour")).first()[0] or -1
    weeks = -(oldest // _HOURS)  # fewer than WEEKS if the history is shorter
    slot = F.pmod("hour", F.lit(_HOURS)).cast("int")
    weekly = hourly.groupBy("zone_id", slot.alias("slot")).agg(F.sum("count").alias("same_hour"))
    daily = weekly.groupBy("zone_id", (F.col("slot") % 24).alias("of_day")).agg(
        (F.sum("same_hour") / 7).alias("any_day")
    )
    grid = zones.select(
        "zone_id", F.explode(F.sequence(F.lit(0), F.lit(_HOURS - 1))).alias("slot")
    ).withColumn("of_day", F.col("slot") % 24)
    same, usual = (F.coalesce(c, F.lit(0.0)) for c in ("same_hour", "any_day"))
    trust = usual / (usual + DAILY_WEIGHT)
    return (
        grid.join(weekly, ["zone_id", "slot"], "left")
        .join(daily, ["zone_id", "of_day"], "left")
        .select(
            "zone_id",
            F.timestamp_seconds(F.lit(begin) + F.col("slot") * 3600).alias("hour"),
            ((trust * same + (1 - trust) * usual) / weeks).alias("forecast"),
        )
    )
