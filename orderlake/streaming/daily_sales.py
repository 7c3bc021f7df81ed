"""Daily sales per restaurant, kept current while orders arrive.

An order counts once, in its latest version, however often and however late its
copies arrive. The stream keeps the latest versions of all orders in the table
``daily_sales_versions``. When a copy wins, the version it replaces counts with -1
and itself with +1, so the order leaves its old row and enters its new one. Each
trigger writes its versions and its added-up changes as partitions of their own,
which a repeated trigger overwrites.

Readers query the view ``daily_sales``, which adds up the changes. Every
:data:`TOTAL_EVERY` triggers a partition takes up all that came before, so a
reader never adds up more than that many partitions. The versions that came since
the last time are merged into one partition then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.exact import units
from orderlake.functions.times import parse_order_time
from orderlake.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from orderlake.sources.datasets import conform
from orderlake.sources.tables import Lake
from orderlake.streaming.streams import DEFAULT_TRIGGER, start, stream_table

CHANGES, VERSIONS, VIEW = "daily_sales_changes", "daily_sales_versions", "daily_sales"
#: Triggers after which one partition takes up all earlier ones.
TOTAL_EVERY = 500

_OTHERS = [c for c in ORDER_COLUMNS if c != "order_id"]
#: What the sales are made from.
_SOLD = ("order_timestamp", "restaurant_id", "order_status_id", "total_amount")


def _version() -> Column:
    """What versions of an order are compared by: order time, then every field; NULL is least."""
    return F.struct(parse_order_time(F.col("order_timestamp")).alias("placed"), *_OTHERS)


def _latest(orders: DataFrame, name: str) -> DataFrame:
    return orders.groupBy("order_id").agg(F.max(_version()).alias(name))


def _change(version: str, change: int) -> Column:
    sold = F.to_json(F.struct(*[F.col(f"{version}.{c}") for c in _SOLD]))
    return F.struct(F.when(F.col(version).isNotNull(), sold).alias("version"), F.lit(change).alias("change"))


def _version_changes(table: str, total_every: int, orders: DataFrame, batch: int) -> DataFrame:
    """Keep the orders' latest versions; those that begin (+1) or cease (-1) to count are returned."""
    spark = orders.sparkSession
    latest = _latest(orders.where("order_id IS NOT NULL"), "new").select("order_id", *[f"new.{c}" for c in _OTHERS])
    spark.sql(
        f"INSERT OVERWRITE {table} PARTITION (total = false, batch = {batch}) SELECT * FROM {{latest}}",
        latest=latest,
    )
    versions = spark.table(table)
    merged = versions.where(f"total AND batch < {batch}").agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
    if batch % total_every == total_every - 1:
        # Partitions that a plan names only as it writes them may be in a table that it reads.
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        since = versions.where(f"NOT total AND batch > {merged} AND batch <= {batch}")
        since.withColumns({"total": F.lit(True), "batch": F.lit(batch).cast("long")}).write.insertInto(table, overwrite=True)
    # Read back, so that the planner knows its size: the versions of a small trigger are broadcast.
    new = versions.where(f"NOT total AND batch = {batch}")
    earlier = versions.where(f"batch < {batch} AND (total OR batch > {merged})").join(new, "order_id", "left_semi")
    won = (
        new.select("order_id", _version().alias("new"))
        .join(_latest(earlier, "old"), "order_id", "left").where("old IS NULL OR new > old")
    )
    changes = F.explode(F.array(_change("new", 1), _change("old", -1)))
    return won.select(changes.alias("c")).select("c.*").where("version IS NOT NULL")


def _sales(changes: DataFrame) -> DataFrame:
    order = F.from_json("version", ORDER_SCHEMA)
    read = changes.select("change", order.alias("o")).select(
        parse_order_time(F.col("o.order_timestamp")).cast("date").alias("order_date"),
        F.col("o.restaurant_id").alias("restaurant_id"), "change",
        F.when(F.col("o.order_status_id") == 1, F.col("change")).otherwise(0).alias("delivered"),
        units(F.col("o.total_amount")).alias("cents"),
    )
    return read.groupBy("order_date", "restaurant_id").agg(
        F.sum("change").alias("orders"),
        F.sum("delivered").alias("delivered"),
        F.coalesce(F.sum(F.col("cents") * F.col("delivered")), F.lit(0)).cast("decimal(38,0)").alias("cents"),
    )


def _add_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy("order_date", "restaurant_id").agg(
        F.sum("orders").alias("orders"), F.sum("delivered").alias("delivered"),
        F.sum("cents").cast("decimal(38,0)").alias("cents"),
    )


def _since_total(table: str, before: str = "true") -> str:
    """The changes that count at present: the last total and all that came after it."""
    last = f"SELECT coalesce(max(batch), 0) FROM {table} WHERE total AND {before}"
    return f"SELECT * FROM {table} WHERE {before} AND batch >= ({last})"


def _write(table: str, total_every: int, changes: DataFrame, batch: int) -> None:
    sales, total = _sales(changes), batch % total_every == total_every - 1
    if total:
        earlier = changes.sparkSession.sql(_since_total(table, f"batch < {batch}"))
        sales = _add_up(earlier.select(sales.columns).unionByName(sales)).where("orders <> 0")
        sales = sales.checkpoint()  # a table can't be overwritten by a plan that reads it
    changes.sparkSession.sql(
        f"INSERT OVERWRITE {table} PARTITION (total = {total}, batch = {batch}) SELECT * FROM {{sales}}",
        sales=sales,
    )


def keep_daily_sales(
    lake: Lake, staged_table: str = "stg_orders", trigger: str = DEFAULT_TRIGGER,
    total_every: int = TOTAL_EVERY,
) -> StreamingQuery:
    """Keep the view ``daily_sales`` current from the staging stream.

    One row per order date (NULL if the order time is invalid) and restaurant:
    its orders, delivered orders and their revenue. A stopped stream resumes from
    its checkpoint and counts nothing twice.
    """
    table = lake.qualified(CHANGES)
    if lake.exists(CHANGES) and not lake.exists(VERSIONS):  # no versions to compare with: filled anew
        lake.spark.sql(f"DROP TABLE {table}")
        lake.set_checkpoint(VIEW, lake.new_checkpoint(VIEW))
    lake.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (order_date DATE, restaurant_id BIGINT, orders BIGINT,"
        f" delivered BIGINT, cents DECIMAL(38,0), total BOOLEAN, batch BIGINT)"
        f" USING {lake.fmt} PARTITIONED BY (total, batch)"
    )
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {lake.qualified(VIEW)} AS SELECT order_date, restaurant_id,"
        f" sum(orders) AS orders, sum(delivered) AS delivered,"
        f" CAST(sum(cents) AS DOUBLE) / 100 AS revenue"
        f" FROM ({_since_total(table)}) GROUP BY order_date, restaurant_id HAVING sum(orders) > 0"
    )
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_SCHEMA)
    versions = lake.qualified(VERSIONS)
    lake.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {versions} ({fields}, total BOOLEAN, batch BIGINT)"
        f" USING {lake.fmt} PARTITIONED BY (total, batch)"
    )

    def keep(orders: DataFrame, batch: int) -> None:
        _write(table, total_every, _version_changes(versions, total_every, orders, batch), batch)

    orders = conform(stream_table(lake, staged_table), ORDER_SCHEMA)
    return start(orders.writeStream.foreachBatch(keep), lake, VIEW, trigger)
