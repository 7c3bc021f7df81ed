"""Replace tables that streams write and read by rewritten copies, without repeating a row.

A stream takes every new file of a table it reads, so a rewritten table would be
taken again, and the files that streams append are listed in a log that only
streams write. So rewritten rows are put in place by a stream of one batch, and the
streams go on from new checkpoints whose first batch passes over what is there:

1. Tables are rewritten beside the old ones, as ``copy_of`` names them.
2. The lake is marked (``begin``). From here on, streams refuse to start and a run
   that stops is finished by the next (``finish``).
3. Each table is replaced and its copy dropped, the streams' inputs first.

The streams that write or read a replaced table must be stopped meanwhile.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from orderlake.sources.messages import MessageSource, decode_messages, read_messages
from orderlake.sources.tables import Lake
from orderlake.streaming import streams

#: Tables in the order in which they are replaced: a stream's input before its output.
TABLES = ("orders_raw", "bulk_orders", "stg_orders", "enriched_orders", "silver_obt", "fact_orders", "dim_customer")
#: Tables that streams derive from the staged orders, and those streams' names.
DERIVED = {
    "enriched_orders": "enriched_orders", "daily_sales_changes": "daily_sales", "daily_sales_versions": "daily_sales",
}


def copy_of(name: str) -> str:
    return f"{name}__copy"


def begin(lake: Lake, **checkpoints: str) -> None:
    """All copies are finished; ``checkpoints`` are those that streams go on from, by table."""
    for table in ("orders_raw", "stg_orders"):
        lake.set(f"goes_on.{table}", checkpoints.get(table, ""))
    lake.set(streams.REPLACING, "yes")


def finish(lake: Lake) -> None:
    """Replace every table that has a finished copy; can be repeated from any point.

    Tables derived from replaced staged orders that have no copy are dropped, and
    filled anew when their streams start again.
    """
    if not lake.setting(streams.REPLACING):
        return
    for name in TABLES:
        copy = copy_of(name)
        if not lake.exists(copy):
            continue
        if name == "orders_raw":
            streams.replace_streamed(lake, copy, name, lake.setting("goes_on.orders_raw"))
        elif name == "stg_orders":
            checkpoint = lake.setting("goes_on.stg_orders") or streams.pass_over_staged(lake)
            streams.replace_streamed(lake, copy, name, checkpoint)
            for table, sink in DERIVED.items():
                if lake.exists(table) and not lake.exists(copy_of(table)):
                    lake.spark.sql(f"DROP TABLE {lake.qualified(table)}")
                    lake.set_checkpoint(sink, lake.new_checkpoint(sink))
        elif name == "enriched_orders":
            streams.replace_streamed(lake, copy, name, streams.pass_over(lake, name, "stg_orders"))
        else:
            lake.replace(lake.table(copy).drop("_erased"), name)
        lake.spark.sql(f"DROP TABLE {lake.qualified(copy)}")
    lake.set(streams.REPLACING, "")


def pass_over_landed(lake: Lake, source: MessageSource, checkpoint: str) -> DataFrame:
    """Take all present messages into a new checkpoint; those not landed yet are returned."""
    place = ["topic", "partition", "offset"]
    landed = lake.table("orders_raw").select(place)
    schema = lake.table("orders_raw").schema
    lake.replace(lake.spark.createDataFrame([], schema), "late_messages")

    def keep_late(batch: DataFrame, _: int) -> None:
        # Only places are compared, so payloads aren't shuffled; few messages are late.
        late = lake.replace(batch.select(place).join(landed, place, "left_anti").distinct(), "late_places")
        new = decode_messages(batch).join(late, place, "left_semi")
        lake.replace(new.select(schema.names), "late_messages")

    messages = read_messages(lake.spark, replace(source, **{source.PACE: None}))
    streams.drain(
        messages.writeStream.foreachBatch(keep_late).option("checkpointLocation", f"{lake.root}/{checkpoint}")
        .trigger(availableNow=True).start()
    )
    lake.spark.sql(f"DROP TABLE IF EXISTS {lake.qualified('late_places')}")
    lake.spark.catalog.refreshTable(lake.qualified("late_messages"))  # written by the stream's session
    return lake.table("late_messages")
