"""Take fields that payloads newly carry into the staged orders, for old messages too."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlake.plans import replacing
from orderlake.sources.tables import Lake
from orderlake.streaming import streams


def add_order_fields(lake: Lake, fields: T.StructType) -> DataFrame:
    """Add ``fields`` of the payloads to ``stg_orders``, after its other columns; returns the table.

    Landed messages are parsed again with the wider schema. Fields are NULL where a
    payload lacks them, and in the bulk history. Staging then goes on with the new
    fields and stages no row again. Fields that the table already has are left alone;
    with no new field nothing is rewritten.

    Landing may go on meanwhile, but streams that write or read ``stg_orders`` must be
    stopped. The tables they derive from it are filled anew when they start again.
    """
    replacing.finish(lake)
    present = streams.staged_fields(lake)
    known = {f.name.lower(): f for f in present}
    new = [f for f in fields if f.name.lower() not in known]
    for field in fields:
        old = known.get(field.name.lower(), field)
        if (old.name, old.dataType) != (field.name, field.dataType):
            raise ValueError(f"stg_orders already has {old.name} as {old.dataType.simpleString()}")
    if not new:
        return lake.table("stg_orders")
    wider = T.StructType([*present, *[T.StructField(f.name, f.dataType) for f in new]])
    copy, checkpoint = replacing.copy_of("stg_orders"), lake.new_checkpoint("stg_orders")

    def write(batch: DataFrame, _: int) -> None:
        lake.replace(batch, copy)

    # One batch takes all that has landed, so the copy holds exactly what its checkpoint has passed.
    orders = streams.merged_orders(lake, wider, max_files_per_trigger=None)
    streams.drain(
        orders.writeStream.foreachBatch(write).option("checkpointLocation", f"{lake.root}/{checkpoint}")
        .trigger(availableNow=True).start()
    )
    lake.spark.catalog.refreshTable(lake.qualified(copy))  # written by the stream's session
    replacing.begin(lake, stg_orders=checkpoint)
    replacing.finish(lake)
    return lake.table("stg_orders")
