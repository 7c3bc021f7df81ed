"""Structured Streaming jobs of the bronze and silver layers.

The streams here are stateless appends. Each sink owns its checkpoint under
the lake's root, so a stopped stream resumes where it left off: a restart
neither repeats nor loses a row, and rows appended to a source later are taken
once. ``trigger`` is a processing-time interval (``"30 seconds"`` for the
always-on jobs) or ``AVAILABLE_NOW``, which processes everything available in
bounded micro-batches and stops, for scheduled refreshes and backfills.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.functions.times import as_utc, parse_order_time
from orderlake.operators.orders import enrich_orders
from orderlake.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from orderlake.sources.datasets import conform
from orderlake.sources.messages import decode_messages, parse_orders, with_order
from orderlake.sources.tables import COMPRESSION, Lake

AVAILABLE_NOW = "available_now"
DEFAULT_TRIGGER = "30 seconds"
#: The lake's setting that keeps streams from starting while tables are replaced.
REPLACING = "replacing"


def start(
    writer: DataStreamWriter, lake: Lake, sink: str, trigger: str, table: str | None = None,
    replacing: bool = False,
) -> StreamingQuery:
    """Start a stream under the sink's own checkpoint, appending to ``table`` if one is given."""
    if lake.setting(REPLACING) and not replacing:
        raise RuntimeError("an unfinished job is replacing the lake's tables; run it again first")
    writer = writer.option("checkpointLocation", lake.checkpoint(sink)).queryName(
        f"{lake.database}.{sink}"
    )
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.toTable(lake.qualified(table)) if table else writer.start()


def start_append(
    df: DataFrame, lake: Lake, table: str, trigger: str = DEFAULT_TRIGGER, sink: str | None = None,
    replacing: bool = False,
) -> StreamingQuery:
    """Append a stream to a lake table under the sink's own checkpoint."""
    writer = df.writeStream.format(lake.fmt).outputMode("append").option("compression", COMPRESSION)
    return start(writer, lake, sink or table, trigger, table, replacing)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``AVAILABLE_NOW`` stream to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def land_bronze(
    messages: DataFrame, lake: Lake, table: str = "orders_raw", trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Land broker messages as they are, adding the payload text as ``order_raw``.

    Nothing is parsed, filtered or deduplicated: a redelivered message is
    landed once per offset.
    """
    return start_append(decode_messages(messages), lake, table, trigger)


# Files per micro-batch when a stream reads a lake table. A bound keeps each
# batch's memory and its recomputation after a lost executor small; with
# ``AVAILABLE_NOW`` the stream still drains everything, in several batches.
MAX_FILES_PER_TRIGGER = 1000


def stream_table(
    lake: Lake, table: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """A lake table as a stream: the rows already there first, then appends."""
    reader = lake.spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.table(lake.qualified(table))


def staged_fields(lake: Lake, table: str = "stg_orders") -> T.StructType:
    """The fields that are staged: an order's, and those added to the table since."""
    present = lake.table(table).schema if lake.exists(table) else ORDER_SCHEMA
    return T.StructType([*ORDER_SCHEMA, *[f for f in present if f.name not in ORDER_COLUMNS]])


def merged_orders(
    lake: Lake, fields: T.StructType, raw_table: str = "orders_raw", bulk_table: str = "bulk_orders",
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream of parsed live messages and the bulk history, which lacks fields added later."""
    live = parse_orders(stream_table(lake, raw_table, max_files_per_trigger), fields=fields)
    bulk = stream_table(lake, bulk_table, max_files_per_trigger)
    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in fields if f.name not in ORDER_COLUMNS]
    return live.unionByName(conform(bulk, ORDER_SCHEMA).select("*", *added))


def stage_orders(
    lake: Lake,
    raw_table: str = "orders_raw",
    bulk_table: str = "bulk_orders",
    table: str = "stg_orders",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Stage parsed live messages and the bulk history into one order table.

    The two streams are unioned by column name under the order schema, with
    nothing deduplicated or repaired. The bulk table is taken once through the
    checkpoint; it must be loaded once and not overwritten, or its rows would
    be staged again. Fields that were added to the table are staged too.
    """
    orders = merged_orders(lake, staged_fields(lake, table), raw_table, bulk_table)
    return start_append(orders, lake, table, trigger)


def pass_over(lake: Lake, sink: str, *tables: str) -> str:
    """A new checkpoint for a sink's stream that has passed over all rows now in its source tables."""
    checkpoint = lake.new_checkpoint(sink)
    # No limit on files, so that one batch takes all; nothing is read of them.
    present = [stream_table(lake, t, None).select(F.lit(1)).where(F.lit(False)) for t in tables]
    drain(
        reduce(DataFrame.union, present).writeStream.format("noop")
        .option("checkpointLocation", f"{lake.root}/{checkpoint}").trigger(availableNow=True).start()
    )
    return checkpoint


def pass_over_staged(lake: Lake) -> str:
    """A new checkpoint for staging that has passed over all landed messages and the bulk history."""
    return pass_over(lake, "stg_orders", "orders_raw", "bulk_orders")


def replace_streamed(lake: Lake, copy: str, table: str, checkpoint: str) -> None:
    """Replace a table that a stream appends to by its rewritten ``copy``.

    Only what streams have written counts as such a table's content, so the copy is
    put in place by a stream of one batch. The table's own stream then goes on from
    ``checkpoint``, which must hold exactly one batch: both logs continue with the next.
    The table gets as many files as the copy has.
    """
    files = lake.table(copy).select("_metadata.file_path").distinct().count()
    lake.spark.sql(f"DROP TABLE IF EXISTS {lake.qualified(table)}")
    rows = stream_table(lake, copy, None).drop("_erased").coalesce(max(files, 1))
    lake.set_checkpoint(table, lake.new_checkpoint(table))
    drain(start_append(rows, lake, table, AVAILABLE_NOW, replacing=True))
    lake.set_checkpoint(table, checkpoint)


def start_ingest(
    messages: DataFrame, lake: Lake, trigger: str = DEFAULT_TRIGGER
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run landing and staging together until they are stopped: (landing, staging).

    ``bulk_orders`` must be loaded; staging takes it once. Each stream has a
    checkpoint of its own, so both can be stopped at any moment and started again.
    """
    landing = land_bronze(messages, lake, trigger=trigger)
    return landing, stage_orders(lake, trigger=trigger)


def land_arrivals(
    messages: DataFrame, lake: Lake, table: str = "message_arrivals", trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Record when each message was sent, landed and its order delivered, without the payload."""
    arrivals = with_order(decode_messages(messages)).select(
        "topic", "partition", "offset", F.col("timestamp").alias("sent_at"),
        F.current_timestamp().alias("landed_at"),
        as_utc(parse_order_time(F.col("order.delivery_timestamp"))).alias("delivered_at"),
        F.sha2("value", 256).alias("payload"),
    )
    return start_append(arrivals, lake, table, trigger)


def stream_enriched_orders(
    lake: Lake,
    lookups: Mapping[str, DataFrame],
    staged_table: str = "stg_orders",
    table: str = "enriched_orders",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Keep an enriched order table current from the staging stream.

    Each new staged row is left-joined to the six static lookups as it
    arrives (a stream-static join, lookups broadcast by size), giving the same
    rows as the batch build over the same staged rows.
    """
    enriched = enrich_orders(stream_table(lake, staged_table), lookups)
    return start_append(enriched, lake, table, trigger)
