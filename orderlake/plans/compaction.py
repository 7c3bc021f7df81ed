"""Merge the many small files that frequent triggers leave in the tables that streams append to."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.orders import enrich_orders
from orderlake.plans import replacing
from orderlake.plans.refresh import lookup_tables
from orderlake.plans.replacing import copy_of
from orderlake.sources.messages import MessageSource, parse_orders, read_messages
from orderlake.sources.tables import Lake
from orderlake.streaming import streams

TABLES = ("orders_raw", "stg_orders", "enriched_orders")
TARGET_BYTES = 128 * 1024 * 1024


def files_of(lake: Lake, table: str) -> tuple[int, int, int]:
    """A table's rows, the data files that hold them, and their size in bytes."""
    files = (
        lake.table(table).groupBy("_metadata.file_path")
        .agg(F.count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes"))
    )
    counted = files.agg(F.sum("rows"), F.count("*"), F.sum("bytes")).first()
    return tuple(n or 0 for n in counted)


def _too_many(files: int, size: int, target: int) -> bool:
    return files > 1 + 2 * size / target


def _write_merged(lake: Lake, table: str, files: int, size: int, target: int) -> None:
    """Write a table's copy in files of about ``target`` bytes, and never in more than it has."""
    while True:
        files = max(1, min(files, ceil(size / target)))
        # Neighbouring pieces are joined without a shuffle.
        lake.replace(lake.table(table).coalesce(files), copy_of(table))
        _, files, size = files_of(lake, copy_of(table))
        if not _too_many(files, size, target):  # rows of many small files may compress far better together
            return


def compact_tables(lake: Lake, messages: MessageSource, target: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of the three tables that order streams append to, changing no row.

    If one of them has more than ``1 + 2 * size / target`` files, all three are rewritten,
    since each stream's output follows from where it stands in its input; otherwise
    nothing is. The old files stay until the copies are complete. The streams must be
    stopped meanwhile and then go on without losing or repeating a row (see
    :mod:`orderlake.plans.replacing`). ``messages`` is the source that ``orders_raw`` is
    landed from. Returns (table_name, row_count, files_before, files_after).
    """
    replacing.finish(lake)
    # All that has landed is staged and enriched, so the new checkpoints may pass over it.
    now = streams.AVAILABLE_NOW
    streams.drain(streams.land_bronze(read_messages(lake.spark, messages), lake, trigger=now))
    streams.drain(streams.stage_orders(lake, trigger=now))
    streams.drain(streams.stream_enriched_orders(lake, lookup_tables(lake), trigger=now))
    before = {name: files_of(lake, name) for name in TABLES}
    if any(_too_many(files, size, target) for _, files, size in before.values()):
        for name, (_, files, size) in before.items():
            _write_merged(lake, name, files, size, target)
        checkpoint = lake.new_checkpoint("orders_raw")
        late = replacing.pass_over_landed(lake, messages, checkpoint)
        if not late.isEmpty():  # sent since landing was stopped: landed, staged and enriched with the rest
            staged = parse_orders(late, fields=streams.staged_fields(lake))
            for name, rows in zip(TABLES, (late, staged, enrich_orders(staged, lookup_tables(lake)))):
                rows.coalesce(1).write.mode("append").format(lake.fmt).saveAsTable(lake.qualified(copy_of(name)))
        lake.spark.sql(f"DROP TABLE {lake.qualified('late_messages')}")
        replacing.begin(lake, orders_raw=checkpoint)
        replacing.finish(lake)
    report = []
    for name in TABLES:
        rows, files, _ = files_of(lake, name)
        report.append((name, rows, before[name][1], files))
    return lake.spark.createDataFrame(
        report, "table_name string, row_count long, files_before long, files_after long"
    )
