"""Streaming ingest: bronze landing, silver staging and live enrichment."""

from orderlake.streaming.streams import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    drain,
    land_bronze,
    stage_orders,
    start_append,
    stream_enriched_orders,
    stream_table,
)

__all__ = [
    "AVAILABLE_NOW",
    "DEFAULT_TRIGGER",
    "drain",
    "land_bronze",
    "stage_orders",
    "start_append",
    "stream_enriched_orders",
    "stream_table",
]
