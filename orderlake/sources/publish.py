"""Serialising orders as broker messages and sending them.

Each order becomes one JSON object with every field present and NULLs written
as ``null`` (``to_json`` drops NULL fields unless told otherwise). Parsing the
value with :func:`orderlake.sources.messages.parse_orders` gives the order
back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.messages import login_options


@dataclass(frozen=True)
class KafkaSink:
    """Topic to send to; credentials as for :class:`~orderlake.sources.messages.KafkaSource`."""

    bootstrap_servers: str
    topic: str
    username: str | None = None
    password: str | None = None

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.topic,
            **login_options(self.username, self.password),
        }


@dataclass(frozen=True)
class FileSink:
    """Folder of JSON Lines message files, one message per line."""

    folder: str


def order_messages(orders: DataFrame) -> DataFrame:
    """``(order_id, value)``: each order as one JSON message with NULLs kept."""
    value = F.to_json(
        F.struct(*[F.col(c) for c in ORDER_COLUMNS]), {"ignoreNullFields": "false"}
    )
    return orders.select(F.col("order_id"), value.alias("value"))


def publish(messages: DataFrame, sink: KafkaSink | FileSink) -> None:
    """Send every message; any failed send fails the job, none is skipped.

    No message key is set, as orders are not keyed on the topic.
    """
    if isinstance(sink, KafkaSink):
        (
            messages.select(F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .options(**sink.options())
            .save()
        )
    else:
        messages.select("value").write.mode("append").text(sink.folder)
