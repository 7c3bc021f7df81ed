"""Broker order messages: subscribe, decode and parse.

Live orders arrive as broker records whose ``value`` is one UTF-8 JSON object
of the 31 order fields. :class:`KafkaSource` subscribes to the topic over
SASL_SSL/PLAIN (the Kafka connector must be on the classpath);
:class:`FileMessageSource` replays records with the same envelope from a
folder of files, for backfills and tests. Both give the same streaming
DataFrame, so everything downstream is source-agnostic.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import ENVELOPE_SCHEMA, ORDER_SCHEMA


def login_options(username: str | None, password: str | None) -> dict[str, str]:
    """Connector options to sign in over SASL_SSL/PLAIN; none without a user name."""
    if username is None:
        return {}
    user, secret = (
        text.replace("\\", "\\\\").replace('"', '\\"') for text in (username, password or "")
    )
    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{user}" password="{secret}";'
        ),
    }


@dataclass(frozen=True)
class KafkaSource:
    """Subscription to one topic, from the earliest offset, failing on data loss."""

    #: The setting that bounds what one batch takes; None takes all there is.
    PACE: ClassVar[str] = "max_offsets_per_trigger"

    bootstrap_servers: str
    topic: str
    username: str | None = None
    password: str | None = None
    max_offsets_per_trigger: int | None = 10_000
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = True
    request_timeout_ms: int = 10_000
    session_timeout_ms: int = 10_000

    def options(self) -> dict[str, str]:
        pace = self.max_offsets_per_trigger
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **({"maxOffsetsPerTrigger": str(pace)} if pace else {}),
            "kafka.request.timeout.ms": str(self.request_timeout_ms),
            "kafka.session.timeout.ms": str(self.session_timeout_ms),
            **login_options(self.username, self.password),
        }


@dataclass(frozen=True)
class FileMessageSource:
    """Envelope records stored as files, picked up as they appear.

    ``path`` is a folder or a glob pattern: ``<root>/order_messages.{parquet}``
    matches the dataset whether it is one file or a folder of part files.
    ``glob``, when given, keeps only the file names it matches. Files are taken
    whole, so pacing is by ``max_files_per_trigger``.
    """

    PACE: ClassVar[str] = "max_files_per_trigger"

    path: str
    glob: str | None = None
    fmt: str = "parquet"
    max_files_per_trigger: int | None = 1000


MessageSource = KafkaSource | FileMessageSource


def read_messages(spark: SparkSession, source: MessageSource) -> DataFrame:
    """Stream of broker envelopes (key, value, topic, partition, offset, timestamp, timestampType)."""
    if isinstance(source, KafkaSource):
        return spark.readStream.format("kafka").options(**source.options()).load()
    reader = spark.readStream.format(source.fmt).schema(ENVELOPE_SCHEMA)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    return reader.load(source.path)


def read_messages_batch(spark: SparkSession, source: MessageSource) -> DataFrame:
    """Every message currently in the source, as a batch DataFrame."""
    if isinstance(source, KafkaSource):
        opts = {k: v for k, v in source.options().items() if k != "maxOffsetsPerTrigger"}
        return spark.read.format("kafka").options(**opts).load()
    reader = spark.read.format(source.fmt).schema(ENVELOPE_SCHEMA)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return reader.load(source.path)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Keep the envelope and add the payload as text in ``order_raw`` (NULL stays NULL)."""
    return messages.withColumn("order_raw", F.col("value").cast("string"))


#: Payloads are strict JSON.
PAYLOAD_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _is_one_object(text: Column) -> Column:
    trimmed = F.trim(text, F.lit(" \t\r\n"))  # what JSON counts as white space
    return trimmed.startswith("{") & trimmed.endswith("}")


def computed_once(value: Column) -> Column:
    """``value``, computed in one place even if later steps filter by it.

    Catalyst copies a filter on a column below the step that makes it, and with
    it all that the column is made from, such as a JSON parse. It doesn't do so
    past a random number, so the value gets a condition with one that is always met.
    """
    return F.when(F.rand(0) + 1 > 0, value)


def parse_orders(
    raw: DataFrame, text_col: str = "order_raw", fields: T.DataType = ORDER_SCHEMA
) -> DataFrame:
    """Parse each payload into typed ``fields``, by default the 31 of an order, one row per message.

    Parsing is permissive: a NULL or unreadable payload gives an all-NULL row,
    a field whose value does not fit its type is NULL on its own, a JSON whole
    number fits a double, absent fields are NULL and extra fields are dropped.
    Text is kept exactly as sent.
    """
    return with_order(raw, text_col, fields).select("order.*")


def with_order(
    raw: DataFrame, text_col: str = "order_raw", fields: T.DataType = ORDER_SCHEMA
) -> DataFrame:
    """Add each payload's typed fields as the column ``order``: NULL if it is not one object.

    ``fields`` is what the object is read as, a struct or a map.
    """
    text = F.col(text_col)
    # The text is parsed as the only element of an array inside an object that
    # ends with a key made from the text's own hash. The key is found only if
    # all before it was read, so one parse both reads the fields and proves that
    # the payload is exactly one complete object. A value out of its type's range
    # is then NULL on its own.
    # The parse is its own projection: the next one reads it more than once, which
    # keeps Catalyst from inlining (and so repeating) the parse.
    end = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit('{"order":['), text, F.lit('],"'), end, F.lit('":null}'))
    parsed = F.from_json(
        F.when(_is_one_object(text), wrapped),
        T.MapType(T.StringType(), T.ArrayType(fields)),
        PAYLOAD_OPTIONS,
    )
    read = F.col("_read")
    orders = F.map_values(read)[0]
    whole = (F.size(read) == 2) & (F.map_keys(read)[1] == end) & (F.size(orders) == 1)
    return (
        raw.select("*", parsed.alias("_read"))
        .select(*raw.columns, computed_once(F.when(whole, orders[0])).alias("order"))
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Envelopes straight to order records (decode, then parse)."""
    return parse_orders(decode_messages(messages))
