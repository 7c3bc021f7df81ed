"""Order-time parsing and formatting as JVM-side column expressions.

Order times travel as zoneless ISO-8601 text. A time is valid when it is
``YYYY-MM-DD``, then ``T`` or a space, then ``HH:MM:SS`` with an optional
fraction of one to six digits and an optional trailing ``Z``, and names a real
calendar time. It is read as written, with no zone shift, into
``timestamp_ntz``. Anything else becomes NULL rather than failing the job
(Spark's ANSI cast would throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid order time.
ORDER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"

# About four thousand years.
MOST_MINUTES = 2_000_000_000


def parse_order_time(text: Column) -> Column:
    """``timestamp_ntz`` of a valid order time, else NULL.

    The pattern fixes the shape; ``try_cast`` rejects impossible calendar
    values such as February 30 or hour 24.
    """
    normalized = F.translate(text, "TZ", " ")
    return F.when(
        text.rlike(ORDER_TIME_PATTERN), normalized.try_cast("timestamp_ntz")
    )


def as_utc(ts: Column) -> Column:
    """The instant that a zoneless time names when read as UTC, whatever the session's zone."""
    return F.concat(ts.cast("string"), F.lit("Z")).try_cast("timestamp")


def order_hour(text: Column) -> Column:
    """Hour of day (int) of a valid order time, else NULL."""
    return F.hour(parse_order_time(text))


def format_order_time(ts: Column) -> Column:
    """ISO text ``YYYY-MM-DDTHH:MM:SS``, plus ``.ffffff`` only for a non-zero fraction.

    ``ts`` has no zone, and the text doesn't depend on the session's. A time
    outside the years 1 to 9999 has no such text and gives NULL.
    """
    text = F.translate(ts.cast("string"), " ", "T")
    exact = F.when(F.length(text) <= 19, text).otherwise(F.rpad(text, 26, "0"))
    return F.when(F.year(ts).between(1, 9999), exact)


def add_minutes(ts: Column, minutes: Column) -> Column:
    """Calendar arithmetic with no zone: ``ts`` plus a whole number of minutes.

    NULL for more than MOST_MINUTES either way, which no calendar time survives.
    """
    near = minutes.between(-MOST_MINUTES, MOST_MINUTES)
    return F.when(near, F.timestamp_add("MINUTE", F.when(near, minutes), ts))
