"""Scalar column expressions shared by the operators (all built-in, JVM-side)."""

from orderlake.functions.exact import (
    avg_from_units,
    percent,
    rounded_ratio,
    sum_units,
    units,
    units_to_double,
)
from orderlake.functions.times import (
    ORDER_TIME_PATTERN,
    add_minutes,
    format_order_time,
    order_hour,
    parse_order_time,
)

__all__ = [
    "ORDER_TIME_PATTERN",
    "add_minutes",
    "avg_from_units",
    "format_order_time",
    "order_hour",
    "parse_order_time",
    "percent",
    "rounded_ratio",
    "sum_units",
    "units",
    "units_to_double",
]
