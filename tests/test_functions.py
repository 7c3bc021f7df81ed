"""Order-time parsing and exact rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions import format_order_time, parse_order_time, rounded_ratio


@pytest.mark.parametrize("text, expected", [
    ("2026-03-04T18:09:55.678459", dt.datetime(2026, 3, 4, 18, 9, 55, 678459)),
    ("2026-03-04T18:09:55", dt.datetime(2026, 3, 4, 18, 9, 55)),
    ("2026-03-04 18:09:55.5", dt.datetime(2026, 3, 4, 18, 9, 55, 500000)),
    ("2026-03-04T18:09:55Z", dt.datetime(2026, 3, 4, 18, 9, 55)),
    ("2024-02-29T00:00:00", dt.datetime(2024, 2, 29)),
    ("2026-02-29T00:00:00", None),
    ("2026-03-04T24:00:00", None),
    ("2026-03-04T18:09:60", None),
    ("2026-03-04T18:09:55.1234567", None),
    ("2026-03-04T18:09:55.", None),
    ("2026-3-4T18:09:55", None),
    ("N/A", None),
    ("", None),
    (None, None),
])
def test_parse_order_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_order_time(F.col("t"))).first()[0] == expected


def test_format_order_time_drops_a_zero_fraction(spark):
    df = spark.createDataFrame([("2026-03-04 18:09:55",), ("2026-03-04 18:09:55.000100",)], "t string")
    got = [r[0] for r in df.select(format_order_time(F.col("t").cast("timestamp_ntz"))).collect()]
    assert got == ["2026-03-04T18:09:55", "2026-03-04T18:09:55.000100"]


@pytest.mark.parametrize("num, den, places, expected", [
    (1005, 1000, 2, 1.01),
    (-1005, 1000, 2, -1.01),
    (1004999, 1000000, 2, 1.0),
    (2, 3, 1, 0.7),
    (1, 6, 1, 0.2),
    (0, 5, 2, 0.0),
    (5, 0, 2, None),
    (10**15 + 5, 10, 0, 10**14 + 1),
])
def test_rounded_ratio_is_exact_half_away_from_zero(spark, num, den, places, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(rounded_ratio(F.col("n"), F.col("d"), places)).first()[0] == expected


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-10**6, 10**6)), min_size=1, max_size=12),
       st.sampled_from([1, 2]))
def test_exact_average_equals_decimal_half_up(spark, cents, places):
    from decimal import ROUND_HALF_UP, Decimal

    from orderlake.functions import avg_from_units, sum_units

    values = [None if c is None else c / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(sum_units(F.col("x")).alias("s"), F.count("x").alias("n")).select(
        avg_from_units(F.col("s"), F.col("n"), 2, places)).first()[0]
    present = [Decimal(c) / 100 for c in cents if c is not None]
    if not present:
        assert got is None
        return
    exact = sum(present) / len(present)
    want = float(exact.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))
    assert got == want
