"""Exact decimal rounding for money, minutes and ratings.

Amounts are stored as ``double`` but always hold whole cents. Engines round a
double tie differently (1.005 is 1.01 in one and 1.0 in another), and
``ROUND(AVG(x), 2)`` over doubles can land on the wrong side of a tie. So
aggregates here are worked in integers: a column with ``scale`` decimals is
summed as ``round(x * 10**scale)`` in a wide decimal, and an average of ``S`` over
``n`` values is rounded half away from zero with integer division,

    q = (2 * |S| * 10**places + n * 10**scale) div (2 * n * 10**scale)

then signed and divided by ``10**places``. The result is the correctly
rounded decimal value, returned as the nearest ``double``. All of it stays in
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def units(x: Column, scale: int = 2) -> Column:
    """``x`` as a whole number of ``10**-scale`` units (cents for ``scale=2``).

    NULL for what is no amount: NaN, infinities and numbers of over 26 digits.
    """
    return F.round(x * F.lit(10**scale)).try_cast("decimal(26,0)")


def sum_units(x: Column, scale: int = 2) -> Column:
    """Aggregate: exact sum of ``x`` in ``10**-scale`` units (NULLs skipped)."""
    return F.sum(units(x, scale))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals.

    Both are whole numbers. NULL when the denominator is 0 or NULL.
    """
    num = numerator.cast("decimal(38,0)") * F.lit(10**places)
    den = denominator.cast("decimal(38,0)")
    top = F.abs(num) * 2 + den
    bottom = den * 2
    # Integer division without a rounded intermediate: subtract the remainder
    # first, so the decimal quotient is exact.
    q = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(denominator > 0, signed.cast("double") / F.lit(float(10**places)))


def avg_from_units(total_units: Column, count: Column, scale: int, places: int) -> Column:
    """Average of values summed as ``total_units`` over ``count`` non-NULL values."""
    return rounded_ratio(total_units, count * F.lit(10**scale), places)


def units_to_double(total_units: Column, scale: int = 2) -> Column:
    """A unit sum back to its decimal value, as a ``double`` (NULL stays NULL)."""
    return total_units.cast("double") / F.lit(float(10**scale))


def percent(part: Column, whole: Column, places: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return rounded_ratio(part * F.lit(100), whole, places)
