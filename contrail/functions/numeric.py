"""Exact numeric column expressions: ratios, rounding and flags.

Percentages and means are rounded from exact integer or decimal arithmetic, never through
a double, so that a value lying exactly on a half rounds the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schema import PERCENT_TYPE


def match_flag(predicted: Column, actual: Column) -> Column:
    """1 when both labels are present and equal, else 0 (a missing label is never a match)."""
    return F.when(predicted == actual, F.lit(1)).otherwise(F.lit(0)).cast("int")


def ceil_div(n: Column, size: int) -> Column:
    """Number of pages of ``size`` rows needed for ``n`` rows; 0 for none."""
    if size < 1:
        raise ValueError("size must be at least 1")
    return F.call_function("div", n.cast("long") + F.lit(size - 1), F.lit(size).cast("long"))


def _scaled_quotient(num: Column, den: Column, places: int, factor: int = 1) -> tuple[Column, Column, Column]:
    """Floor, remainder and divisor of ``factor * num * 10^places / den`` for non-negative integers."""
    scale = factor * 10 ** places
    n = (num.cast("decimal(38,0)") * F.lit(scale).cast("decimal(38,0)")).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    # Decimal remainder is exact, and (n - r) / d is then an exact integer.
    r = (n % d).cast("decimal(38,0)")
    q = ((n - r) / d).cast("decimal(38,0)")
    return q, r, d


def ratio_half_up(num: Column, den: Column, places: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` for non-negative counts, rounded half away from zero; null if den is 0."""
    q, r, d = _scaled_quotient(num, den, places, factor)
    rounded = q + F.when(r * 2 >= d, 1).otherwise(0)
    return F.when(den > 0, (rounded / F.lit(10 ** places)).cast(PERCENT_TYPE if places == 2 else f"decimal(38,{places})"))


def ratio_half_even(num: Column, den: Column, places: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` for non-negative counts, rounded half to even; null if den is 0."""
    q, r, d = _scaled_quotient(num, den, places, factor)
    up = (r * 2 > d) | ((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    return F.when(den > 0, (rounded / F.lit(10 ** places)).cast(PERCENT_TYPE if places == 2 else f"decimal(38,{places})"))


def percent_half_up(part: Column, whole: Column, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded half away from zero to ``places`` decimals."""
    return ratio_half_up(part, whole, places, factor=100)


def percent_half_even(part: Column, whole: Column, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded half to even to ``places`` decimals; 0 when whole is 0."""
    return F.coalesce(ratio_half_even(part, whole, places, factor=100),
                      F.lit(0).cast(PERCENT_TYPE if places == 2 else f"decimal(38,{places})"))


def decimal_mean_half_up(total: Column, count: Column, scale: int, places: int = 2) -> Column:
    """Exact mean ``total / count`` of decimals with ``scale`` digits, rounded half away from zero.

    ``total`` is an exact decimal sum; it is turned into an integer of units of 10^-scale,
    so the only rounding is the final one.
    """
    units = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    mag = F.abs(units)
    den = count.cast("decimal(38,0)") * F.lit(10 ** scale).cast("decimal(38,0)")
    q, r, d = _scaled_quotient(mag, den, places)
    rounded = (q + F.when(r * 2 >= d, 1).otherwise(0)) * F.signum(units).cast("decimal(1,0)")
    return F.when(count > 0, (rounded / F.lit(10 ** places)).cast(f"decimal(38,{places})"))


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(col, places).cast(f"decimal(38,{places})")
