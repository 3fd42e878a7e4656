"""Exact arithmetic helpers.

Money stays ``decimal(18,2)`` from the scan to the last step.  Ratios are
rounded half away from zero from the exact rational value with integer
division, so no intermediate rounding of a decimal quotient can flip the
last digit; only the final value is cast to ``double``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,4)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num, den, scale: int = 2, factor: int = 1) -> Column:
    """``num * factor / den`` rounded half away from zero to ``scale`` decimals.

    Returns ``decimal(38, scale)``; null when either side is null or the
    denominator is 0.  Inputs may be integers or decimals with at most four
    decimal places (sums of money, counts, sums of ratings).
    """
    n = _col(num).cast(_WIDE) * F.lit(factor * 10 ** scale)
    d = F.nullif(_col(den).cast(_WIDE), F.lit(0).cast(_WIDE))
    units = _idiv(F.lit(2) * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    return (signed.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")


def _idiv(a: Column, b: Column) -> Column:
    """Exact integral quotient of two non-negative decimals, as ``bigint``."""
    return F.call_function("div", a, b)


def ratio(num, den, scale: int = 2, factor: int = 1, zero=0.0) -> Column:
    """Rounded ratio as ``double``; ``zero`` when the denominator is 0 or null."""
    d = _col(den)
    r = round_ratio(num, d, scale, factor).cast("double")
    if zero is None:
        return r
    return F.when(d.isNull() | (d == 0), F.lit(zero)).otherwise(r)


def pct(num, den, scale: int = 2, zero=0.0) -> Column:
    """Percentage ``num / den * 100`` rounded half away from zero."""
    return ratio(num, den, scale, 100, zero)


def money(total) -> Column:
    """An exact decimal sum, rounded half away from zero to cents, as double."""
    return F.round(_col(total).cast("decimal(38,4)"), 2).cast("double")


def pct_change(current, previous, scale: int = 1) -> Column:
    """``(current - previous) / |previous| * 100``; null when previous is 0 or null."""
    cur, prev = _col(current), _col(previous)
    return round_ratio(cur - prev, F.abs(prev), scale, 100).cast("double")


def decimal_mean(values, scale: int = 2) -> Column:
    """Mean of a numeric column, exact then rounded; an aggregate expression.

    Doubles are summed as ``decimal(38,4)``, which is exact for ratings that
    are multiples of 1/4 and for whole numbers.
    """
    v = _col(values)
    return round_ratio(F.sum(v.cast("decimal(28,4)")), F.count(v), scale).cast("double")
