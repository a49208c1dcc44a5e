"""Exact decimal arithmetic for shares, averages and percentages.

Spark's decimal division keeps a limited number of digits, so rounding its result again can
round twice.  These helpers round a ratio of two exact decimals once, half away from zero,
with integer arithmetic on the unscaled values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _unscaled(value: Column, scale: int) -> Column:
    return (value * F.lit(10 ** scale)).cast(_INT)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative whole decimals: (a - a mod b) / b."""
    return ((a - a % b) / b).cast(_INT)


def round_ratio(num: Column, den: Column, digits: int, num_scale: int = 2,
                den_scale: int = 2, times: int = 1) -> Column:
    """``round(num / den * times, digits)`` half away from zero, as ``decimal(38, digits)``.

    ``num_scale`` and ``den_scale`` are the decimal scales of the inputs (0 for integers).
    The result is NULL when either input is NULL or the divisor is zero.
    """
    n = _unscaled(num, num_scale)
    d = _unscaled(den, den_scale)
    # num / den * times * 10^digits = n * 10^den_scale * times * 10^digits / (d * 10^num_scale)
    numer = (F.abs(n) * F.lit(times * 10 ** (digits + den_scale))).cast(_INT)
    denom = (F.abs(d) * F.lit(10 ** num_scale)).cast(_INT)
    safe = F.when(denom != 0, denom)
    halves = _floor_div((numer * 2 + safe).cast(_INT), (safe * 2).cast(_INT))
    signed = (halves * F.signum(n).cast("int") * F.signum(d).cast("int")).cast(_INT)
    return (signed / F.lit(10 ** digits)).cast(f"decimal(38,{digits})")


def round_money(value: Column, digits: int = 2, scale: int = 2) -> Column:
    """Round an exact decimal half away from zero (Spark's ``round`` on decimals does that)."""
    return F.round(value, digits).cast(f"decimal(38,{digits})") if digits < scale else value


def mean_exact(total: Column, count: Column, digits: int = 2, scale: int = 2) -> Column:
    """Mean of values whose exact ``total`` and ``count`` are known, rounded once."""
    return round_ratio(total, count, digits, num_scale=scale, den_scale=0)


def pct_text(num: Column, den: Column, digits: int, num_scale: int = 2, den_scale: int = 2) -> Column:
    """Percentage ``num / den * 100`` as text with exactly ``digits`` decimals and a '%' sign."""
    return F.concat(round_ratio(num, den, digits, num_scale, den_scale, times=100).cast("string"),
                    F.lit("%"))
