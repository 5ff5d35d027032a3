"""Rounding that gives the same digits on every engine and partitioning.

Reported means and percentages are rounded from their exact rational value.
Averaging doubles and then rounding can land on the wrong side of a tie
(128.2 - 98.2 is 29.999999999999986 in binary floating point), and the result
of a floating-point sum depends on the order partitions are merged.  Scores
carry one decimal, so they are summed as whole tenths (64-bit integers, exact
and order independent) and the quotient is rounded with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_units(value, scale: int = 10) -> Column:
    """A decimal value as a whole number of 1/scale units (tenths by default).

    Exact for values with at most log10(scale) decimals, such as scaled scores.
    """
    return F.round(_col(value) * F.lit(scale)).cast("long")


def _floor_div(x: Column, y: Column) -> Column:
    """Exact floor division of a non-negative long by a positive long."""
    return F.round((x - F.pmod(x, y)) / y).cast("long")


def round_ratio(num, den, digits: int = 1, mode: str = "half_up") -> Column:
    """Round num / den to `digits` decimals, returning a double.

    num and den are exact integers (counts, or sums in exact units); den > 0.
    mode "half_up" sends halves away from zero, "half_even" to the even digit.
    Null when den is null or 0, or num is null.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    power = 10 ** digits
    a = F.abs(num) * F.lit(power)
    if mode == "half_up":
        q = _floor_div(a * 2 + den, den * 2)
    elif mode == "half_even":
        q0 = _floor_div(a, den)
        twice_rest = (a - q0 * den) * 2
        q = (F.when(twice_rest > den, q0 + 1)
             .when((twice_rest == den) & (F.pmod(q0, F.lit(2)) == 1), q0 + 1)
             .otherwise(q0))
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    signed = F.when(num < 0, -q).otherwise(q)
    return (F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None))
            .otherwise(signed.cast("double") / F.lit(float(power))))


def round_value(value, digits: int = 1, mode: str = "half_up") -> Column:
    """Round a double with few decimals exactly (through its shortest decimal form)."""
    d = _col(value).cast("decimal(38,9)")
    r = F.round(d, digits) if mode == "half_up" else F.bround(d, digits)
    return r.cast("double")


def round_difference(a, b, digits: int = 1, mode: str = "half_up") -> Column:
    """Round a - b exactly: both sides are taken at their decimal value first.

    Null when either side is null.
    """
    d = _col(a).cast("decimal(38,9)") - _col(b).cast("decimal(38,9)")
    r = F.round(d, digits) if mode == "half_up" else F.bround(d, digits)
    return r.cast("double")
