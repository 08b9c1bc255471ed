"""Exact money arithmetic.

Decimal division in Spark keeps a limited number of places (six when the
operands are wide), so ``round(a / b * 100, 2)`` can round twice and land one
hundredth off. Ratios here are computed once, in integers: with ``n`` and ``d``
in minor units, ``sign * ((2|n| + |d|) div 2|d|)`` is ``n / d`` rounded half away
from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _units(c: Column, scale: int) -> Column:
    """An exact value of the given scale as an integer count of its smallest unit."""
    return (c * F.lit(10**scale)).cast(T.DecimalType(38, 0)) if scale else c.cast(T.DecimalType(38, 0))


def exact_ratio(
    num: Column | str,
    den: Column | str,
    times: int = 1,
    digits: int = 2,
    num_scale: int = 2,
    den_scale: int = 2,
    precision: int = 10,
) -> Column:
    """``num / den * times`` rounded half away from zero to ``digits`` places.

    ``num`` and ``den`` are exact values (decimal or integer) with the given
    scales. The result is ``decimal(precision, digits)``, NULL when either input
    is NULL, ``den`` is zero or the ratio does not fit that type.
    """
    n = _units(_col(num), num_scale)
    d = _units(_col(den), den_scale)
    shift = digits + den_scale - num_scale
    if shift >= 0:
        n = n * F.lit(times * 10**shift).cast(T.DecimalType(38, 0))
    else:
        n = n * F.lit(times).cast(T.DecimalType(38, 0))
        d = d * F.lit(10 ** (-shift)).cast(T.DecimalType(38, 0))
    d_safe = F.when(d != 0, d)
    q = _integral_div(F.lit(2) * F.abs(n) + F.abs(d_safe), F.lit(2) * F.abs(d_safe))
    sign = F.when((n < 0) != (d_safe < 0), F.lit(-1)).otherwise(F.lit(1))
    scaled = q * sign * F.lit(Decimal(1).scaleb(-digits))
    return scaled.try_cast(T.DecimalType(precision, digits))


def _integral_div(a: Column, b: Column) -> Column:
    """Exact ``a div b`` for non-negative integral decimals, as ``decimal(38,0)``.

    The remainder is subtracted first so that the decimal division is exact and
    no intermediate rounding can carry the quotient up to the next integer.
    """
    a = a.cast(T.DecimalType(38, 0))
    b = b.cast(T.DecimalType(38, 0))
    return ((a - a % b) / b).cast(T.DecimalType(38, 0))


def round_money(c: Column | str, digits: int = 2) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    return F.round(_col(c), digits)


def safe_double_ratio(num: Column | str, den: Column | str) -> Column:
    """Floating-point quotient; NULL when the divisor is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
