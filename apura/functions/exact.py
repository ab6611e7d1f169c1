"""Exact decimal ratios, rounded half away from zero.

Vote shares and means must be exact: floating-point division rounds 201 of
20,000 to 1.00 instead of 1.01. These helpers divide in 64-bit integers and
only then scale, so ``a / b`` to ``n`` places is

    sign(a) * ((2 * 10**n * |a| + |b|) div (2 * |b|)) / 10**n

which is round-half-away-from-zero of the true quotient. Everything stays a
built-in Column expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """``numerator / denominator`` as ``decimal(38, scale)``, rounded half away from zero.

    Both inputs are integral. A NULL or zero denominator gives NULL.
    """
    a = _col(numerator).cast("long")
    b = _col(denominator).cast("long")
    factor = 10**scale
    abs_a = F.abs(a)
    abs_b = F.abs(b)
    magnitude = F.call_function("div", F.lit(2 * factor) * abs_a + abs_b, F.lit(2) * abs_b)
    negative = (a < 0) != (b < 0)
    quotient = F.when(negative, -magnitude).otherwise(magnitude)
    quotient = F.when(b.isNull() | (b == 0), F.lit(None).cast("long")).otherwise(quotient)
    as_decimal = quotient.cast("decimal(38,0)")
    if scale == 0:
        return as_decimal
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale + 1},{scale})")
    return (as_decimal * unit).cast(f"decimal(38,{scale})")


def percent_of(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """``100 * part / whole`` to ``scale`` places, exactly."""
    return exact_ratio(_col(part).cast("long") * F.lit(100), whole, scale)
