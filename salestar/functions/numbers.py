"""Exact arithmetic helpers built from Spark column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator, computed exactly and rounded once, half away from zero.

    Decimal division keeps only a few digits, so rounding its quotient could
    round twice.  For n >= 0 and d > 0, round(n / d, k) is the whole part of
    (2 n 10^k + d) / 2 d in units of 10^-k; taking the remainder off first makes
    that division exact.  NULL when the denominator is 0 or either side is NULL.
    Returns decimal(38, places).
    """
    n = numerator.cast("decimal(38,6)")
    d = denominator.cast("decimal(38,6)")
    divisor = (F.abs(d) * F.lit(2)).cast("decimal(38,6)")
    dividend = (F.abs(n) * F.lit(Decimal(2 * 10**places)) + F.abs(d)).cast("decimal(38,6)")
    whole = ((dividend - dividend % divisor) / divisor).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    return F.when(d != 0, (signed * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(38,{places})"))


def round_count_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """round_ratio for non-negative integer counts, as decimal(18, places)."""
    return round_ratio(numerator, denominator, places).cast(f"decimal(18,{places})")
