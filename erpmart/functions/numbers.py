"""Exact rounding of ratios.

Percentages and means are reported to one decimal with halves rounded away
from zero. Dividing first (in double, or in decimal with six digits) can
round twice and miss a half; these helpers divide whole numbers exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative whole decimals (``b > 0``)."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def rounded_ratio(numerator: Column, denominator: Column, *, scale: int = 1, factor: int = 1) -> Column:
    """``round(factor * numerator / denominator, scale)``, halves away from zero, as ``decimal(18, scale)``.

    ``numerator`` must be a whole number (a count or a sum of whole values)
    and ``denominator`` a positive count; a NULL or zero denominator gives NULL.
    """
    mult = F.lit(factor * 10**scale).cast("decimal(38,0)")
    num = numerator.cast("decimal(38,0)") * mult
    den = denominator.cast("decimal(38,0)")
    magnitude = _floor_div(F.abs(num) * 2 + den, den * 2)
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    out = (signed / F.lit(10**scale).cast("decimal(38,0)")).cast(f"decimal(18,{scale})")
    return F.when(den > 0, out)


def rounded_mean(values: Column, *, value_scale: int = 0, scale: int = 1) -> Column:
    """Mean of ``values`` (decimals with ``value_scale`` digits, NULLs skipped) rounded exactly to ``scale``.

    NULL when every value is NULL.
    """
    unit = 10**value_scale
    whole_sum = F.sum((values * F.lit(unit)).cast("decimal(38,0)"))
    return rounded_ratio(whole_sum, F.count(values) * F.lit(unit), scale=scale)
