"""Exact money and ratio arithmetic.

Money stays ``decimal`` end to end: sums of ``decimal(18,2)`` are exact, and
every rounding is half-up (away from zero) to a fixed number of places.  A
quotient is computed at 16 or more decimal places before it is rounded, so
rounding twice can never move a value across a half-way point.  Doubles are
never rounded: a binary fraction such as 1.005 has no exact half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operands of a division are cast to this width.  It holds 10^20, far above
# any count or cent total, and leaves 16 places of scale in the quotient.
_WIDE = "decimal(22,2)"


def money(col: Column) -> Column:
    """Round half-up to cents and type as ``decimal(18,2)``."""
    return F.round(col, 2).cast("decimal(18,2)")


def div_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half-up to ``places``; null when ``den`` is 0 or null."""
    q = F.try_divide(num.cast(_WIDE), den.cast(_WIDE))
    return F.round(q, places).cast(f"decimal(18,{places})")


def pct_half_up(part: Column, whole: Column, places: int = 1) -> Column:
    """``part * 100 / whole`` rounded half-up; null when ``whole`` is 0 or null."""
    return div_half_up(part.cast(_WIDE) * F.lit(100), whole, places)


def mean_half_up(total: Column, count: Column, places: int = 2) -> Column:
    """A mean from its sum and count, half-up; null when the count is 0."""
    return div_half_up(total, count, places)


def growth_pct(current: Column, previous: Column) -> Column:
    """``(current - previous) * 100 / previous`` to 1 place; null when previous is 0 or null."""
    return pct_half_up(current - previous, previous, 1)
