"""Exact rounding of ratios of whole numbers.

Rounding a floating-point mean can go the wrong way at a tie (4.085 is
stored as 4.08499...).  These helpers round the exact rational value using
integer division on ``decimal(38,0)``, so results do not depend on the order
in which partial sums were combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def rounded_ratio(num: Column, den: Column, digits: int, scale: int = 1) -> Column:
    """``round(scale * num / den, digits)``, half away from zero, as a double.

    ``num`` and ``den`` must hold whole numbers; ``den`` > 0 (else NULL).
    """
    n = num.cast(_WHOLE)
    d = den.cast(_WHOLE)
    factor = scale * 10**digits
    top = F.abs(n) * F.lit(2 * factor).cast(_WHOLE) + d
    bottom = F.lit(2).cast(_WHOLE) * d
    # (top - top mod bottom) is a multiple of bottom, so this quotient is exact.
    whole = ((top - F.pmod(top, bottom)) / bottom).cast(_WHOLE)
    signed = F.when(n < 0, -whole).otherwise(whole)
    return F.when(d > 0, signed.cast("double") / F.lit(float(10**digits)))


def whole_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double from exact whole numbers; NULL when ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))
