"""Rounding and guarded arithmetic shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(col: Column) -> Column:
    """Two-decimal rounding the reports use: scale by 100, round half to even.

    ``round``/``bround`` work on the decimal text of a double, so 1.015 becomes
    1.02; scaling first keeps the binary value (101.49999...) and gives 1.01,
    which is what the published figures were rounded with.
    """
    return F.rint(col * F.lit(100.0)) / F.lit(100.0)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` when ``den`` is positive, else 0 (per-bike ratios)."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den``, or NULL when ``den`` is zero or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """Share of ``part`` in ``whole`` in percent; NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
