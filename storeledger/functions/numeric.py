"""Exact money and ratio arithmetic.

Money is decimal end to end.  Sums are computed at Spark's widened precision
and then cast to ``decimal(18,2)``: wide enough for any shop, and narrow enough
that a later division keeps its full scale (dividing ``decimal(38,2)`` operands
would truncate the quotient to 6 places and round twice).  ``round`` on
decimals rounds half away from zero, which is the rounding rule of the marts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """Cast an amount to the mart money type ``decimal(18,2)``."""
    return _c(col).cast(MONEY)


def zero_money() -> Column:
    """The amount 0.00 as ``decimal(18,2)``."""
    return F.lit(0).cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Exact sum of an amount, as ``decimal(18,2)``; NULL only if every term is NULL."""
    return F.sum(_c(col)).cast(MONEY)


def count_as_decimal(col: Column | str) -> Column:
    """A count as ``decimal(18,0)`` so that it divides exactly with money."""
    return _c(col).cast("decimal(18,0)")


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both sides must be decimals of precision 18 or less (see module doc); the
    result is ``decimal(18, scale)``.  The caller guards the denominator.
    """
    return F.round(numerator / denominator, scale).cast(f"decimal(18,{scale})")


def guarded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Rounded ratio that is 0 unless the denominator is positive."""
    return F.when(denominator > 0, rounded_ratio(numerator, denominator, scale)).otherwise(
        F.lit(0).cast(f"decimal(18,{scale})")
    )


def nullable_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Rounded ratio that is NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, rounded_ratio(numerator, denominator, scale)).cast(
        f"decimal(18,{scale})"
    )


def double_ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded ratio as a double, NULL when the denominator is 0 or NULL.

    The division is done in decimal and only the quotient is turned into a
    double, so no precision is lost before the last step.
    """
    return F.when(denominator != 0, (numerator / denominator).cast("double"))
