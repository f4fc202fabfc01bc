"""Exact means, rounding with halves away from zero, and guarded ratios.

Sums are taken in decimal so that neither partitioning nor task order can
change a result, and so that a mean that is exactly half a cent rounds away
from zero.  Unrounded means divide that exact sum, as a double, by the count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored values are cast to this type before summing: 13 integer and 5
# fractional digits cover every price, wage and headcount.
VALUE_DECIMAL = "decimal(18,5)"
# Sums are narrowed to 25 digits and counts to 13 before a rounded mean is
# taken, so that Spark keeps 18 fractional digits in the quotient and the
# final rounding is not a second rounding.
SUM_DECIMAL = "decimal(25,5)"
COUNT_DECIMAL = "decimal(13,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_sum(value: str | Column) -> Column:
    """Exact sum of the non-NULL values."""
    return F.sum(_col(value).cast(VALUE_DECIMAL))


def exact_mean(value: str | Column) -> Column:
    """Unrounded mean of the non-NULL values as a double; NULL if there are none."""
    v = _col(value)
    return F.try_divide(decimal_sum(v).cast("double"), F.count(v).cast("double"))


def rounded_mean(value: str | Column, places: int) -> Column:
    """Mean of the non-NULL values rounded to ``places``, halves away from zero."""
    v = _col(value)
    return rounded_ratio(decimal_sum(v), F.count(v), places)


def rounded_ratio(total: Column, count: Column, places: int) -> Column:
    """``total / count`` for an exact decimal total, rounded half away from zero."""
    quotient = F.try_divide(total.cast(SUM_DECIMAL), count.cast(COUNT_DECIMAL))
    return F.round(quotient, places).cast(f"decimal(18,{places})")


def forward_pct(next_value: Column, value: Column, places: int = 2) -> Column:
    """``(next / this - 1) * 100`` rounded; NULL if either is NULL or this is zero."""
    ratio = F.try_divide(next_value.cast("decimal(18,2)"), value.cast("decimal(18,2)"))
    return F.round((ratio - F.lit(1)) * F.lit(100), places).cast(f"decimal(18,{places})")


def pct_change(new: Column, old: Column) -> Column:
    """Unrounded ``(new / old - 1) * 100`` in double; NULL if old is zero or NULL."""
    return (F.try_divide(new.cast("double"), old.cast("double")) - F.lit(1.0)) * F.lit(100.0)


def decimal_text(value: Column, places: int = 2) -> Column:
    """Plain decimal text with exactly ``places`` digits and a leading '-' if negative."""
    return value.cast(f"decimal(38,{places})").cast("string")
