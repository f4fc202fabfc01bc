"""Windows over ordered periods: running totals and changes to adjacent periods.

The series these run on are aggregates (one row per key and year), so a
window partition holds at most one row per year of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(period: str, keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(F.col(period).asc_nulls_first())


def next_period(df: DataFrame, period: str, value: str, keys: Sequence[str] = (),
                name: str = "next_value") -> DataFrame:
    """Add the value of exactly ``period + 1`` of the same key; NULL across a gap.

    A plain ``lead`` would jump a missing year, so the next row's period is
    checked.  A NULL period never has a next period.
    """
    w = _window(period, keys)
    nxt = F.when(F.lead(period).over(w) == F.col(period) + 1, F.lead(value).over(w))
    return df.withColumn(name, nxt)


def previous_period(df: DataFrame, period: str, value: str, keys: Sequence[str] = (),
                    name: str = "previous_value") -> DataFrame:
    """Add the value of exactly ``period - 1`` of the same key; NULL across a gap."""
    w = _window(period, keys)
    prev = F.when(F.lag(period).over(w) == F.col(period) - 1, F.lag(value).over(w))
    return df.withColumn(name, prev)


def previous_present(df: DataFrame, period: str, value: str, keys: Sequence[str] = (),
                     name: str = "previous_value") -> DataFrame:
    """Add the value of the nearest earlier period present, bridging gaps."""
    return df.withColumn(name, F.lag(value).over(_window(period, keys)))


def running_total(df: DataFrame, period: str, value: str, keys: Sequence[str] = (),
                  name: str = "running_total") -> DataFrame:
    """Sum of ``value`` over this and all earlier periods; NULL periods are dropped."""
    w = _window(period, keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.where(F.col(period).isNotNull()).withColumn(name, F.sum(value).over(w))


def compound_growth(first: Column, last: Column, years: Column) -> Column:
    """``((last / first) ^ (1 / years) - 1) * 100``; NULL for a zero span, a zero
    or NULL first value, or a negative ratio."""
    ratio = F.try_divide(last.cast("double"), first.cast("double"))
    exponent = F.try_divide(F.lit(1.0), years.cast("double"))
    ok = ratio.isNotNull() & exponent.isNotNull() & (ratio >= 0)
    return F.when(ok, (F.pow(ratio, exponent) - F.lit(1.0)) * F.lit(100.0))
