"""Periods that datasets share, their bounds, and rows at those bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_periods(df: DataFrame, period: Column, name: str = "year") -> DataFrame:
    """Distinct values of ``period`` (NULL included), as column ``name``."""
    return df.select(period.alias(name)).distinct()


def common_periods(left: DataFrame, right: DataFrame, name: str = "year") -> DataFrame:
    """Non-NULL values of column ``name`` present in both frames.

    ``intersect`` is planned as a semi-join of two partially aggregated
    distinct sets, so only distinct values cross the network.
    """
    return (left.select(name).where(F.col(name).isNotNull())
            .intersect(right.select(name).where(F.col(name).isNotNull())))


def period_bounds(periods: DataFrame, name: str = "year",
                  first: str = "first_year", last: str = "last_year") -> DataFrame:
    """Exactly one row with the smallest and largest value (both NULL if empty)."""
    return periods.agg(F.min(name).alias(first), F.max(name).alias(last))


def bound_values(bounds: DataFrame, first: str = "first_year",
                 last: str = "last_year") -> tuple[Column, Column]:
    """The two bounds as scalar subqueries, evaluated once before the filter runs."""
    return bounds.select(first).scalar(), bounds.select(last).scalar()


def at_bounds(df: DataFrame, period: Column, bounds: DataFrame,
              first: str = "first_year", last: str = "last_year") -> DataFrame:
    """Rows of ``df`` whose ``period`` equals either bound.

    A row matches once even if both bounds coincide, so no duplicate rows
    arise where a union of two filtered copies would need a distinct.
    """
    lo, hi = bound_values(bounds, first, last)
    return df.where((period == lo) | (period == hi))


def at_extreme(df: DataFrame, column: str, which: str) -> DataFrame:
    """Rows whose ``column`` equals the table-wide minimum (``which="min"``) or maximum."""
    agg = F.min(column) if which == "min" else F.max(column)
    return df.where(F.col(column) == df.agg(agg).scalar())
