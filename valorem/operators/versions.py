"""Versioned rows: the latest version per key, and the first failed check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that is largest under ``order``, then the other columns.

    It is a single aggregate of ``max(struct(...))``, combined map-side, so a key
    with very many versions is reduced before the shuffle.  Columns come out in
    the order of ``df``.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    ranked = F.struct(*[F.col(c) for c in list(order) + rest])
    return df.groupBy(key).agg(F.max(ranked).alias("__v")).select(
        *[F.col(key) if c == key else F.col(f"__v.{c}").alias(c) for c in df.columns])


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose failure condition holds, else NULL."""
    out = None
    for name, failed in checks:
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out
