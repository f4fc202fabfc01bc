"""Ranks and top-k within groups of an aggregated table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
          rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (ties broken by later order terms).

    Meant for aggregated tables, where a group holds one row per product,
    country or industry.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .where(F.col(rank_name) <= k))


def dense_rank_desc(df: DataFrame, groups: Sequence[str], value: str,
                    rank_name: str = "rank", size_name: str | None = None) -> DataFrame:
    """Dense rank of ``value`` from the largest down, with the group size if asked."""
    out = df.withColumn(rank_name, F.dense_rank().over(
        Window.partitionBy(*groups).orderBy(F.col(value).desc())).cast("int"))
    if size_name:
        out = out.withColumn(size_name, F.count(F.lit(1)).over(
            Window.partitionBy(*groups)).cast("int"))
    return out
