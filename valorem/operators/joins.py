"""Joins of large facts to small code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def lookup(fact: DataFrame, codes: DataFrame, fact_key: str, code_key: str = "code",
           keep: dict[str, str] | None = None, how: str = "inner") -> DataFrame:
    """Join ``fact`` to a code list on exact key equality.

    ``keep`` maps code-list columns to output names.  With ``how="inner"``
    NULL and unknown codes drop out, as in an inner equi-join.  No side is
    marked for broadcast: Spark broadcasts a code list while its files are
    small, and shuffles should it ever outgrow that.
    """
    keep = keep or {"name": "name"}
    dim = codes.select(F.col(code_key).alias("__code"),
                       *[F.col(src).alias(dst) for src, dst in keep.items()])
    joined = fact.join(dim, fact[fact_key] == F.col("__code"), how)
    return joined.drop("__code")
