"""Least-squares fits as plain aggregates.

Every fit is built from mergeable moments (counts, means, co-moments), so a
group of any size is reduced map-side and no group is collected in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def simple_fit(df: DataFrame, keys: Sequence[str], y: str, x: str) -> DataFrame:
    """Per group: ``n``, ``slope``, ``intercept`` and ``r2`` of ``y = a + b * x``.

    Rows with a NULL ``y`` or ``x`` are ignored, as in the SQL regression
    aggregates.  ``n_x`` counts distinct ``x`` so callers can require a
    minimum spread.
    """
    return df.groupBy(*keys).agg(
        F.regr_count(y, x).alias("n"),
        F.count_distinct(F.when(F.col(y).isNotNull(), F.col(x))).alias("n_x"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    )


def two_regressor_fit(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """One row: ``n``, ``intercept``, ``b1``, ``b2`` and ``r2`` of ``y = c + b1 x1 + b2 x2``.

    Solves the centred normal equations from population co-moments over the
    rows where all three values are present.
    """
    complete = df.where(F.col(y).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull())
    m = complete.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("s11"), F.var_pop(x2).alias("s22"),
        F.covar_pop(x1, x2).alias("s12"), F.covar_pop(x1, y).alias("s1y"),
        F.covar_pop(x2, y).alias("s2y"), F.var_pop(y).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = F.try_divide(F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12"), det)
    b2 = F.try_divide(F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12"), det)
    fitted = m.select("*", b1.alias("b1"), b2.alias("b2"))
    sse = F.col("syy") - F.col("b1") * F.col("s1y") - F.col("b2") * F.col("s2y")
    return fitted.select(
        "n",
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        "b1", "b2",
        (F.lit(1.0) - F.try_divide(sse, F.col("syy"))).alias("r2"),
    )
