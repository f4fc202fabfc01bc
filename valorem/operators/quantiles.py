"""Order statistics per group: approximate sketches and an exact median.

The exact median never sorts a whole group in one task.  A mergeable
quantile sketch first brackets the middle ranks of each group; only the
values inside that narrow bracket are counted per distinct value, and the
middle ranks are found by a running count over those few distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     quantiles: Sequence[float], names: Sequence[str],
                     accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact row count and sketch quantiles per group.

    ``percentile_approx`` keeps a mergeable summary per group and task, so a
    hot group is combined map-side like any sum.  Each result is a value of
    the group whose rank is within ``n / accuracy`` of the requested rank.
    """
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_obs"), q.alias("__q"))
    return out.select(*keys, "n_obs",
                      *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def exact_median(df: DataFrame, keys: Sequence[str], value: str,
                 name: str = "median_value", accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact median of the non-NULL ``value`` per group.

    For an odd count it is the middle value, for an even count the mean of
    the two middle values.  Steps: a sketch gives per group a value ``lo``
    ranked below the lower middle and ``hi`` ranked above the upper middle;
    one pass counts values below ``lo``; values in ``[lo, hi]`` are reduced
    to (value, count) pairs; a running count over those pairs finds the two
    middle values.  Should the sketch miss a middle rank, the bracket of that
    group widens to its full range, which stays exact.
    """
    rows = df.select(*keys, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    margin = 3.0 / accuracy
    sketch = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("__v").alias("__min"),
        F.max("__v").alias("__max"),
        F.percentile_approx("__v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)],
                            accuracy).alias("__b"),
    ).select(*keys, "__n", "__min", "__max",
             F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi"))
    # 1-based ranks of the two middle values.
    sketch = sketch.withColumn("__k1", F.floor((F.col("__n") + 1) / 2)) \
                   .withColumn("__k2", F.floor(F.col("__n") / 2) + 1)

    tagged = rows.join(sketch.select(*keys, "__lo", "__hi"), list(keys))
    counts = tagged.groupBy(*keys).agg(
        F.count(F.when(F.col("__v") < F.col("__lo"), 1)).alias("__below"),
        F.count(F.when(F.col("__v") <= F.col("__hi"), 1)).alias("__upto"),
    )
    bracket = sketch.join(counts, list(keys)).select(
        *keys, "__k1", "__k2",
        F.when((F.col("__below") < F.col("__k1")) & (F.col("__upto") >= F.col("__k2")),
               F.col("__lo")).otherwise(F.col("__min")).alias("__lo"),
        F.when((F.col("__below") < F.col("__k1")) & (F.col("__upto") >= F.col("__k2")),
               F.col("__hi")).otherwise(F.col("__max")).alias("__hi"),
        F.when((F.col("__below") < F.col("__k1")) & (F.col("__upto") >= F.col("__k2")),
               F.col("__below")).otherwise(F.lit(0)).alias("__offset"),
    )

    inside = (rows.join(bracket, list(keys))
              .where((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
              .groupBy(*keys, "__v", "__k1", "__k2", "__offset")
              .agg(F.count(F.lit(1)).alias("__c")))
    w = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("__upto_rank", F.col("__offset") + F.sum("__c").over(w)) \
                   .withColumn("__from_rank", F.col("__upto_rank") - F.col("__c") + 1)
    hit1 = (F.col("__from_rank") <= F.col("__k1")) & (F.col("__upto_rank") >= F.col("__k1"))
    hit2 = (F.col("__from_rank") <= F.col("__k2")) & (F.col("__upto_rank") >= F.col("__k2"))
    return ranked.groupBy(*keys).agg(
        ((F.max(F.when(hit1, F.col("__v"))) + F.max(F.when(hit2, F.col("__v")))) / 2.0)
        .alias(name))


def distinct_count(df: DataFrame, keys: Sequence[str], value: str, name: str,
                   lg_k: int = 16, exact_below: int = 1000) -> DataFrame:
    """Distinct ``value`` count per group: a HyperLogLog estimate, made exact for small groups.

    Each task builds one HLL sketch per group (``hll_sketch_agg``, 2^lg_k
    buckets; relative standard error about 1.04 / 2^(lg_k/2), 0.4% at the
    default) and only the sketches cross the network, so a hot group costs
    no more shuffle than a small one.  Groups estimated under
    ``2 * exact_below`` are recounted exactly from their rows only, which
    bounds the second shuffle by that limit per group.
    """
    approx = df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias("__est"))
    alias = {k: f"__key{i}" for i, k in enumerate(keys)}
    small = (approx.where(F.col("__est") < 2 * exact_below)
             .select(*[F.col(k).alias(alias[k]) for k in keys]))
    in_small = [df[k].eqNullSafe(small[alias[k]]) for k in keys]
    exact = (df.join(small, in_small, "left_semi")
             .groupBy(*keys).agg(F.count_distinct(value).alias("__exact"))
             .select(*[F.col(k).alias(alias[k]) for k in keys], "__exact"))
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[alias[k]]) for k in keys], "left")
    return joined.select(*[approx[k] for k in keys],
                         F.coalesce(F.col("__exact"), F.col("__est")).cast("bigint").alias(name))
