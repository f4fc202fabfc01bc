"""Where a change of the price level or of the mean wage comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valorem.operators.series import next_period
from valorem.plans import prices as P
from valorem.plans import wages as W


def price_change_contributions(summary: DataFrame) -> DataFrame:
    """What every product adds to the change of the price level from a year to the next.

    ``summary`` has rows, mean price and weighted sum per product and year. A product's
    own price change counts with its share of the year's observations. The row without a
    product holds the rest: a changed mix, and products that are new or gone. The rows of
    a year add up to its change in percent.
    """
    known = summary.where("year is not null")
    levels = known.groupBy("year").agg(
        F.sum("n_obs").alias("n_all"),
        F.try_divide(F.sum("weighted_sum"), F.sum("n_obs").cast("double")).alias("level"))
    years = next_period(levels, "year", "level", name="next_level").where(
        F.col("next_level").isNotNull() & (F.col("level") != 0))
    products = next_period(known, "year", "mean_price", keys=["product"], name="next_mean").where(
        F.col("next_mean").isNotNull() & F.col("mean_price").isNotNull())
    parts = products.join(years, "year").select(
        "year", "product", (F.col("n_obs") / F.col("n_all") * (F.col("next_mean") - F.col("mean_price"))
                            / F.col("level") * 100).alias("contribution_pp"))
    explained = parts.groupBy("year").agg(F.sum("contribution_pp").alias("explained"))
    rest = years.join(explained, "year", "left").select(
        "year", F.lit(None).cast("string").alias("product"),
        ((F.col("next_level") / F.col("level") - 1) * 100 - F.coalesce("explained", F.lit(0.0)))
        .alias("contribution_pp"))
    return parts.unionByName(rest)


def wage_growth_shift_share(wages: DataFrame, headcounts: DataFrame) -> DataFrame:
    """Yearly wage growth, split into higher pay and moves between industries.

    Takes the wage and the number of employees per industry and year. An industry takes
    part if it has both in a year and the next. The effects of a year add up to the
    growth of the mean wage, weighted by employees, over the industries taking part.
    """
    both = wages.join(headcounts.select("industry", "year", "employees"), ["industry", "year"]).where(
        F.col("wage").isNotNull() & F.col("employees").isNotNull()).withColumn(
        "now", F.struct(F.col("wage").cast("double").alias("wage"), "employees"))
    paired = next_period(both, "year", "now", keys=["industry"], name="then").where("then is not null")
    year = Window.partitionBy("year")
    share = lambda side: F.try_divide(F.col(f"{side}.employees"), F.sum(f"{side}.employees").over(year))
    shared = paired.withColumns({"s0": share("now"), "s1": share("then")})
    mean = lambda s, side: F.sum(F.col(s) * F.col(f"{side}.wage")).over(year)
    means = shared.withColumns({"w0": mean("s0", "now"), "w1": mean("s1", "then")})
    w, w_next = F.col("now.wage"), F.col("then.wage")
    defined = F.col("s0").isNotNull() & F.col("s1").isNotNull()
    pay = (F.col("s0") + F.col("s1")) / 2 * (w_next - w)
    move = (F.col("s1") - F.col("s0")) * ((w + w_next) / 2 - (F.col("w0") + F.col("w1")) / 2)
    percent = lambda effect: F.when(defined, F.try_divide(effect, F.col("w0")) * 100)
    return means.select("year", "industry", percent(pay).alias("pay_effect_pp"),
                        percent(move).alias("move_effect_pp"))


def run_price_change_contributions(spark: SparkSession, root: str) -> DataFrame:
    return price_change_contributions(P.run_price_product_year_summary(spark, root))


def run_wage_growth_shift_share(spark: SparkSession, root: str) -> DataFrame:
    return wage_growth_shift_share(W.run_wage_by_industry_year(spark, root),
                                   W.run_headcount_by_industry_year(spark, root))


PRICE_CHANGE_CONTRIBUTIONS_SQL = f"""
WITH s AS (SELECT * FROM ({P.PRICE_PRODUCT_YEAR_SUMMARY_SQL}) x WHERE year IS NOT NULL),
l AS (SELECT year, sum(n_obs) AS n, sum(weighted_sum) / sum(n_obs) AS level FROM s GROUP BY year),
y AS (SELECT a.year, a.n, a.level, b.level AS next_level
      FROM l a JOIN l b ON b.year = a.year + 1 WHERE a.level <> 0 AND b.level IS NOT NULL),
p AS (SELECT y.year, a.product, a.n_obs / y.n * (b.mean_price - a.mean_price) / y.level * 100 AS contribution_pp
      FROM y JOIN s a ON a.year = y.year JOIN s b ON b.year = y.year + 1 AND b.product = a.product
      WHERE a.mean_price IS NOT NULL AND b.mean_price IS NOT NULL)
SELECT * FROM p UNION ALL
SELECT year, NULL, (next_level / level - 1) * 100
       - coalesce((SELECT sum(contribution_pp) FROM p WHERE p.year = y.year), 0) FROM y
"""

WAGE_GROWTH_SHIFT_SHARE_SQL = f"""
WITH b AS (SELECT w.industry, w.year, CAST(w.wage AS DOUBLE) AS w, h.employees AS e
           FROM ({W.WAGE_BY_INDUSTRY_YEAR_SQL}) w JOIN ({W.HEADCOUNT_BY_INDUSTRY_YEAR_SQL}) h
             ON h.industry = w.industry AND h.year = w.year),
p AS (SELECT a.year, a.industry, a.w AS w0, c.w AS w1,
             a.e / nullif(sum(a.e) OVER y, 0) AS s0, c.e / nullif(sum(c.e) OVER y, 0) AS s1
      FROM b a JOIN b c ON c.industry = a.industry AND c.year = a.year + 1 WINDOW y AS (PARTITION BY a.year)),
t AS (SELECT *, sum(s0 * w0) OVER y AS t0, sum(s1 * w1) OVER y AS t1 FROM p WINDOW y AS (PARTITION BY year))
SELECT year, industry, (s0 + s1) / 2 * (w1 - w0) / t0 * 100 AS pay_effect_pp,
       (s1 - s0) * ((w0 + w1) / 2 - (t0 + t1) / 2) / t0 * 100 AS move_effect_pp
FROM t
"""
