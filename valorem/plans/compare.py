"""Analyses that compare prices with wages: shared years, purchasing power, growth gaps.

The years two datasets share come from the unfiltered tables: a year counts
even if it has no valid wage or basket price, and the bounds do not move
inward when a bound year lacks such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valorem.functions import sqltext as sql
from valorem.functions.numeric import decimal_text, forward_pct, pct_change, rounded_mean
from valorem.operators.joins import lookup
from valorem.operators.periods import at_bounds, common_periods, distinct_periods, period_bounds
from valorem.operators.regression import simple_fit
from valorem.operators.series import next_period, previous_period
from valorem.plans import prices as P
from valorem.plans import wages as W
from valorem.plans.quality import clean_prices
from valorem.sources.tables import read_table

GAP_THRESHOLD = 10.0


def common_years(prices: DataFrame, payroll: DataFrame) -> DataFrame:
    return common_periods(distinct_periods(prices, P.price_year()),
                          distinct_periods(payroll, F.col("payroll_year")))


def common_year_bounds(prices: DataFrame, payroll: DataFrame) -> DataFrame:
    return period_bounds(common_years(prices, payroll))


def wage_at_bounds(payroll: DataFrame, branches: DataFrame, bounds: DataFrame,
                   floor: float = W.WAGE_FLOOR) -> DataFrame:
    """Classified yearly mean wage in the two bound years; rows are cut before the join."""
    rows = at_bounds(W.valid_wages(payroll, floor), F.col("payroll_year"), bounds)
    return W.wage_by_year_classified(rows, branches, floor)


def units_per_wage(wage, price):
    """``round(wage / price, 0)``; NULL if the price is zero or NULL."""
    return F.round(F.try_divide(wage.cast("decimal(18,0)"), price), 0).cast("bigint")


def purchasing_power(prices: DataFrame, categories: DataFrame, payroll: DataFrame,
                     branches: DataFrame, basket=P.BASKET,
                     floor: float = W.WAGE_FLOOR) -> DataFrame:
    """Basket units the mean classified wage buys in the first and last common year."""
    bounds = common_year_bounds(prices, payroll)
    price = P.basket_prices_at(prices, categories, bounds, basket)
    wage = wage_at_bounds(payroll, branches, bounds, floor)
    return price.join(wage, "year").select(
        "product", "year", "price", "wage",
        units_per_wage(F.col("wage"), F.col("price")).alias("units_per_wage"))


def price_vs_wage_growth(price_growth: DataFrame, wage_growth: DataFrame) -> DataFrame:
    """Per wage year: forward price growth minus forward wage growth, in points."""
    j = wage_growth.select("year", F.col("change_pct").alias("wage_change_pct")).join(
        price_growth.select("year", F.col("change_pct").alias("price_change_pct")), "year", "left")
    gap = (F.col("price_change_pct") - F.col("wage_change_pct")).cast("decimal(18,2)")
    return j.select("year", "price_change_pct", "wage_change_pct", gap.alias("gap_pp"),
                    F.coalesce(decimal_text(gap), F.lit("NO DATA")).alias("gap_label"))


def price_outpaces_wage_years(gaps: DataFrame, threshold: float = GAP_THRESHOLD) -> DataFrame:
    return gaps.where(F.col("gap_pp") > threshold).select("year", "gap_pp")


def affordability_by_product_year(prices: DataFrame, categories: DataFrame,
                                  payroll: DataFrame, floor: float = W.WAGE_FLOOR) -> DataFrame:
    """Units of every product the mean wage buys in every common year."""
    years = common_years(prices, payroll)
    price = P.named_prices(prices.select("category_code", "date_to", "value"), categories) \
        .groupBy("product", P.price_year().alias("year")) \
        .agg(rounded_mean("value", 2).alias("price"))
    wage = W.wage_by_year(payroll, floor)
    return price.join(years, "year", "left_semi").join(wage, "year").select(
        "product", "year", "price", "wage",
        units_per_wage(F.col("wage"), F.col("price")).alias("units_per_wage"))


def basket_affordability_by_region(prices: DataFrame, categories: DataFrame,
                                   regions: DataFrame, payroll: DataFrame, basket=P.BASKET,
                                   floor: float = W.WAGE_FLOOR) -> DataFrame:
    """Baskets the national mean wage buys at each region's prices, in every common year.

    A basket is one unit of each basket product (by default a kilogram of
    bread and a litre of milk).  Its regional price is the sum of the
    products' mean prices in that region and year, each rounded to cents as
    in ``purchasing_power``, and exists only where every product has a
    price.  The wage is the national mean valid wage (``wage_by_year``).
    National rows (no region) are left out; a region missing from the code
    list keeps its code with no name.
    """
    codes = sorted(set(basket))
    rows = P.named_prices(
        prices.where(F.col("region_code").isNotNull() & F.col("category_code").isin(codes))
        .select("region_code", "category_code", "date_to", "value"), categories)
    per_product = rows.groupBy("region_code", "category_code", P.price_year().alias("year")) \
        .agg(rounded_mean("value", 2).alias("price")).where(F.col("price").isNotNull())
    baskets = per_product.groupBy("region_code", "year").agg(
        F.count(F.lit(1)).alias("n_products"), F.sum("price").alias("basket_price")) \
        .where(F.col("n_products") == len(codes))
    named = lookup(baskets, regions, "region_code", keep={"name": "region"}, how="left")
    wage = W.wage_by_year(payroll, floor)
    return (named.join(common_years(prices, payroll), "year", "left_semi").join(wage, "year")
            .select("region_code", "region", F.col("year").cast("int"),
                    F.col("basket_price").cast("decimal(18,2)"), "wage",
                    units_per_wage(F.col("wage"), F.col("basket_price")).alias("baskets_per_wage")))


def basket_affordability_by_industry(prices: DataFrame, categories: DataFrame,
                                     payroll: DataFrame, branches: DataFrame,
                                     basket=P.BASKET, floor: float = W.WAGE_FLOOR) -> DataFrame:
    bounds = common_year_bounds(prices, payroll)
    price = P.basket_prices_at(prices, categories, bounds, basket)
    rows = at_bounds(W.valid_wages(payroll, floor), F.col("payroll_year"), bounds)
    wage = W.wage_by_industry_year(rows, branches, floor)
    return wage.join(price, "year").select(
        "industry", "product", "year", "price", "wage",
        units_per_wage(F.col("wage"), F.col("price")).alias("units_per_wage"))


def real_wage_index(wages_by_year: DataFrame, levels: DataFrame) -> DataFrame:
    """Wage index over price index, both 100 in the first year with a wage and a level.

    In a later year with a level of zero the real index is NULL.
    """
    both = wages_by_year.join(levels.where(F.col("price_level").isNotNull()), "year")
    # One row per year, so a window without a key is small.
    so_far = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.when(F.col("price_level") != 0, F.struct("wage", "price_level"))
    rows = both.withColumn("base", F.first(start, ignorenulls=True).over(so_far)).where("base is not null")
    wage_index = F.try_divide(F.col("wage").cast("double"), F.col("base.wage").cast("double")) * 100.0
    price_index = F.try_divide(F.col("price_level").cast("double"),
                               F.col("base.price_level").cast("double")) * 100.0
    return rows.select("year", wage_index.alias("wage_index"), price_index.alias("price_index"),
                       (F.try_divide(wage_index, price_index) * 100.0).alias("real_wage_index"))


def wage_price_gap_by_industry(series: DataFrame, price_growth: DataFrame) -> DataFrame:
    wage = next_period(series, "year", "wage", keys=["industry"]).select(
        "industry", "year", forward_pct(F.col("next_value"), F.col("wage")).alias("wage_change_pct"))
    j = wage.join(price_growth.select("year", F.col("change_pct").alias("price_change_pct")),
                  "year", "left")
    return j.select("industry", "year", "price_change_pct", "wage_change_pct",
                    (F.col("price_change_pct") - F.col("wage_change_pct"))
                    .cast("decimal(18,2)").alias("gap_pp"))


def wage_real_growth_by_industry(gaps: DataFrame, headcount: DataFrame) -> DataFrame:
    """Per industry and year, wage growth minus food price growth, weighted by employees.

    ``gaps`` is ``wage_price_gap_by_industry`` (forward growth on the earlier
    year's row); ``headcount`` is ``headcount_by_industry_year``.  The share
    of employees is the industry's mean headcount over the year's total, so
    the weighted figures of one year add up to the employment-weighted real
    wage growth of the industries with a headcount.
    """
    totals = headcount.groupBy("year").agg(F.sum("employees").alias("total"))
    share = headcount.join(totals, "year").select(
        "industry", "year", F.try_divide(F.col("employees"), F.col("total")).alias("employee_share"))
    real = (F.col("wage_change_pct") - F.col("price_change_pct")).cast("decimal(18,2)")
    return gaps.join(share, ["industry", "year"], "left").select(
        "industry", "year", "wage_change_pct", "price_change_pct", real.alias("real_growth_pp"),
        "employee_share",
        (real.cast("double") * F.col("employee_share")).alias("weighted_real_growth_pp"))


def wage_price_elasticity(means: DataFrame, wages_by_year: DataFrame) -> DataFrame:
    """Per product, the slope of yearly price change on yearly wage change."""
    price = previous_period(means, "year", "mean", keys=["product"], name="prev") \
        .where(F.col("prev").isNotNull()) \
        .select("product", "year", pct_change(F.col("mean"), F.col("prev")).alias("dp"))
    wage = previous_period(wages_by_year, "year", "wage", name="prev") \
        .where(F.col("prev").isNotNull()) \
        .select("year", pct_change(F.col("wage"), F.col("prev")).alias("dw"))
    pairs = price.join(wage, "year").where(F.col("dp").isNotNull() & F.col("dw").isNotNull())
    fit = simple_fit(pairs, ["product"], "dp", "dw")
    return fit.where(F.col("n") >= 3).select(
        "product", F.col("n").cast("bigint").alias("n_years"),
        F.col("slope").alias("elasticity"), "intercept")


# ---------------------------------------------------------------- entry points


def _tables(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def run_common_years(spark: SparkSession, root: str) -> DataFrame:
    return common_years(*_tables(spark, root, "price_obs", "payroll"))


def run_common_year_bounds(spark: SparkSession, root: str) -> DataFrame:
    return common_year_bounds(*_tables(spark, root, "price_obs", "payroll"))


def run_wage_at_common_bounds(spark: SparkSession, root: str) -> DataFrame:
    prices, payroll, branches = _tables(spark, root, "price_obs", "payroll", "payroll_branch")
    return wage_at_bounds(payroll, branches, common_year_bounds(prices, payroll))


def run_basket_price_common_bounds(spark: SparkSession, root: str) -> DataFrame:
    prices, categories, payroll = _tables(spark, root, "price_obs", "price_category", "payroll")
    return P.basket_prices_at(prices, categories, common_year_bounds(prices, payroll))


def run_purchasing_power(spark: SparkSession, root: str) -> DataFrame:
    return purchasing_power(*_tables(spark, root, "price_obs", "price_category", "payroll",
                                     "payroll_branch"))


def run_price_vs_wage_growth(spark: SparkSession, root: str) -> DataFrame:
    return price_vs_wage_growth(P.run_price_yoy_pct(spark, root), W.run_wage_yoy_pct(spark, root))


def run_price_outpaces_wage_years(spark: SparkSession, root: str) -> DataFrame:
    return price_outpaces_wage_years(run_price_vs_wage_growth(spark, root))


def run_affordability_by_product_year(spark: SparkSession, root: str) -> DataFrame:
    return affordability_by_product_year(*_tables(spark, root, "price_obs", "price_category",
                                                  "payroll"))


def run_basket_affordability_by_region(spark: SparkSession, root: str) -> DataFrame:
    return basket_affordability_by_region(*_tables(spark, root, "price_obs", "price_category",
                                                   "area_region", "payroll"))


def run_basket_affordability_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return basket_affordability_by_industry(*_tables(spark, root, "price_obs", "price_category",
                                                     "payroll", "payroll_branch"))


def run_real_wage_index(spark: SparkSession, root: str) -> DataFrame:
    return real_wage_index(W.run_wage_by_year(spark, root), P.run_price_level_by_year(spark, root))


def run_wage_price_gap_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return wage_price_gap_by_industry(W.run_wage_by_industry_year(spark, root),
                                      P.run_price_yoy_pct(spark, root))


def run_wage_real_growth_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return wage_real_growth_by_industry(run_wage_price_gap_by_industry(spark, root),
                                        W.run_headcount_by_industry_year(spark, root))


def run_wage_price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    prices, categories = _tables(spark, root, "price_obs", "price_category")
    means = P.product_year_means(clean_prices(prices, categories), categories)
    return wage_price_elasticity(means, W.run_wage_by_year(spark, root))


# ------------------------------------------------------------ reference SQL

COMMON_YEARS_SQL = """
SELECT CAST(year(date_to) AS INTEGER) AS year FROM price_obs WHERE date_to IS NOT NULL
INTERSECT
SELECT payroll_year AS year FROM payroll WHERE payroll_year IS NOT NULL
"""

COMMON_YEAR_BOUNDS_SQL = f"""
SELECT CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year
FROM ({COMMON_YEARS_SQL}) y
"""

WAGE_AT_COMMON_BOUNDS_SQL = f"""
WITH b AS ({COMMON_YEAR_BOUNDS_SQL})
SELECT w.* FROM ({W.WAGE_BY_YEAR_CLASSIFIED_SQL}) w, b
WHERE w.year = b.first_year OR w.year = b.last_year
"""

BASKET_PRICE_COMMON_BOUNDS_SQL = f"""
WITH b AS ({COMMON_YEAR_BOUNDS_SQL})
SELECT c.name AS product, CAST(year(p.date_to) AS INTEGER) AS year,
       {sql.rounded_mean('p.value', 2)} AS price
FROM {P.NAMED_PRICES_SQL}, b
WHERE p.category_code IN (111301, 114201)
  AND (year(p.date_to) = b.first_year OR year(p.date_to) = b.last_year)
GROUP BY 1, 2
"""

PURCHASING_POWER_SQL = f"""
SELECT p.product, p.year, p.price, w.wage, {sql.rounded_quotient('w.wage', 'p.price')} AS units_per_wage
FROM ({BASKET_PRICE_COMMON_BOUNDS_SQL}) p JOIN ({WAGE_AT_COMMON_BOUNDS_SQL}) w ON p.year = w.year
"""

PRICE_VS_WAGE_GROWTH_SQL = f"""
WITH w AS ({W.WAGE_YOY_PCT_SQL}), p AS ({P.PRICE_YOY_PCT_SQL})
SELECT w.year, p.change_pct AS price_change_pct, w.change_pct AS wage_change_pct,
       CAST(p.change_pct - w.change_pct AS DECIMAL(18,2)) AS gap_pp,
       coalesce(CAST(CAST(p.change_pct - w.change_pct AS DECIMAL(18,2)) AS VARCHAR), 'NO DATA')
         AS gap_label
FROM w LEFT JOIN p ON p.year = w.year
"""

PRICE_OUTPACES_WAGE_YEARS_SQL = f"""
SELECT year, gap_pp FROM ({PRICE_VS_WAGE_GROWTH_SQL}) g WHERE gap_pp > 10
"""

AFFORDABILITY_BY_PRODUCT_YEAR_SQL = f"""
WITH y AS ({COMMON_YEARS_SQL}),
p AS (SELECT c.name AS product, CAST(year(p.date_to) AS INTEGER) AS year,
             {sql.rounded_mean('p.value', 2)} AS price
      FROM {P.NAMED_PRICES_SQL} GROUP BY 1, 2)
SELECT p.product, p.year, p.price, w.wage, {sql.rounded_quotient('w.wage', 'p.price')} AS units_per_wage
FROM p JOIN y ON p.year = y.year JOIN ({W.WAGE_BY_YEAR_SQL}) w ON w.year = p.year
"""

BASKET_AFFORDABILITY_BY_REGION_SQL = f"""
WITH y AS ({COMMON_YEARS_SQL}),
pp AS (SELECT p.region_code, p.category_code, CAST(year(p.date_to) AS INTEGER) AS year,
              {sql.rounded_mean('p.value', 2)} AS price
       FROM {P.NAMED_PRICES_SQL}
       WHERE p.region_code IS NOT NULL AND p.category_code IN ({', '.join(str(c) for c in P.BASKET)})
       GROUP BY 1, 2, 3),
b AS (SELECT region_code, year, sum(price) AS basket_price FROM pp WHERE price IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) = {len(set(P.BASKET))})
SELECT b.region_code, r.name AS region, b.year, CAST(b.basket_price AS DECIMAL(18,2)) AS basket_price,
       w.wage, {sql.rounded_quotient('w.wage', 'b.basket_price')} AS baskets_per_wage
FROM b LEFT JOIN area_region r ON r.code = b.region_code
JOIN y ON b.year = y.year JOIN ({W.WAGE_BY_YEAR_SQL}) w ON w.year = b.year
"""

BASKET_AFFORDABILITY_BY_INDUSTRY_SQL = f"""
WITH b AS ({COMMON_YEAR_BOUNDS_SQL}),
w AS (SELECT s.* FROM ({W.WAGE_BY_INDUSTRY_YEAR_SQL}) s, b
      WHERE s.year = b.first_year OR s.year = b.last_year)
SELECT w.industry, p.product, p.year, p.price, w.wage,
       {sql.rounded_quotient('w.wage', 'p.price')} AS units_per_wage
FROM w JOIN ({BASKET_PRICE_COMMON_BOUNDS_SQL}) p ON p.year = w.year
"""

REAL_WAGE_INDEX_SQL = f"""
WITH j AS (SELECT w.year, w.wage, l.price_level
           FROM ({W.WAGE_BY_YEAR_SQL}) w JOIN ({P.PRICE_LEVEL_BY_YEAR_SQL}) l ON w.year = l.year
           WHERE l.price_level IS NOT NULL),
b AS (SELECT * FROM j WHERE year = (SELECT min(year) FROM j WHERE price_level <> 0))
SELECT j.year,
       CAST(j.wage AS DOUBLE) / CAST(b.wage AS DOUBLE) * 100.0 AS wage_index,
       CAST(j.price_level AS DOUBLE) / CAST(b.price_level AS DOUBLE) * 100.0 AS price_index,
       (CAST(j.wage AS DOUBLE) / CAST(b.wage AS DOUBLE) * 100.0)
         / (CAST(j.price_level AS DOUBLE) / CAST(b.price_level AS DOUBLE) * 100.0) * 100.0
         AS real_wage_index
FROM j, b WHERE j.year >= b.year
"""

WAGE_PRICE_GAP_BY_INDUSTRY_SQL = f"""
WITH s AS ({W.WAGE_BY_INDUSTRY_YEAR_SQL}),
w AS (SELECT a.industry, a.year, {sql.forward_pct('b.wage', 'a.wage')} AS wage_change_pct
      FROM s a LEFT JOIN s b ON b.industry = a.industry AND b.year = a.year + 1),
p AS ({P.PRICE_YOY_PCT_SQL})
SELECT w.industry, w.year, p.change_pct AS price_change_pct, w.wage_change_pct,
       CAST(p.change_pct - w.wage_change_pct AS DECIMAL(18,2)) AS gap_pp
FROM w LEFT JOIN p ON p.year = w.year
"""

WAGE_REAL_GROWTH_BY_INDUSTRY_SQL = f"""
WITH g AS ({WAGE_PRICE_GAP_BY_INDUSTRY_SQL}),
h AS ({W.HEADCOUNT_BY_INDUSTRY_YEAR_SQL}),
t AS (SELECT year, sum(employees) AS total FROM h GROUP BY year),
s AS (SELECT h.industry, h.year, h.employees / NULLIF(t.total, 0) AS employee_share
      FROM h JOIN t ON t.year = h.year)
SELECT g.industry, g.year, g.wage_change_pct, g.price_change_pct,
       CAST(g.wage_change_pct - g.price_change_pct AS DECIMAL(18,2)) AS real_growth_pp,
       s.employee_share,
       CAST(g.wage_change_pct - g.price_change_pct AS DOUBLE) * s.employee_share
         AS weighted_real_growth_pp
FROM g LEFT JOIN s ON s.industry = g.industry AND s.year = g.year
"""

WAGE_PRICE_ELASTICITY_SQL = f"""
WITH m AS ({P.PRODUCT_YEAR_MEANS_SQL}), w AS ({W.WAGE_BY_YEAR_SQL}),
dp AS (SELECT a.product, a.year, (CAST(a.mean AS DOUBLE) / b.mean - 1.0) * 100.0 AS dp
       FROM m a JOIN m b ON b.product = a.product AND b.year = a.year - 1),
dw AS (SELECT a.year, (CAST(a.wage AS DOUBLE) / CAST(b.wage AS DOUBLE) - 1.0) * 100.0 AS dw
       FROM w a JOIN w b ON b.year = a.year - 1),
pairs AS (SELECT dp.product, dp.dp, dw.dw FROM dp JOIN dw ON dp.year = dw.year
          WHERE dp.dp IS NOT NULL AND dw.dw IS NOT NULL)
SELECT product, CAST(regr_count(dp, dw) AS BIGINT) AS n_years, regr_slope(dp, dw) AS elasticity,
       regr_intercept(dp, dw) AS intercept
FROM pairs GROUP BY product HAVING regr_count(dp, dw) >= 3
"""
