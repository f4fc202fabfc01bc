"""How far off the yearly forecasts would have been in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valorem.plans import prices as P
from valorem.plans import wages as W

MIN_YEARS = 3


def forecast_backtest(series: DataFrame) -> DataFrame:
    """Mean error of a log-linear trend, and of repeating the last value, per series and name.

    ``series`` has one positive ``value`` per ``series``, ``name`` and ``year``. A year is
    forecast from all years before it, three at least, if the one just before is known.
    The fits are running sums, so later years never change an earlier forecast.
    """
    order = Window.partitionBy("series", "name").orderBy("year")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    logs = series.where(F.col("value") > 0).withColumns(
        {"log_value": F.ln("value"), "t": F.col("year").cast("double")})
    tested = logs.select(
        "series", "name", "year", "value", "t",
        F.count("value").over(before).alias("n"), F.lag("year").over(order).alias("last_year"),
        F.lag("value").over(order).alias("last_value"),
        F.regr_slope("log_value", "t").over(before).alias("slope"),
        F.avg("log_value").over(before).alias("mean_log"), F.avg("t").over(before).alias("mean_t"),
    ).where((F.col("n") >= MIN_YEARS) & (F.col("last_year") == F.col("year") - 1))
    forecast = F.exp(F.col("mean_log") + F.col("slope") * (F.col("t") - F.col("mean_t")))
    error = lambda guess: F.avg(F.abs(guess / F.col("value") - 1) * 100)
    return tested.groupBy("series", "name").agg(
        F.count(F.lit(1)).alias("n_years"), error(forecast).alias("forecast_error_pct"),
        error(F.col("last_value")).alias("naive_error_pct"))


def run_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    prices = P.run_product_year_means(spark, root).select(
        F.lit("price").alias("series"), F.col("product").alias("name"), "year", F.col("mean").alias("value"))
    wages = W.run_wage_by_industry_year(spark, root).select(
        F.lit("wage").alias("series"), F.col("industry").alias("name"), "year",
        F.col("wage").cast("double").alias("value"))
    return forecast_backtest(prices.unionByName(wages))


FORECAST_BACKTEST_SQL = f"""
WITH s AS (SELECT 'price' AS series, product AS name, year, mean AS v FROM ({P.PRODUCT_YEAR_MEANS_SQL}) p
           UNION ALL SELECT 'wage', industry, year, CAST(wage AS DOUBLE) FROM ({W.WAGE_BY_INDUSTRY_YEAR_SQL}) w),
f AS (SELECT a.series, a.name, a.year, a.v,
             exp(regr_intercept(ln(b.v), b.year - a.year)) AS forecast,
             max(CASE WHEN b.year = a.year - 1 THEN b.v END) AS naive
      FROM s a JOIN s b ON b.series = a.series AND b.name = a.name AND b.year < a.year
      GROUP BY a.series, a.name, a.year, a.v HAVING count(*) >= 3)
SELECT series, name, CAST(count(*) AS BIGINT) AS n_years, avg(abs(forecast / v - 1) * 100) AS forecast_error_pct,
       avg(abs(naive / v - 1) * 100) AS naive_error_pct
FROM f WHERE naive IS NOT NULL GROUP BY series, name
"""
