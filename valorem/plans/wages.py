"""Wage analyses: yearly means per industry, their trends, ranks and forecasts.

A *valid wage* is a payroll value that is not NULL and strictly above a floor
(4000 by default).  No other filter applies: value type, unit and calculation
codes are pooled, which matches the questions as asked.  Industries are
compared by name, so codes that share a name merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.functions import sqltext as sql
from valorem.functions.numeric import exact_mean, forward_pct, rounded_mean
from valorem.operators.joins import lookup
from valorem.operators.quantiles import approx_quantiles
from valorem.operators.ranking import dense_rank_desc
from valorem.operators.regression import simple_fit
from valorem.operators.series import next_period
from valorem.sources.tables import read_table

WAGE_FLOOR = 4000
WAGE_TYPE = 1
HEADCOUNT_TYPE = 2
WHOLE_ECONOMY = "Whole economy"


def valid_wages(payroll: DataFrame, floor: float = WAGE_FLOOR) -> DataFrame:
    return payroll.where(F.col("value").isNotNull() & (F.col("value") > floor))


def with_industry(payroll: DataFrame, branches: DataFrame) -> DataFrame:
    """Payroll rows whose industry code is in the code list, with the industry name."""
    return lookup(payroll, branches, "industry_branch_code", keep={"name": "industry"})


def wage_by_industry_year(payroll: DataFrame, branches: DataFrame,
                          floor: float = WAGE_FLOOR) -> DataFrame:
    """Mean valid wage per industry name and payroll year, rounded to whole units."""
    rows = with_industry(
        valid_wages(payroll, floor).select("industry_branch_code", "payroll_year", "value"),
        branches)
    return rows.groupBy("industry", F.col("payroll_year").alias("year")).agg(
        rounded_mean("value", 0).cast("bigint").alias("wage"))


def wage_trend_literal(series: DataFrame) -> DataFrame:
    """The per-industry wage trend label of the first question, kept with its literal definition.

    It says 'FALLING' when the smallest yearly wage minus the largest is
    positive, which can never happen, so every industry is 'RISING'.
    ``wage_declines`` gives the meaningful answer.
    """
    return series.groupBy("industry").agg(
        F.when(F.min("wage") - F.max("wage") > 0, F.lit("FALLING"))
        .otherwise(F.lit("RISING")).alias("trend"))


def wage_by_year_classified(payroll: DataFrame, branches: DataFrame,
                            floor: float = WAGE_FLOOR) -> DataFrame:
    """Mean valid wage per year over rows with a known industry (a mean of rows)."""
    rows = with_industry(
        valid_wages(payroll, floor).select("industry_branch_code", "payroll_year", "value"),
        branches)
    return rows.groupBy(F.col("payroll_year").alias("year")).agg(
        rounded_mean("value", 0).cast("bigint").alias("wage"))


def wage_by_year(payroll: DataFrame, floor: float = WAGE_FLOOR) -> DataFrame:
    """Mean valid wage per year over all rows, whatever their industry code."""
    return valid_wages(payroll, floor).groupBy(F.col("payroll_year").alias("year")).agg(
        rounded_mean("value", 0).cast("bigint").alias("wage"))


def wage_years(payroll: DataFrame) -> DataFrame:
    return payroll.select(F.col("payroll_year").alias("year")).distinct()


def wage_yoy_pct(yearly: DataFrame) -> DataFrame:
    """Forward change: row Y holds ``(wage(Y+1) / wage(Y) - 1) * 100``, rounded to 2."""
    return next_period(yearly, "year", "wage").select(
        "year", "wage", forward_pct(F.col("next_value"), F.col("wage")).alias("change_pct"))


def wage_declines(series: DataFrame) -> DataFrame:
    """Falls from one year to the next per industry, and the first-to-last direction."""
    paired = next_period(series, "year", "wage", keys=["industry"])
    first = F.min_by("wage", "year")
    last = F.max_by("wage", "year")
    return paired.groupBy("industry").agg(
        F.count_if(F.col("next_value") < F.col("wage")).cast("bigint").alias("n_declines"),
        F.when(last > first, F.lit("RISING")).when(last < first, F.lit("FALLING"))
        .otherwise(F.lit("FLAT")).alias("trend"))


def industry_wage_ranking(series: DataFrame) -> DataFrame:
    """Dense rank of industries by wage within each year, highest first."""
    ranked = dense_rank_desc(series, ["year"], "wage", "wage_rank", "n_industries")
    return ranked.select("industry", "year", "wage", "wage_rank", "n_industries")


def wage_spread_by_year(series: DataFrame) -> DataFrame:
    """Best and worst paid industry per year; ties go to the alphabetically first name."""
    top = F.min(F.struct((-F.col("wage")).alias("k"), F.col("industry").alias("name")))
    bottom = F.min(F.struct(F.col("wage").alias("k"), F.col("industry").alias("name")))
    agg = series.groupBy("year").agg(top.alias("t"), bottom.alias("b"))
    return agg.select(
        "year",
        F.col("t.name").alias("top_industry"), (-F.col("t.k")).cast("bigint").alias("max_wage"),
        F.col("b.name").alias("bottom_industry"), F.col("b.k").cast("bigint").alias("min_wage"),
        F.try_divide((-F.col("t.k")).cast("double"), F.col("b.k").cast("double")).alias("ratio"))


def distinct_rows(payroll: DataFrame) -> DataFrame:
    """Payroll with exact repeated rows counted once."""
    return payroll.dropDuplicates()


def quarterly_wage_rows(payroll: DataFrame, branches: DataFrame,
                        floor: float = WAGE_FLOOR) -> DataFrame:
    """Distinct valid wage rows with ``industry``, ``year`` and ``quarter``.

    Rows with a known industry code take its name; rows with no code stand
    for the whole economy; rows with an unknown code are left out.
    """
    rows = valid_wages(distinct_rows(payroll).where(F.col("value_type_code") == WAGE_TYPE), floor)
    named = lookup(rows, branches, "industry_branch_code", keep={"name": "branch"}, how="left")
    named = named.where(F.col("industry_branch_code").isNull() | F.col("branch").isNotNull())
    industry = F.when(F.col("industry_branch_code").isNull(), F.lit(WHOLE_ECONOMY)) \
        .otherwise(F.col("branch"))
    return named.select(industry.alias("industry"), F.col("payroll_year").alias("year"),
                        F.col("payroll_quarter").alias("quarter"), "value")


def wage_by_industry_quarter(payroll: DataFrame, branches: DataFrame,
                             floor: float = WAGE_FLOOR) -> DataFrame:
    """Mean wage per industry, year and quarter; NULL codes form the whole economy."""
    return quarterly_wage_rows(payroll, branches, floor).groupBy("industry", "year", "quarter") \
        .agg(F.count(F.lit(1)).alias("n_obs"), rounded_mean("value", 0).cast("bigint").alias("wage"))


def wage_quarter_seasonality(payroll: DataFrame, branches: DataFrame,
                             floor: float = WAGE_FLOOR) -> DataFrame:
    """Per industry and quarter, the quarter's mean wage as a percentage of its year's.

    A year's base is the mean of its four quarterly means, so every quarter
    weighs the same whatever its row count; only years with all four
    quarters take part.  The index is averaged over those years (100 means
    an ordinary quarter; a bonus quarter stands above 100).
    """
    quarters = quarterly_wage_rows(payroll, branches, floor) \
        .groupBy("industry", "year", "quarter").agg(exact_mean("value").alias("qm"))
    years = quarters.groupBy("industry", "year").agg(
        F.count(F.lit(1)).alias("n_quarters"), F.avg("qm").alias("ym")) \
        .where(F.col("n_quarters") == 4)
    index = quarters.join(years, ["industry", "year"]).select(
        "industry", "quarter", (F.col("qm") / F.col("ym") * F.lit(100.0)).alias("idx"))
    return index.groupBy("industry", F.col("quarter").cast("int").alias("quarter")).agg(
        F.count(F.lit(1)).alias("n_years"), F.avg("idx").alias("seasonal_index"))


def wage_by_calculation(payroll: DataFrame, calculations: DataFrame,
                        floor: float = WAGE_FLOOR) -> DataFrame:
    """Mean wage per payroll calculation method and year."""
    rows = valid_wages(distinct_rows(payroll).where(F.col("value_type_code") == WAGE_TYPE), floor)
    named = lookup(rows, calculations, "calculation_code", keep={"name": "calculation"})
    return named.groupBy("calculation", F.col("payroll_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n_obs"), rounded_mean("value", 0).cast("bigint").alias("wage"))


def headcount_by_industry_year(payroll: DataFrame, branches: DataFrame) -> DataFrame:
    """Mean number of employees (thousands) per industry and year."""
    rows = distinct_rows(payroll).where(
        (F.col("value_type_code") == HEADCOUNT_TYPE) & F.col("value").isNotNull())
    named = with_industry(rows, branches)
    return named.groupBy("industry", F.col("payroll_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n_obs"), exact_mean("value").alias("employees"))


def approx_wage_median_by_industry(payroll: DataFrame, branches: DataFrame,
                                   floor: float = WAGE_FLOOR) -> DataFrame:
    """Sketch median of the distinct valid wage rows per industry and year."""
    rows = with_industry(valid_wages(distinct_rows(payroll), floor), branches)
    rows = rows.withColumn("year", F.col("payroll_year"))
    return approx_quantiles(rows, ["industry", "year"], "value", [0.5], ["median_wage"])


def wage_forecast_by_industry(series: DataFrame) -> DataFrame:
    """Next-year wage from a log-linear least-squares trend, per industry with 3+ years."""
    logged = series.where(F.col("wage") > 0).select(
        "industry", "year", F.ln(F.col("wage").cast("double")).alias("lw"),
        F.col("year").cast("double").alias("t"))
    fit = simple_fit(logged, ["industry"], "lw", "t")
    last = series.groupBy("industry").agg(F.max("year").alias("last_year"),
                                          F.count(F.lit(1)).alias("n_years"))
    out = fit.join(last, "industry").where(F.col("n_years") >= 3)
    fy = F.col("last_year") + 1
    return out.select("industry", fy.cast("int").alias("forecast_year"),
                      F.exp(F.col("intercept") + F.col("slope") * fy).alias("forecast_wage"))


# ---------------------------------------------------------------- entry points


def _payroll(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payroll")


def _branches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payroll_branch")


def run_wage_by_industry_year(spark: SparkSession, root: str) -> DataFrame:
    return wage_by_industry_year(_payroll(spark, root), _branches(spark, root))


def run_wage_trend_literal(spark: SparkSession, root: str) -> DataFrame:
    return wage_trend_literal(run_wage_by_industry_year(spark, root))


def run_wage_by_year_classified(spark: SparkSession, root: str) -> DataFrame:
    return wage_by_year_classified(_payroll(spark, root), _branches(spark, root))


def run_wage_by_year(spark: SparkSession, root: str) -> DataFrame:
    return wage_by_year(_payroll(spark, root))


def run_wage_years(spark: SparkSession, root: str) -> DataFrame:
    return wage_years(_payroll(spark, root))


def run_wage_yoy_pct(spark: SparkSession, root: str) -> DataFrame:
    return wage_yoy_pct(run_wage_by_year(spark, root))


def run_wage_declines(spark: SparkSession, root: str) -> DataFrame:
    return wage_declines(run_wage_by_industry_year(spark, root))


def run_industry_wage_ranking(spark: SparkSession, root: str) -> DataFrame:
    return industry_wage_ranking(run_wage_by_industry_year(spark, root))


def run_wage_spread_by_year(spark: SparkSession, root: str) -> DataFrame:
    return wage_spread_by_year(run_wage_by_industry_year(spark, root))


def run_wage_by_industry_quarter(spark: SparkSession, root: str) -> DataFrame:
    return wage_by_industry_quarter(_payroll(spark, root), _branches(spark, root))


def run_wage_quarter_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return wage_quarter_seasonality(_payroll(spark, root), _branches(spark, root))


def run_wage_by_calculation(spark: SparkSession, root: str) -> DataFrame:
    return wage_by_calculation(_payroll(spark, root), read_table(spark, root, "payroll_calc"))


def run_headcount_by_industry_year(spark: SparkSession, root: str) -> DataFrame:
    return headcount_by_industry_year(_payroll(spark, root), _branches(spark, root))


def run_approx_wage_median_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return approx_wage_median_by_industry(_payroll(spark, root), _branches(spark, root))


def run_wage_forecast_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return wage_forecast_by_industry(run_wage_by_industry_year(spark, root))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over views named after the input tables, stating the same results.

VALID_WAGE_SQL = "value IS NOT NULL AND value > 4000"

WAGE_BY_INDUSTRY_YEAR_SQL = f"""
SELECT b.name AS industry, CAST(p.payroll_year AS INTEGER) AS year,
       {sql.rounded_mean('p.value', 0)} AS wage
FROM payroll p JOIN payroll_branch b ON p.industry_branch_code = b.code
WHERE p.{VALID_WAGE_SQL}
GROUP BY b.name, p.payroll_year
"""

WAGE_TREND_LITERAL_SQL = f"""
SELECT industry, CASE WHEN min(wage) - max(wage) > 0 THEN 'FALLING' ELSE 'RISING' END AS trend
FROM ({WAGE_BY_INDUSTRY_YEAR_SQL}) s GROUP BY industry
"""

WAGE_BY_YEAR_CLASSIFIED_SQL = f"""
SELECT CAST(p.payroll_year AS INTEGER) AS year, {sql.rounded_mean('p.value', 0)} AS wage
FROM payroll p JOIN payroll_branch b ON p.industry_branch_code = b.code
WHERE p.{VALID_WAGE_SQL}
GROUP BY p.payroll_year
"""

WAGE_BY_YEAR_SQL = f"""
SELECT CAST(payroll_year AS INTEGER) AS year, {sql.rounded_mean('value', 0)} AS wage
FROM payroll WHERE {VALID_WAGE_SQL}
GROUP BY payroll_year
"""

WAGE_YEARS_SQL = "SELECT DISTINCT CAST(payroll_year AS INTEGER) AS year FROM payroll"

WAGE_YOY_PCT_SQL = f"""
SELECT a.year, a.wage, {sql.forward_pct('b.wage', 'a.wage')} AS change_pct
FROM ({WAGE_BY_YEAR_SQL}) a LEFT JOIN ({WAGE_BY_YEAR_SQL}) b ON b.year = a.year + 1
"""

WAGE_DECLINES_SQL = f"""
WITH s AS ({WAGE_BY_INDUSTRY_YEAR_SQL})
SELECT a.industry,
       CAST(count(*) FILTER (WHERE b.wage < a.wage) AS BIGINT) AS n_declines,
       CASE WHEN arg_max(a.wage, a.year) > arg_min(a.wage, a.year) THEN 'RISING'
            WHEN arg_max(a.wage, a.year) < arg_min(a.wage, a.year) THEN 'FALLING'
            ELSE 'FLAT' END AS trend
FROM s a LEFT JOIN s b ON b.industry = a.industry AND b.year = a.year + 1
GROUP BY a.industry
"""

INDUSTRY_WAGE_RANKING_SQL = f"""
SELECT industry, year, wage,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY wage DESC) AS INTEGER) AS wage_rank,
       CAST(count(*) OVER (PARTITION BY year) AS INTEGER) AS n_industries
FROM ({WAGE_BY_INDUSTRY_YEAR_SQL}) s
"""

WAGE_SPREAD_BY_YEAR_SQL = f"""
WITH s AS ({WAGE_BY_INDUSTRY_YEAR_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY wage DESC, industry) AS top_rank,
                row_number() OVER (PARTITION BY year ORDER BY wage ASC, industry) AS bottom_rank
      FROM s)
SELECT t.year, t.industry AS top_industry, t.wage AS max_wage,
       b.industry AS bottom_industry, b.wage AS min_wage,
       CAST(t.wage AS DOUBLE) / NULLIF(CAST(b.wage AS DOUBLE), 0) AS ratio
FROM r t JOIN r b ON t.year = b.year AND t.top_rank = 1 AND b.bottom_rank = 1
"""

WAGE_BY_INDUSTRY_QUARTER_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM payroll WHERE value_type_code = 1 AND {VALID_WAGE_SQL})
SELECT CASE WHEN d.industry_branch_code IS NULL THEN 'Whole economy' ELSE b.name END AS industry,
       CAST(d.payroll_year AS INTEGER) AS year, CAST(d.payroll_quarter AS INTEGER) AS quarter,
       CAST(count(*) AS BIGINT) AS n_obs, {sql.rounded_mean('d.value', 0)} AS wage
FROM d LEFT JOIN payroll_branch b ON d.industry_branch_code = b.code
WHERE d.industry_branch_code IS NULL OR b.code IS NOT NULL
GROUP BY 1, 2, 3
"""

WAGE_QUARTER_SEASONALITY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM payroll WHERE value_type_code = 1 AND {VALID_WAGE_SQL}),
n AS (SELECT CASE WHEN d.industry_branch_code IS NULL THEN 'Whole economy' ELSE b.name END
               AS industry, d.payroll_year AS year, d.payroll_quarter AS quarter, d.value
      FROM d LEFT JOIN payroll_branch b ON d.industry_branch_code = b.code
      WHERE d.industry_branch_code IS NULL OR b.code IS NOT NULL),
q AS (SELECT industry, year, quarter, {sql.exact_mean('value')} AS qm FROM n GROUP BY 1, 2, 3),
y AS (SELECT industry, year, avg(qm) AS ym FROM q GROUP BY 1, 2 HAVING count(*) = 4)
SELECT q.industry, CAST(q.quarter AS INTEGER) AS quarter, CAST(count(*) AS BIGINT) AS n_years,
       avg(q.qm / y.ym * 100.0) AS seasonal_index
FROM q JOIN y ON q.industry = y.industry AND q.year = y.year
GROUP BY 1, 2
"""

WAGE_BY_CALCULATION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM payroll WHERE value_type_code = 1 AND {VALID_WAGE_SQL})
SELECT c.name AS calculation, CAST(d.payroll_year AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS n_obs, {sql.rounded_mean('d.value', 0)} AS wage
FROM d JOIN payroll_calc c ON d.calculation_code = c.code
GROUP BY c.name, d.payroll_year
"""

HEADCOUNT_BY_INDUSTRY_YEAR_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM payroll WHERE value_type_code = 2 AND value IS NOT NULL)
SELECT b.name AS industry, CAST(d.payroll_year AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS n_obs, {sql.exact_mean('d.value')} AS employees
FROM d JOIN payroll_branch b ON d.industry_branch_code = b.code
GROUP BY b.name, d.payroll_year
"""

WAGE_FORECAST_BY_INDUSTRY_SQL = f"""
WITH s AS ({WAGE_BY_INDUSTRY_YEAR_SQL}),
f AS (SELECT industry, max(year) AS last_year, count(*) AS n_years,
             regr_slope(ln(wage), CAST(year AS DOUBLE)) AS b,
             regr_intercept(ln(wage), CAST(year AS DOUBLE)) AS a
      FROM s WHERE wage > 0 GROUP BY industry)
SELECT industry, CAST(last_year + 1 AS INTEGER) AS forecast_year,
       exp(a + b * (last_year + 1)) AS forecast_wage
FROM f WHERE n_years >= 3
"""
