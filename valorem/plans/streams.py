"""Entry points of the streaming jobs: each processes all available input, then
returns the current result.  A job folder below the checkpoint root holds the
stream checkpoint and the versioned result tables.  Pass the ``run_id`` of an earlier
run to resume it; without one, a new run starts from the first row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valorem.functions import sqltext as sql
from valorem.session import job_folder
from valorem.streaming.prices import stream_late_counts, stream_week_alerts, stream_weekly_means
from valorem.streaming.wages import stream_wage_by_industry_year


def run_price_stream_weekly_means(spark: SparkSession, root: str,
        run_id: str | None = None) -> DataFrame:
    return stream_weekly_means(spark, root, job_folder(spark, "price_stream_weekly_means", run_id))


def run_price_stream_weekly_late_counts(spark: SparkSession, root: str,
        run_id: str | None = None) -> DataFrame:
    return stream_late_counts(spark, root, job_folder(spark, "price_stream_weekly_late_counts", run_id))


def run_price_stream_week_alerts(spark: SparkSession, root: str,
        run_id: str | None = None) -> DataFrame:
    return stream_week_alerts(spark, root, job_folder(spark, "price_stream_week_alerts", run_id))


def run_wage_stream_by_industry_year(spark: SparkSession, root: str,
        run_id: str | None = None) -> DataFrame:
    return stream_wage_by_industry_year(spark, root,
                                        job_folder(spark, "wage_stream_by_industry_year", run_id))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over views named after the input tables, stating the final results.

_ON_TIME_VERSIONS = """
WITH t AS (
  SELECT p.*, c.code IS NOT NULL AS known
  FROM price_obs p LEFT JOIN (SELECT DISTINCT code FROM price_category) c
    ON p.category_code = c.code
  WHERE p.date_to IS NOT NULL AND p.loaded_at <= p.date_to + INTERVAL 30 DAY),
v AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC,
         value DESC NULLS LAST, category_code DESC NULLS LAST, date_from DESC NULLS LAST,
         date_to DESC NULLS LAST, region_code DESC NULLS LAST) AS rn FROM t)
SELECT * FROM v WHERE rn = 1 AND value IS NOT NULL AND value > 0 AND known
"""

PRICE_STREAM_WEEKLY_MEANS_SQL = f"""
SELECT CAST(category_code AS INTEGER) AS category_code, region_code,
       CAST(date_from AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS n_obs,
       {sql.exact_mean('value')} AS mean_price
FROM ({_ON_TIME_VERSIONS}) x
GROUP BY 1, 2, 3
"""

# Late rows dropped by the weekly stream, per survey week, each arrival counted.
PRICE_STREAM_WEEKLY_LATE_COUNTS_SQL = """
SELECT CAST(date_from AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS n_late
FROM price_obs
WHERE date_to IS NOT NULL AND loaded_at > date_to + INTERVAL 30 DAY
GROUP BY 1
"""

PRICE_STREAM_WEEK_ALERTS_SQL = f"""
WITH m AS (
  SELECT CAST(category_code AS INTEGER) AS category_code, CAST(date_from AS DATE) AS week_start,
         {sql.exact_mean('value')} AS mean_price
  FROM ({_ON_TIME_VERSIONS}) x WHERE region_code IS NULL
  GROUP BY 1, 2)
SELECT a.category_code, a.week_start, a.mean_price, b.mean_price AS previous_mean,
       (a.mean_price / b.mean_price - 1) * 100 AS change_pct
FROM m a JOIN m b ON a.category_code = b.category_code AND b.week_start = a.week_start - 7
WHERE abs(a.mean_price / b.mean_price - 1) > 0.2
"""

WAGE_STREAM_BY_INDUSTRY_YEAR_SQL = f"""
WITH d AS (SELECT * FROM payroll QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT b.name AS industry, CAST(d.payroll_year AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS n_obs, {sql.rounded_mean('d.value', 0)} AS wage
FROM d JOIN payroll_branch b ON d.industry_branch_code = b.code
WHERE d.value IS NOT NULL AND d.value > 4000
GROUP BY b.name, d.payroll_year
"""
