"""Analysis views whose definitions are kept in a folder, for sessions to come.

A definition is SQL text. It names the folder of the input tables and may read other
views, and Spark expands it anew in every query. So no rows are copied, and a changed
input table shows in the next query. Publishing adds a new edition of all definitions;
readers take the newest one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.plans.wages import WAGE_FLOOR
from valorem.session import job_folder, path_exists
from valorem.sources.tables import check_files, table_path
from valorem.sources.schemas import SCHEMAS

TABLES = ("price_obs", "price_category", "payroll", "payroll_branch")

# Exact sums and halves rounded away from zero, as in the other analyses.
TOTAL = "sum(CAST(value AS DECIMAL(18,5)))"
MEAN = f"try_divide(CAST({TOTAL} AS DOUBLE), CAST(count(value) AS DOUBLE))"
ROUNDED_WAGE = (f"CAST(round(try_divide(CAST({TOTAL} AS DECIMAL(25,5)), "
                "CAST(count(value) AS DECIMAL(13,0))), 0) AS BIGINT)")


def _change(value: str, table: str) -> str:
    """The percent change from a year to the next; NULL if the next year is missing."""
    return f"""
SELECT a.year, a.{value}, CAST(round((try_divide(CAST(b.{value} AS DECIMAL(18,2)),
         CAST(a.{value} AS DECIMAL(18,2))) - 1) * 100, 2) AS DECIMAL(18,2)) AS change_pct
FROM {table} a LEFT JOIN {table} b ON b.year = a.year + 1"""


def _snapshot(extreme: str, mean: str, date: str) -> str:
    """Mean prices in the week of the earliest or latest end date."""
    columns = {"first_price": "CAST(NULL AS DOUBLE)", "first_date": "CAST(NULL AS DATE)",
               "last_price": "CAST(NULL AS DOUBLE)", "last_date": "CAST(NULL AS DATE)"}
    columns |= {mean: MEAN, date: "to_date(min(date_from))"}
    return f"""
SELECT name AS product, {', '.join(f'{value} AS {column}' for column, value in columns.items())}
FROM {{price_obs}} JOIN {{price_category}} ON category_code = code
WHERE date_to = (SELECT {extreme}(date_to) FROM {{price_obs}}) GROUP BY name"""


# Spark SQL of the views by name. Tables stand in braces; a view may read those before it.
VIEW_SQL = {
    "wage_by_industry_year": f"""
SELECT name AS industry, payroll_year AS year, {ROUNDED_WAGE} AS wage
FROM {{payroll}} JOIN {{payroll_branch}} ON industry_branch_code = code
WHERE value > {WAGE_FLOOR} GROUP BY name, payroll_year""",
    "common_years": """
SELECT DISTINCT year(date_to) AS year FROM {price_obs} WHERE date_to IS NOT NULL
INTERSECT SELECT DISTINCT payroll_year FROM {payroll}""",
    "wage_at_common_bounds": f"""
SELECT payroll_year AS year, {ROUNDED_WAGE} AS wage
FROM {{payroll}} JOIN {{payroll_branch}} ON industry_branch_code = code
WHERE value > {WAGE_FLOOR} AND payroll_year IN (
  SELECT min(year) FROM common_years UNION ALL SELECT max(year) FROM common_years)
GROUP BY payroll_year""",
    "price_first_snapshot": _snapshot("min", "first_price", "first_date"),
    "price_last_snapshot": _snapshot("max", "last_price", "last_date"),
    "price_product_year_summary": f"""
SELECT name AS product, year(date_to) AS year, count(*) AS n_obs, {MEAN} AS mean_price,
       {MEAN} * count(*) AS weighted_sum
FROM {{price_obs}} JOIN {{price_category}} ON category_code = code GROUP BY name, year(date_to)""",
    "price_level_by_year": """
SELECT year, CAST(round(CAST(try_divide(sum(weighted_sum), CAST(sum(n_obs) AS DOUBLE))
         AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS price_level
FROM price_product_year_summary GROUP BY year""",
    "wage_by_year": f"""
SELECT payroll_year AS year, {ROUNDED_WAGE} AS wage
FROM {{payroll}} WHERE value > {WAGE_FLOOR} GROUP BY payroll_year""",
    "price_yoy_pct": _change("price_level", "price_level_by_year"),
    "wage_yoy_pct": _change("wage", "wage_by_year"),
}

DEFINITIONS = "edition long, position int, view_name string, definition string"


def _editions(spark: SparkSession, folder: str) -> DataFrame | None:
    path = os.path.join(folder, "definitions")
    return spark.read.schema(DEFINITIONS).json(path) if path_exists(spark, path) else None


def publish_views(spark: SparkSession, root: str, folder: str) -> None:
    """Keep the definitions of the ten views over the tables in ``root`` below ``folder``."""
    for name in TABLES:
        check_files(spark, table_path(root, name), name, SCHEMAS[name])
    quoted = {name: "parquet.`" + table_path(root, name).replace("`", "``") + "`" for name in TABLES}
    earlier = _editions(spark, folder)
    latest = earlier.agg(F.max("edition")).first()[0] if earlier is not None else None
    rows = [((latest or 0) + 1, position, name, sql.format(**quoted).strip())
            for position, (name, sql) in enumerate(VIEW_SQL.items())]
    (spark.createDataFrame(rows, DEFINITIONS).coalesce(1)
     .write.mode("append").json(os.path.join(folder, "definitions")))


def open_views(spark: SparkSession, folder: str) -> list[str]:
    """Make the views published in ``folder`` known to this session; return their names."""
    editions = _editions(spark, folder)
    if editions is None:
        raise FileNotFoundError(f"no views were published in {folder}")
    newest = editions.agg(F.max("edition")).first()[0]
    views = editions.where(F.col("edition") == newest).orderBy("position").collect()
    for view in views:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view['view_name']} AS {view['definition']}")
    return [view["view_name"] for view in views]


def describe_views(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows and columns of every view: ``view_name, n_rows, n_columns``."""
    return spark.sql("\nUNION ALL\n".join(
        f"SELECT '{name}' AS view_name, count(*) AS n_rows, "
        f"{len(spark.table(name).columns)} AS n_columns FROM {name}" for name in names))


def run_persistent_analysis_views(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Publish the ten views, then open and describe them in a session of their own."""
    folder = job_folder(spark, "published-views", run_id)
    publish_views(spark, root, folder)
    later = spark.newSession()
    return describe_views(later, open_views(later, folder))
