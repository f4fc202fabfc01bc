"""Country analyses: GDP growth, GDP per person, top economies, and how GDP
growth of the home country moves with food prices and wages.

The economy table holds one row per country and year.  Growth on a year is
taken against exactly the neighbouring calendar year of the same country: a
missing year, a NULL GDP or a zero GDP gives NULL, never a jump across a gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valorem.functions.numeric import pct_change
from valorem.operators.joins import lookup
from valorem.operators.ranking import top_k
from valorem.operators.regression import two_regressor_fit
from valorem.plans import prices as P
from valorem.plans import wages as W
from valorem.sources.tables import read_table

HOME_COUNTRY = "Lusovia"
TOP_COUNTRIES = 10
LAGS = (0, 1)
MIN_REGRESSION_YEARS = 4


def neighbour_value(value: str, period: str, keys: list[str], offset: int) -> Column:
    """Value of the same key at exactly ``period + offset``; NULL if that period is absent.

    A one-period range frame holds only the row of that period, so there is
    no self-join and a gap never bridges to a farther period.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(period)).rangeBetween(offset, offset)
    return F.max(value).over(w)


def gdp_growth_by_country(economy: DataFrame) -> DataFrame:
    """Per country and year: ``(gdp(Y) / gdp(Y-1) - 1) * 100``, unrounded."""
    prev = neighbour_value("gdp", "year", ["country"], -1)
    return economy.select("country", "year", "gdp",
                          pct_change(F.col("gdp"), prev).alias("growth_pct"))


def gdp_per_capita_by_continent(economy: DataFrame, countries: DataFrame) -> DataFrame:
    """Population-weighted GDP per person per continent and year.

    Rows with no GDP or no (or zero) population are left out; countries
    missing from the country list drop out with them.
    """
    rows = economy.where(F.col("gdp").isNotNull() & F.col("population").isNotNull()
                         & (F.col("population") != 0))
    named = lookup(rows.select("country", "year", "gdp", "population"), countries,
                   "country", code_key="country", keep={"continent": "continent"})
    return named.groupBy("continent", "year").agg(
        F.count_distinct("country").alias("n_countries"),
        F.try_divide(F.sum("gdp"), F.sum("population")).alias("gdp_per_capita"))


def country_gdp_top_k(economy: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """The ``k`` largest economies of each year; ties go to the first name in byte order.

    The filter on the row number lets Spark keep only the first ``k`` rows of
    each year inside every task before the shuffle.
    """
    rows = economy.where(F.col("gdp").isNotNull()).select("year", "country", "gdp")
    ranked = top_k(rows, ["year"], [F.col("gdp").desc(), F.col("country").asc()], k)
    return ranked.select("year", "rank", "country", "gdp")


def home_gdp(economy: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    return economy.where(F.col("country") == country).select("year", "gdp")


def forward_gdp_growth(gdp: DataFrame) -> DataFrame:
    """Row Y: ``(gdp(Y+1) / gdp(Y) - 1) * 100`` rounded to 2 places (halves away from zero)."""
    nxt = neighbour_value("gdp", "year", [], 1)
    return gdp.select("year", P.to_level(pct_change(nxt, F.col("gdp"))).alias("gdp_change_pct"))


def gdp_growth_association(gdp_growth: DataFrame, series: dict[str, DataFrame],
                           lags=LAGS) -> DataFrame:
    """Pearson correlation of GDP growth in year Y with each series' change in Y + lag.

    ``series`` maps a name to a frame of (year, change_pct).  One row per
    series and lag, also when there are no pairs.  The coefficient is NULL
    for fewer than two pairs or a constant side; it shows association only.
    """
    shifted = [
        frame.where(F.col("change_pct").isNotNull()).select(
            F.lit(name).alias("series"), F.lit(lag).cast("int").alias("lag_years"),
            (F.col("year") - lag).alias("year"), F.col("change_pct").cast("double").alias("s"))
        for name, frame in series.items() for lag in lags
    ]
    stacked = shifted[0]
    for frame in shifted[1:]:
        stacked = stacked.unionByName(frame)
    g = gdp_growth.where(F.col("gdp_change_pct").isNotNull()).select(
        "year", F.col("gdp_change_pct").cast("double").alias("g"))
    pairs = stacked.join(g, "year")
    stats = pairs.groupBy("series", "lag_years").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_samp("g", "s").alias("cov"),
        F.stddev_samp("g").alias("sg"), F.stddev_samp("s").alias("ss"))
    corr = F.when(F.col("n_pairs") >= 2,
                  F.try_divide(F.col("cov"), F.col("sg") * F.col("ss")))
    # Every (series, lag) combination gets its row, with or without pairs.
    keys = gdp_growth.sparkSession.createDataFrame(
        [(name, int(lag)) for name in series for lag in lags], "series string, lag_years int")
    return keys.join(stats, ["series", "lag_years"], "left").select(
        "series", "lag_years", F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
        corr.alias("correlation"))


def backward_pct(value: str, period: str = "year") -> Column:
    """``(value(Y) / value(Y-1) - 1) * 100``, unrounded; NULL across a gap or at zero."""
    return pct_change(F.col(value), neighbour_value(value, period, [], -1))


def gdp_wage_lag_regression(gdp: DataFrame, wages_by_year: DataFrame,
                            min_years: int = MIN_REGRESSION_YEARS) -> DataFrame:
    """Least squares ``w(Y) = c + b0 g(Y) + b1 g(Y-1)`` over years with all three values.

    ``g`` is backward GDP growth, ``w`` backward growth of the yearly mean
    wage.  All coefficients are NULL when fewer than ``min_years`` years fit.
    """
    g = gdp.select("year", backward_pct("gdp").alias("g"))
    g = g.select("year", "g", neighbour_value("g", "year", [], -1).alias("g_lag"))
    w = wages_by_year.select("year", backward_pct("wage").alias("w"))
    fit = two_regressor_fit(w.join(g, "year"), "w", "g", "g_lag")
    enough = F.col("n") >= min_years
    return fit.select(
        F.col("n").cast("bigint").alias("n_years"),
        F.when(enough, F.col("intercept")).alias("intercept"),
        F.when(enough, F.col("b1")).alias("beta_same"),
        F.when(enough, F.col("b2")).alias("beta_lag"),
        F.when(enough, F.col("r2")).alias("r2"))


# ---------------------------------------------------------------- entry points


def _economy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "economy")


def run_gdp_growth_by_country(spark: SparkSession, root: str) -> DataFrame:
    return gdp_growth_by_country(_economy(spark, root))


def run_gdp_per_capita_by_continent(spark: SparkSession, root: str) -> DataFrame:
    return gdp_per_capita_by_continent(_economy(spark, root),
                                       read_table(spark, root, "country_info"))


def run_country_gdp_top_k(spark: SparkSession, root: str) -> DataFrame:
    return country_gdp_top_k(_economy(spark, root))


def run_gdp_growth_association(spark: SparkSession, root: str,
                               country: str = HOME_COUNTRY) -> DataFrame:
    growth = forward_gdp_growth(home_gdp(_economy(spark, root), country))
    return gdp_growth_association(growth, {
        "price": P.run_price_yoy_pct(spark, root),
        "wage": W.run_wage_yoy_pct(spark, root),
    })


def run_gdp_wage_lag_regression(spark: SparkSession, root: str,
                                country: str = HOME_COUNTRY) -> DataFrame:
    return gdp_wage_lag_regression(home_gdp(_economy(spark, root), country),
                                   W.run_wage_by_year(spark, root))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over views named after the input tables, stating the same results.

GDP_GROWTH_BY_COUNTRY_SQL = """
SELECT e.country, CAST(e.year AS INTEGER) AS year, e.gdp,
       (e.gdp / NULLIF(p.gdp, 0) - 1.0) * 100.0 AS growth_pct
FROM economy e
LEFT JOIN (SELECT DISTINCT country, year, gdp FROM economy) p
  ON p.country = e.country AND p.year = e.year - 1
"""

GDP_PER_CAPITA_BY_CONTINENT_SQL = """
SELECT c.continent, CAST(e.year AS INTEGER) AS year,
       CAST(count(DISTINCT e.country) AS BIGINT) AS n_countries,
       sum(e.gdp) / NULLIF(sum(e.population), 0) AS gdp_per_capita
FROM economy e JOIN country_info c ON e.country = c.country
WHERE e.gdp IS NOT NULL AND e.population IS NOT NULL AND e.population <> 0
GROUP BY c.continent, e.year
"""

COUNTRY_GDP_TOP_K_SQL = """
SELECT * FROM (
  SELECT CAST(year AS INTEGER) AS year,
         CAST(row_number() OVER (PARTITION BY year ORDER BY gdp DESC, country COLLATE "C")
              AS INTEGER) AS rank,
         country, gdp
  FROM economy WHERE gdp IS NOT NULL)
WHERE rank <= 10
"""

GDP_GROWTH_ASSOCIATION_SQL = f"""
WITH e AS (SELECT year, gdp FROM economy WHERE country = 'Lusovia'),
g AS (SELECT a.year,
             CAST(round(CAST((b.gdp / NULLIF(a.gdp, 0) - 1.0) * 100.0 AS DECIMAL(38,10)), 2)
                  AS DOUBLE) AS g
      FROM e a LEFT JOIN e b ON b.year = a.year + 1),
s AS (SELECT 'price' AS series, year, CAST(change_pct AS DOUBLE) AS s FROM ({P.PRICE_YOY_PCT_SQL})
      UNION ALL
      SELECT 'wage', year, CAST(change_pct AS DOUBLE) FROM ({W.WAGE_YOY_PCT_SQL})),
k AS (SELECT * FROM (VALUES ('price', 0), ('price', 1), ('wage', 0), ('wage', 1)) t(series, lag_years)),
p AS (SELECT k.series, k.lag_years, g.g, s.s
      FROM k JOIN s ON s.series = k.series JOIN g ON s.year = g.year + k.lag_years
      WHERE g.g IS NOT NULL AND s.s IS NOT NULL),
a AS (SELECT series, lag_years, count(*) AS n, covar_samp(g, s) AS c,
             stddev_samp(g) * stddev_samp(s) AS d
      FROM p GROUP BY series, lag_years)
SELECT k.series, CAST(k.lag_years AS INTEGER) AS lag_years,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_pairs,
       CASE WHEN a.n >= 2 THEN a.c / NULLIF(a.d, 0) END AS correlation
FROM k LEFT JOIN a ON a.series = k.series AND a.lag_years = k.lag_years
"""

GDP_WAGE_LAG_REGRESSION_SQL = f"""
WITH e AS (SELECT year, gdp FROM economy WHERE country = 'Lusovia'),
g AS (SELECT a.year, (a.gdp / NULLIF(b.gdp, 0) - 1.0) * 100.0 AS g
      FROM e a LEFT JOIN e b ON b.year = a.year - 1),
gl AS (SELECT a.year, a.g, b.g AS g_lag FROM g a LEFT JOIN g b ON b.year = a.year - 1),
wy AS ({W.WAGE_BY_YEAR_SQL}),
w AS (SELECT a.year, (CAST(a.wage AS DOUBLE) / NULLIF(CAST(b.wage AS DOUBLE), 0) - 1.0) * 100.0 AS w
      FROM wy a LEFT JOIN wy b ON b.year = a.year - 1),
d AS (SELECT w.w, gl.g, gl.g_lag FROM w JOIN gl ON w.year = gl.year
      WHERE w.w IS NOT NULL AND gl.g IS NOT NULL AND gl.g_lag IS NOT NULL),
m AS (SELECT count(*) AS n, avg(w) AS my, avg(g) AS m1, avg(g_lag) AS m2,
             var_pop(g) AS s11, var_pop(g_lag) AS s22, covar_pop(g, g_lag) AS s12,
             covar_pop(g, w) AS s1y, covar_pop(g_lag, w) AS s2y, var_pop(w) AS syy FROM d),
b AS (SELECT *, (s1y * s22 - s2y * s12) / NULLIF(s11 * s22 - s12 * s12, 0) AS b1,
                (s2y * s11 - s1y * s12) / NULLIF(s11 * s22 - s12 * s12, 0) AS b2 FROM m)
SELECT CAST(n AS BIGINT) AS n_years,
       CASE WHEN n >= 4 THEN my - b1 * m1 - b2 * m2 END AS intercept,
       CASE WHEN n >= 4 THEN b1 END AS beta_same,
       CASE WHEN n >= 4 THEN b2 END AS beta_lag,
       CASE WHEN n >= 4 THEN 1.0 - (syy - b1 * s1y - b2 * s2y) / NULLIF(syy, 0) END AS r2
FROM b
"""
