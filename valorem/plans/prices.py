"""Price analyses: yearly summaries, weighted levels, snapshots and growth.

Two inputs are used.  *Raw rows* are price observations as stored (every
repeat and correction counts), joined to the product code list; these feed
the analyses behind the five questions.  *Clean rows* are the output of
``quality.clean_prices`` (latest valid version per id); these feed the
further analyses.  Products are compared by name, so codes sharing a name
merge, and the price year is the calendar year of ``date_to``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valorem.functions import sqltext as sql
from valorem.functions.numeric import decimal_sum, exact_mean, forward_pct, rounded_mean
from valorem.functions.text import normalized_name
from valorem.operators.joins import lookup
from valorem.operators.periods import at_bounds, at_extreme, distinct_periods
from valorem.operators.quantiles import approx_quantiles, distinct_count, exact_median
from valorem.operators.ranking import top_k
from valorem.operators.regression import simple_fit
from valorem.operators.series import (
    compound_growth,
    next_period,
    previous_period,
    previous_present,
    running_total,
)
from valorem.plans.quality import clean_prices
from valorem.session import stored_once
from valorem.sources.tables import read_table

BASKET = (111301, 114201)
LATE_DAYS = 30
OUTLIER_FACTOR = 5.0
SMOOTHING_ALPHA = 0.5
TOP_MOVERS = 3


def price_year(date: str = "date_to") -> Column:
    return F.year(date).cast("int")


def named_prices(prices: DataFrame, categories: DataFrame, how: str = "inner") -> DataFrame:
    """Observations whose category code is in the code list, with the product name.

    A left join also keeps those with an unknown code.
    """
    return lookup(prices, categories, "category_code", keep={"name": "product"}, how=how)


def to_level(value: Column, places: int = 2) -> Column:
    """Round a double half away from zero through its 10-place decimal value."""
    return F.round(value.cast("decimal(38,10)"), places).cast(f"decimal(18,{places})")


# ------------------------------------------------------------- raw-row analyses


def price_years(prices: DataFrame) -> DataFrame:
    return distinct_periods(prices, price_year())


def filter_has_year(prices: DataFrame) -> DataFrame:
    """Rows whose end date has a calendar year, as a year used as a truth value keeps them."""
    return prices.where(F.col("date_to").isNotNull() & (F.year("date_to") != 0))


def basket_prices_at(prices: DataFrame, categories: DataFrame, bounds: DataFrame,
                     basket=BASKET) -> DataFrame:
    """Mean basket prices, rounded to cents, in the two bound years of ``bounds``."""
    rows = prices.where(F.col("category_code").isin(*basket)).withColumn("year", price_year())
    rows = at_bounds(rows, F.col("year"), bounds)
    named = named_prices(rows.select("category_code", "year", "value"), categories)
    return named.groupBy("product", "year").agg(rounded_mean("value", 2).alias("price"))


def price_table_year_bounds(prices: DataFrame) -> DataFrame:
    """Years of the earliest and latest ``date_to`` of the whole table, before any filter."""
    return prices.agg(F.year(F.min("date_to")).cast("int").alias("first_year"),
                      F.year(F.max("date_to")).cast("int").alias("last_year"))


def basket_price_data_bounds(prices: DataFrame, categories: DataFrame,
                             basket=BASKET) -> DataFrame:
    return basket_prices_at(prices, categories, price_table_year_bounds(prices), basket)


def product_year_totals(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Per product name and price year: rows, non-NULL values and their exact sum."""
    named = named_prices(prices.select("category_code", "date_to", "value"), categories)
    return named.groupBy("product", price_year().alias("year")).agg(
        F.count(F.lit(1)).alias("n_obs"), F.count("value").alias("n_values"),
        decimal_sum("value").alias("total"))


def _mean_of(totals_total: Column, n_values: Column) -> Column:
    return F.try_divide(totals_total.cast("double"), n_values.cast("double"))


def price_product_year_summary(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Row count, unrounded mean and mean x count per product and year.

    The count includes rows with a NULL price, so such rows still add weight
    when years or products are merged; a group of NULL prices adds weight only.
    """
    t = product_year_totals(prices, categories)
    mean = _mean_of(F.col("total"), F.col("n_values"))
    return t.select("product", "year", "n_obs", mean.alias("mean_price"),
                    (mean * F.col("n_obs")).alias("weighted_sum"))


def price_weighted_by_product(summary: DataFrame) -> DataFrame:
    agg = summary.groupBy("product").agg(F.sum("n_obs").alias("n_obs"),
                                         F.sum("weighted_sum").alias("weighted_sum"))
    return agg.withColumn("mean_price", F.try_divide(F.col("weighted_sum"),
                                                     F.col("n_obs").cast("double")))


def price_level_by_year(summary: DataFrame) -> DataFrame:
    """Observation-weighted mean over products per year, rounded to cents.

    The level follows the product mix of each year; it is not a fixed-basket index.
    """
    agg = summary.groupBy("year").agg(F.sum("weighted_sum").alias("ws"),
                                      F.sum("n_obs").alias("n"))
    level = to_level(F.try_divide(F.col("ws"), F.col("n").cast("double")))
    return agg.select("year", level.alias("price_level"))


def price_running_total(levels: DataFrame) -> DataFrame:
    out = running_total(levels, "year", "price_level")
    return out.select("year", "price_level",
                      F.col("running_total").cast("decimal(18,2)").alias("running_total")) \
        .orderBy("year")


def price_yoy_pct(levels: DataFrame) -> DataFrame:
    """Forward change: row Y holds the percent change from Y to Y + 1."""
    return next_period(levels, "year", "price_level").select(
        "year", "price_level",
        forward_pct(F.col("next_value"), F.col("price_level")).alias("change_pct"))


def price_yoy_diff(levels: DataFrame) -> DataFrame:
    return next_period(levels, "year", "price_level").select(
        "year", "price_level",
        (F.col("next_value") - F.col("price_level")).cast("decimal(18,2)").alias("change"))


def price_snapshot(prices: DataFrame, categories: DataFrame, which: str) -> DataFrame:
    """Per product: exact sum and count of prices, and earliest ``date_from``, in the
    week with the table-wide earliest (``which="min"``) or latest ``date_to``."""
    rows = at_extreme(prices.select("category_code", "date_from", "date_to", "value"),
                      "date_to", which)
    named = named_prices(rows, categories)
    return named.groupBy("product").agg(
        decimal_sum("value").alias("total"), F.count("value").alias("n_values"),
        F.to_date(F.min("date_from")).alias("date"))


def _snapshot_row(snap: DataFrame, first: bool) -> DataFrame:
    price = _mean_of(F.col("total"), F.col("n_values"))
    none_d = F.lit(None).cast("double")
    none_t = F.lit(None).cast("date")
    cols = [price.alias("first_price"), F.col("date").alias("first_date"),
            none_d.alias("last_price"), none_t.alias("last_date")] if first else \
           [none_d.alias("first_price"), none_t.alias("first_date"),
            price.alias("last_price"), F.col("date").alias("last_date")]
    return snap.select("product", *cols)


def price_first_snapshot(prices: DataFrame, categories: DataFrame) -> DataFrame:
    return _snapshot_row(price_snapshot(prices, categories, "min"), first=True)


def price_last_snapshot(prices: DataFrame, categories: DataFrame) -> DataFrame:
    return _snapshot_row(price_snapshot(prices, categories, "max"), first=False)


def price_growth_ranking(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Products in both snapshots, by compound annual growth between them, slowest first."""
    f = price_snapshot(prices, categories, "min").select(
        "product", F.col("total").alias("ft"), F.col("n_values").alias("fn"),
        F.col("date").alias("fd"))
    l_ = price_snapshot(prices, categories, "max").select(
        "product", F.col("total").alias("lt"), F.col("n_values").alias("ln"),
        F.col("date").alias("ld"))
    j = f.join(l_, "product")
    first = _mean_of(F.col("ft"), F.col("fn"))
    last = _mean_of(F.col("lt"), F.col("ln"))
    years = F.year("ld") - F.year("fd")
    total_pct = F.try_divide((last - first), first) * F.lit(100.0)
    out = j.select(
        "product",
        F.round(F.try_divide(F.col("ft").cast("decimal(25,5)"), F.col("fn").cast("decimal(13,0)")), 2)
        .cast("decimal(18,2)").alias("first_price"),
        F.date_format("fd", "yyyy MM dd").alias("first_date"),
        F.round(F.try_divide(F.col("lt").cast("decimal(25,5)"), F.col("ln").cast("decimal(13,0)")), 2)
        .cast("decimal(18,2)").alias("last_price"),
        F.date_format("ld", "yyyy MM dd").alias("last_date"),
        F.when(years != 0, to_level(total_pct)).alias("total_change_pct"),
        compound_growth(first, last, years).alias("cagr_pct"),
    )
    return out.orderBy(F.col("cagr_pct").asc_nulls_first(), F.col("product"))


def slowest_growing_product(ranking: DataFrame) -> DataFrame:
    """Every product whose growth equals the smallest non-NULL growth."""
    lowest = ranking.agg(F.min("cagr_pct")).scalar()
    return ranking.where(F.col("cagr_pct") == lowest).select("product", "cagr_pct")


# ----------------------------------------------------------- clean-row analyses


def clean_named(clean: DataFrame, categories: DataFrame) -> DataFrame:
    return named_prices(clean, categories)


def product_year_means(clean: DataFrame, categories: DataFrame) -> DataFrame:
    """Unrounded mean clean price per product name and year."""
    return clean_named(clean.select("category_code", "year", "value"), categories) \
        .groupBy("product", "year").agg(exact_mean("value").alias("mean"))


def price_by_region_year(clean: DataFrame, categories: DataFrame,
                         regions: DataFrame) -> DataFrame:
    rows = clean.where(F.col("region_code").isNotNull()).select(
        "category_code", "region_code", "year", "value")
    rows = lookup(clean_named(rows, categories), regions, "region_code", keep={"name": "region"})
    return rows.groupBy("product", "region", "year").agg(
        F.count(F.lit(1)).alias("n_obs"), exact_mean("value").alias("mean_price"))


def price_regional_dispersion(by_region: DataFrame) -> DataFrame:
    agg = by_region.groupBy("product", "year").agg(
        F.count(F.lit(1)).alias("n_regions"), F.min("mean_price").alias("min_price"),
        F.max("mean_price").alias("max_price"), F.stddev_pop("mean_price").alias("sd"),
        F.avg("mean_price").alias("m"))
    return agg.where(F.col("n_regions") >= 2).select(
        "product", "year", "n_regions", "min_price", "max_price",
        F.when(F.col("m") != 0, F.col("sd") / F.col("m")).alias("cv"))


def price_outliers(clean: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Clean rows more than ``factor`` times above or below their category-year median.

    The exact median reads its input three times; the four needed columns of
    the clean rows are stored once first, so the clean table (an aggregate
    over all versions) is not rebuilt for each pass.
    """
    clean = stored_once(clean.select("id", "category_code", "year", "value"))
    medians = exact_median(clean, ["category_code", "year"], "value")
    rows = clean.join(
        medians, ["category_code", "year"])
    ratio = F.try_divide(F.col("value"), F.col("median_value"))
    return rows.where((F.col("value") > factor * F.col("median_value"))
                      | (F.col("value") < F.col("median_value") / factor)).select(
        "id", "category_code", "year", "value", "median_value", ratio.alias("ratio"))


def price_weekly_national_mean(clean: DataFrame, categories: DataFrame) -> DataFrame:
    rows = clean.where(F.col("region_code").isNull()).select("category_code", "date_from", "value")
    return clean_named(rows, categories).groupBy(
        "product", F.col("date_from").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_obs"), exact_mean("value").alias("mean_price"))


def price_top_movers(means: DataFrame, k: int = TOP_MOVERS) -> DataFrame:
    """The ``k`` products with the largest rise of their yearly mean, per year."""
    paired = previous_period(means, "year", "mean", keys=["product"], name="prev")
    change = (F.col("mean") / F.col("prev") - F.lit(1.0)) * F.lit(100.0)
    moves = paired.where(F.col("prev").isNotNull() & (F.col("prev") != 0)) \
        .withColumn("change_pct", change)
    ranked = top_k(moves, ["year"], [F.col("change_pct").desc(), F.col("product")], k)
    return ranked.select("year", "rank", "product", "change_pct")


def seasonal_price_profile(clean: DataFrame, categories: DataFrame) -> DataFrame:
    rows = clean_named(clean.select("category_code", "year", "date_from", "value"), categories) \
        .withColumn("month", F.month("date_from"))
    yearly = rows.groupBy("product", "year").agg(exact_mean("value").alias("ym"))
    monthly = rows.groupBy("product", "year", "month").agg(exact_mean("value").alias("mm"))
    rel = monthly.join(yearly, ["product", "year"]).withColumn(
        "rel", F.try_divide(F.col("mm"), F.col("ym")))
    return rel.groupBy("product", F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_years"), (F.avg("rel") * F.lit(100.0)).alias("seasonal_index"))


def product_own_span_growth(means: DataFrame) -> DataFrame:
    span = means.groupBy("product").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("mean", "year").alias("first_mean"), F.max_by("mean", "year").alias("last_mean"))
    return span.select(
        "product", "first_year", "last_year", "first_mean", "last_mean",
        compound_growth(F.col("first_mean"), F.col("last_mean"),
                        F.col("last_year") - F.col("first_year")).alias("cagr_pct"))


def chained_price_index(means: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Chain-linked index, 100 in the first year; each link is the geometric mean of
    price relatives of the products present in a year and the nearest earlier year.

    With ``keys`` every group has an index of its own, from its own years only.
    """
    years = means.select(*keys, "year").distinct()
    years = previous_present(years, "year", "year", keys=keys, name="prev_year")
    cur = means.join(years, [*keys, "year"])
    prev = means.select(*keys, "product", F.col("year").alias("prev_year"), F.col("mean").alias("pm"))
    matched = cur.join(prev, [*keys, "product", "prev_year"]).where(
        (F.col("pm") > 0) & (F.col("mean") > 0))
    links = matched.groupBy(*keys, "year").agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.avg(F.ln(F.col("mean") / F.col("pm"))).alias("log_link"))
    chain = years.join(links, [*keys, "year"], "left")
    w = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log_index = F.coalesce(F.sum("log_link").over(w), F.lit(0.0))
    index = F.when(F.col("prev_year").isNull(), F.lit(100.0)) \
        .when(F.col("log_link").isNotNull(), F.lit(100.0) * F.exp(log_index))
    return chain.select(*keys, "year", F.coalesce("n_matched", F.lit(0)).cast("bigint").alias("n_matched"),
                        index.alias("index_value"))


def product_year_gaps(means: DataFrame) -> DataFrame:
    span = means.groupBy("product").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    inner = span.where(F.col("hi") - F.col("lo") >= 2).select(
        "product", F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("missing_year"))
    present = means.select("product", F.col("year").alias("missing_year"))
    return inner.join(present, ["product", "missing_year"], "left_anti") \
        .select("product", F.col("missing_year").cast("int"))


def price_trend_fit(clean: DataFrame, categories: DataFrame) -> DataFrame:
    rows = clean_named(clean.select("category_code", "year", "value"), categories).select(
        "product", F.ln("value").alias("lv"), F.col("year").cast("double").alias("t"))
    fit = simple_fit(rows, ["product"], "lv", "t")
    return fit.where(F.col("n_x") >= 2).select(
        "product", F.col("n").cast("bigint").alias("n_obs"), "slope",
        ((F.exp("slope") - F.lit(1.0)) * F.lit(100.0)).alias("trend_pct"), "r2")


def price_forecast_next_year(means: DataFrame) -> DataFrame:
    rows = means.where(F.col("mean") > 0).select(
        "product", "year", F.ln("mean").alias("lm"), F.col("year").cast("double").alias("t"))
    fit = simple_fit(rows, ["product"], "lm", "t")
    last = rows.groupBy("product").agg(F.max("year").alias("last_year"),
                                       F.count(F.lit(1)).alias("n_years"))
    out = fit.join(last, "product").where(F.col("n_years") >= 3)
    fy = F.col("last_year") + 1
    return out.select("product", F.col("last_year").cast("int"), fy.cast("int").alias("forecast_year"),
                      F.exp(F.col("intercept") + F.col("slope") * fy).alias("forecast_price"))


def approx_price_quantiles(clean: DataFrame) -> DataFrame:
    return approx_quantiles(clean, ["category_code", "year"], "value", [0.1, 0.5, 0.9],
                            ["p10", "p50", "p90"])


def approx_distinct_observations(prices: DataFrame) -> DataFrame:
    rows = prices.select(price_year().alias("year"), "region_code", "id")
    return distinct_count(rows, ["year", "region_code"], "id", "n_ids")


def weekly_basket_cost(clean: DataFrame, basket: tuple[int, ...] | None = None) -> DataFrame:
    """Weekly cost of one unit of each basket code; by default the codes seen every week."""
    weekly = clean.groupBy(F.col("date_from").alias("week_start"), "category_code").agg(
        exact_mean("value").alias("mean"))
    if basket is None:
        n_weeks = weekly.select("week_start").distinct().agg(F.count(F.lit(1))).scalar()
        codes = weekly.groupBy("category_code").agg(F.count(F.lit(1)).alias("w")) \
            .where(F.col("w") == n_weeks).select("category_code")
    else:
        codes = weekly.sparkSession.createDataFrame([(c,) for c in basket], "category_code int")
    n_codes = codes.agg(F.count(F.lit(1))).scalar()
    picked = weekly.join(F.broadcast(codes), "category_code")
    per_week = picked.groupBy("week_start").agg(F.count(F.lit(1)).alias("n_codes"),
                                                F.sum("mean").alias("basket_cost"))
    return per_week.where(F.col("n_codes") == n_codes)


def price_level_smoothing(levels: DataFrame, alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    """Exponential smoothing of the yearly level, gap years skipped."""
    series = levels.where(F.col("year").isNotNull() & F.col("price_level").isNotNull())
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = F.collect_list(F.col("price_level").cast("double")).over(w)
    smoothed = F.aggregate(
        history, F.lit(None).cast("double"),
        lambda acc, x: F.when(acc.isNull(), x).otherwise(F.lit(alpha) * x + F.lit(1 - alpha) * acc))
    return series.select("year", "price_level", smoothed.alias("smoothed"))


def late_arrival_report(prices: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    delay_us = F.timestamp_diff("MICROSECOND", F.col("date_to"), F.col("loaded_at"))
    rows = prices.select(price_year().alias("year"), delay_us.alias("d"))
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("d") > F.lit(late_days * 86_400_000_000)).alias("n_late"),
        F.max("d").alias("max_d"),
    ).select("year", "n_rows", "n_late",
             (F.col("n_late") / F.col("n_rows")).alias("late_share"),
             F.floor(F.col("max_d") / F.lit(86_400_000_000)).cast("int").alias("max_delay_days"))


def price_revision_report(prices: DataFrame) -> DataFrame:
    """Ids whose versions differ in value, per category and year, and the mean change.

    A value that was missing before or is missing now counts as revised, but such a
    change has no size and stays out of the mean.
    """
    ordered = F.struct("loaded_at", "value")
    per_id = prices.groupBy("id").agg(
        (F.coalesce(F.min("value") != F.max("value"), F.lit(False))
         | ((F.count("value") > 0) & (F.count("value") < F.count(F.lit(1))))).alias("revised"),
        F.min(ordered).alias("first"),
        F.max(F.struct("loaded_at", "value", "category_code", "date_to")).alias("final"))
    revised = per_id.where("revised")
    first = F.col("first.value")
    pct = F.when(first.isNotNull() & (first != 0),
                 F.abs(F.col("final.value") / first - 1) * F.lit(100.0))
    return revised.groupBy(F.col("final.category_code").alias("category_code"),
                           F.year("final.date_to").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_revised"), F.avg(pct).alias("mean_abs_revision_pct"))


def category_name_normalization(categories: DataFrame) -> DataFrame:
    named = categories.select("code", "name", normalized_name(F.col("name")).alias("normalized_name"))
    return named.withColumn("n_codes", F.count(F.lit(1)).over(
        Window.partitionBy("normalized_name")))


# ---------------------------------------------------------------- entry points


def _raw(spark, root):
    return read_table(spark, root, "price_obs"), read_table(spark, root, "price_category")


def _clean(spark, root):
    prices, categories = _raw(spark, root)
    return clean_prices(prices, categories), categories


def run_price_years(spark: SparkSession, root: str) -> DataFrame:
    return price_years(read_table(spark, root, "price_obs"))


def run_filter_has_year(spark: SparkSession, root: str) -> DataFrame:
    return filter_has_year(read_table(spark, root, "price_obs"))


def run_basket_price_data_bounds(spark: SparkSession, root: str) -> DataFrame:
    return basket_price_data_bounds(*_raw(spark, root))


def run_price_product_year_summary(spark: SparkSession, root: str) -> DataFrame:
    return price_product_year_summary(*_raw(spark, root))


def run_price_weighted_by_product(spark: SparkSession, root: str) -> DataFrame:
    return price_weighted_by_product(run_price_product_year_summary(spark, root))


def run_price_level_by_year(spark: SparkSession, root: str) -> DataFrame:
    return price_level_by_year(run_price_product_year_summary(spark, root))


def run_price_running_total(spark: SparkSession, root: str) -> DataFrame:
    return price_running_total(run_price_level_by_year(spark, root))


def run_price_yoy_pct(spark: SparkSession, root: str) -> DataFrame:
    return price_yoy_pct(run_price_level_by_year(spark, root))


def run_price_yoy_diff(spark: SparkSession, root: str) -> DataFrame:
    return price_yoy_diff(run_price_level_by_year(spark, root))


def run_price_first_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return price_first_snapshot(*_raw(spark, root))


def run_price_last_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return price_last_snapshot(*_raw(spark, root))


def run_price_growth_ranking(spark: SparkSession, root: str) -> DataFrame:
    return price_growth_ranking(*_raw(spark, root))


def run_slowest_growing_product(spark: SparkSession, root: str) -> DataFrame:
    return slowest_growing_product(run_price_growth_ranking(spark, root))


def run_price_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    clean, categories = _clean(spark, root)
    return price_by_region_year(clean, categories, read_table(spark, root, "area_region"))


def run_price_regional_dispersion(spark: SparkSession, root: str) -> DataFrame:
    return price_regional_dispersion(run_price_by_region_year(spark, root))


def run_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return price_outliers(_clean(spark, root)[0])


def run_price_weekly_national_mean(spark: SparkSession, root: str) -> DataFrame:
    return price_weekly_national_mean(*_clean(spark, root))


def run_product_year_means(spark: SparkSession, root: str) -> DataFrame:
    return product_year_means(*_clean(spark, root))


def run_price_top_movers(spark: SparkSession, root: str) -> DataFrame:
    return price_top_movers(run_product_year_means(spark, root))


def run_seasonal_price_profile(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_price_profile(*_clean(spark, root))


def run_product_own_span_growth(spark: SparkSession, root: str) -> DataFrame:
    return product_own_span_growth(run_product_year_means(spark, root))


def run_chained_price_index(spark: SparkSession, root: str) -> DataFrame:
    return chained_price_index(run_product_year_means(spark, root))


def run_product_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    return product_year_gaps(run_product_year_means(spark, root))


def run_price_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    return price_trend_fit(*_clean(spark, root))


def run_price_forecast_next_year(spark: SparkSession, root: str) -> DataFrame:
    return price_forecast_next_year(run_product_year_means(spark, root))


def run_approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_price_quantiles(_clean(spark, root)[0])


def run_approx_distinct_observations(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_observations(read_table(spark, root, "price_obs"))


def run_weekly_basket_cost(spark: SparkSession, root: str) -> DataFrame:
    return weekly_basket_cost(_clean(spark, root)[0])


def run_price_level_smoothing(spark: SparkSession, root: str) -> DataFrame:
    return price_level_smoothing(run_price_level_by_year(spark, root))


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_report(read_table(spark, root, "price_obs"))


def run_price_revision_report(spark: SparkSession, root: str) -> DataFrame:
    return price_revision_report(read_table(spark, root, "price_obs"))


def run_category_name_normalization(spark: SparkSession, root: str) -> DataFrame:
    return category_name_normalization(read_table(spark, root, "price_category"))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over views named after the input tables, stating the same results.

def _clean_cte() -> str:
    from valorem.plans.quality import CLEAN_PRICES_SQL
    return f"clean AS ({CLEAN_PRICES_SQL})"


NAMED_PRICES_SQL = "price_obs p JOIN price_category c ON p.category_code = c.code"

PRICE_YEARS_SQL = "SELECT DISTINCT CAST(year(date_to) AS INTEGER) AS year FROM price_obs"

FILTER_HAS_YEAR_SQL = "SELECT * FROM price_obs WHERE date_to IS NOT NULL AND year(date_to) <> 0"

BASKET_PRICE_DATA_BOUNDS_SQL = f"""
WITH b AS (SELECT year(min(date_to)) AS lo, year(max(date_to)) AS hi FROM price_obs)
SELECT c.name AS product, CAST(year(p.date_to) AS INTEGER) AS year,
       {sql.rounded_mean('p.value', 2)} AS price
FROM {NAMED_PRICES_SQL}, b
WHERE p.category_code IN (111301, 114201) AND (year(p.date_to) = b.lo OR year(p.date_to) = b.hi)
GROUP BY 1, 2
"""

PRICE_PRODUCT_YEAR_SUMMARY_SQL = f"""
SELECT c.name AS product, CAST(year(p.date_to) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS n_obs, {sql.exact_mean('p.value')} AS mean_price,
       ({sql.exact_mean('p.value')}) * count(*) AS weighted_sum
FROM {NAMED_PRICES_SQL}
GROUP BY 1, 2
"""

PRICE_WEIGHTED_BY_PRODUCT_SQL = f"""
SELECT product, CAST(sum(n_obs) AS BIGINT) AS n_obs, sum(weighted_sum) AS weighted_sum,
       sum(weighted_sum) / CAST(sum(n_obs) AS DOUBLE) AS mean_price
FROM ({PRICE_PRODUCT_YEAR_SUMMARY_SQL}) s GROUP BY product
"""

PRICE_LEVEL_BY_YEAR_SQL = f"""
SELECT year,
       CAST(round(CAST(sum(weighted_sum) / CAST(sum(n_obs) AS DOUBLE) AS DECIMAL(38,10)), 2)
            AS DECIMAL(18,2)) AS price_level
FROM ({PRICE_PRODUCT_YEAR_SUMMARY_SQL}) s GROUP BY year
"""

PRICE_RUNNING_TOTAL_SQL = f"""
SELECT year, price_level,
       CAST(sum(price_level) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(18,2)) AS running_total
FROM ({PRICE_LEVEL_BY_YEAR_SQL}) l WHERE year IS NOT NULL
ORDER BY year
"""

PRICE_YOY_PCT_SQL = f"""
WITH l AS ({PRICE_LEVEL_BY_YEAR_SQL})
SELECT a.year, a.price_level, {sql.forward_pct('b.price_level', 'a.price_level')} AS change_pct
FROM l a LEFT JOIN l b ON b.year = a.year + 1
"""

PRICE_YOY_DIFF_SQL = f"""
WITH l AS ({PRICE_LEVEL_BY_YEAR_SQL})
SELECT a.year, a.price_level, CAST(b.price_level - a.price_level AS DECIMAL(18,2)) AS change
FROM l a LEFT JOIN l b ON b.year = a.year + 1
"""


def _snapshot_sql(agg: str) -> str:
    return f"""
SELECT c.name AS product, sum(CAST(p.value AS DECIMAL(18,5))) AS total,
       count(p.value) AS n_values, CAST(min(p.date_from) AS DATE) AS date
FROM {NAMED_PRICES_SQL}
WHERE p.date_to = (SELECT {agg}(date_to) FROM price_obs)
GROUP BY c.name
"""


PRICE_FIRST_SNAPSHOT_SQL = f"""
SELECT product, CAST(total AS DOUBLE) / NULLIF(n_values, 0) AS first_price, date AS first_date,
       CAST(NULL AS DOUBLE) AS last_price, CAST(NULL AS DATE) AS last_date
FROM ({_snapshot_sql('min')}) s
"""

PRICE_LAST_SNAPSHOT_SQL = f"""
SELECT product, CAST(NULL AS DOUBLE) AS first_price, CAST(NULL AS DATE) AS first_date,
       CAST(total AS DOUBLE) / NULLIF(n_values, 0) AS last_price, date AS last_date
FROM ({_snapshot_sql('max')}) s
"""


def _sum_rounded(total: str, count: str) -> str:
    n = f"CAST({total} * 100000 AS HUGEINT)"
    return sql.from_units(sql.half_away_div(n, f"({count} * 1000)"), 2)


PRICE_GROWTH_RANKING_SQL = f"""
WITH f AS ({_snapshot_sql('min')}), l AS ({_snapshot_sql('max')}),
j AS (
  SELECT f.product, f.total AS ft, f.n_values AS fn, f.date AS fd,
         l.total AS lt, l.n_values AS ln, l.date AS ld,
         CAST(f.total AS DOUBLE) / NULLIF(f.n_values, 0) AS fm,
         CAST(l.total AS DOUBLE) / NULLIF(l.n_values, 0) AS lm,
         year(l.date) - year(f.date) AS n
  FROM f JOIN l ON f.product = l.product)
SELECT product, {_sum_rounded('ft', 'fn')} AS first_price, strftime(fd, '%Y %m %d') AS first_date,
       {_sum_rounded('lt', 'ln')} AS last_price, strftime(ld, '%Y %m %d') AS last_date,
       CASE WHEN n <> 0 THEN CAST(round(CAST((lm - fm) / NULLIF(fm, 0) * 100 AS DECIMAL(38,10)), 2)
            AS DECIMAL(18,2)) END AS total_change_pct,
       CASE WHEN n <> 0 AND fm <> 0 AND lm / fm >= 0
            THEN (pow(lm / fm, 1.0 / n) - 1) * 100 END AS cagr_pct
FROM j
ORDER BY cagr_pct ASC NULLS FIRST, product
"""

SLOWEST_GROWING_PRODUCT_SQL = f"""
WITH r AS ({PRICE_GROWTH_RANKING_SQL})
SELECT product, cagr_pct FROM r WHERE cagr_pct = (SELECT min(cagr_pct) FROM r)
"""

PRODUCT_YEAR_MEANS_SQL = f"""
WITH {_clean_cte()}
SELECT c.name AS product, k.year, {sql.exact_mean('k.value')} AS mean
FROM clean k JOIN price_category c ON k.category_code = c.code
GROUP BY 1, 2
"""

PRICE_BY_REGION_YEAR_SQL = f"""
WITH {_clean_cte()}
SELECT c.name AS product, r.name AS region, k.year, CAST(count(*) AS BIGINT) AS n_obs,
       {sql.exact_mean('k.value')} AS mean_price
FROM clean k JOIN price_category c ON k.category_code = c.code
JOIN area_region r ON k.region_code = r.code
GROUP BY 1, 2, 3
"""

PRICE_REGIONAL_DISPERSION_SQL = f"""
SELECT product, year, CAST(count(*) AS BIGINT) AS n_regions, min(mean_price) AS min_price,
       max(mean_price) AS max_price,
       CASE WHEN avg(mean_price) <> 0 THEN stddev_pop(mean_price) / avg(mean_price) END AS cv
FROM ({PRICE_BY_REGION_YEAR_SQL}) s GROUP BY product, year HAVING count(*) >= 2
"""

PRICE_OUTLIERS_SQL = f"""
WITH {_clean_cte()},
m AS (SELECT category_code, year, median(value) AS median_value FROM clean GROUP BY 1, 2)
SELECT k.id, k.category_code, k.year, k.value, m.median_value, k.value / m.median_value AS ratio
FROM clean k JOIN m ON k.category_code = m.category_code AND k.year = m.year
WHERE k.value > 5 * m.median_value OR k.value < m.median_value / 5
"""

PRICE_WEEKLY_NATIONAL_MEAN_SQL = f"""
WITH {_clean_cte()}
SELECT c.name AS product, k.date_from AS week_start, CAST(count(*) AS BIGINT) AS n_obs,
       {sql.exact_mean('k.value')} AS mean_price
FROM clean k JOIN price_category c ON k.category_code = c.code
WHERE k.region_code IS NULL
GROUP BY 1, 2
"""

PRICE_TOP_MOVERS_SQL = f"""
WITH m AS ({PRODUCT_YEAR_MEANS_SQL}),
ch AS (SELECT a.year, a.product, (a.mean / b.mean - 1.0) * 100.0 AS change_pct
       FROM m a JOIN m b ON b.product = a.product AND b.year = a.year - 1 WHERE b.mean <> 0),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY change_pct DESC, product)
             AS INTEGER) AS rank FROM ch)
SELECT year, rank, product, change_pct FROM r WHERE rank <= 3
"""

SEASONAL_PRICE_PROFILE_SQL = f"""
WITH {_clean_cte()},
k AS (SELECT c.name AS product, k.year, CAST(month(k.date_from) AS INTEGER) AS month, k.value
      FROM clean k JOIN price_category c ON k.category_code = c.code),
y AS (SELECT product, year, {sql.exact_mean('value')} AS ym FROM k GROUP BY 1, 2),
mo AS (SELECT product, year, month, {sql.exact_mean('value')} AS mm FROM k GROUP BY 1, 2, 3)
SELECT mo.product, mo.month, CAST(count(*) AS BIGINT) AS n_years,
       avg(mo.mm / NULLIF(y.ym, 0)) * 100.0 AS seasonal_index
FROM mo JOIN y ON mo.product = y.product AND mo.year = y.year
GROUP BY 1, 2
"""

PRODUCT_OWN_SPAN_GROWTH_SQL = f"""
WITH m AS ({PRODUCT_YEAR_MEANS_SQL}),
s AS (SELECT product, min(year) AS first_year, max(year) AS last_year,
             arg_min(mean, year) AS first_mean, arg_max(mean, year) AS last_mean
      FROM m GROUP BY product)
SELECT product, first_year, last_year, first_mean, last_mean,
       CASE WHEN last_year <> first_year AND first_mean <> 0 AND last_mean / first_mean >= 0
            THEN (pow(last_mean / first_mean, 1.0 / (last_year - first_year)) - 1.0) * 100.0
       END AS cagr_pct
FROM s
"""

CHAINED_PRICE_INDEX_SQL = f"""
WITH m AS ({PRODUCT_YEAR_MEANS_SQL}),
y AS (SELECT year, lag(year) OVER (ORDER BY year) AS prev_year FROM (SELECT DISTINCT year FROM m)),
l AS (SELECT y.year, count(*) AS n_matched, avg(ln(a.mean / b.mean)) AS log_link
      FROM y JOIN m a ON a.year = y.year JOIN m b ON b.year = y.prev_year AND b.product = a.product
      WHERE a.mean > 0 AND b.mean > 0 GROUP BY y.year),
c AS (SELECT y.year, y.prev_year, l.n_matched, l.log_link,
             sum(l.log_link) OVER (ORDER BY y.year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS cum
      FROM y LEFT JOIN l ON y.year = l.year)
SELECT year, CAST(coalesce(n_matched, 0) AS BIGINT) AS n_matched,
       CASE WHEN prev_year IS NULL THEN 100.0
            WHEN log_link IS NOT NULL THEN 100.0 * exp(coalesce(cum, 0.0)) END AS index_value
FROM c
"""

PRODUCT_YEAR_GAPS_SQL = f"""
WITH m AS ({PRODUCT_YEAR_MEANS_SQL}),
s AS (SELECT product, min(year) AS lo, max(year) AS hi FROM m GROUP BY product)
SELECT product, CAST(y AS INTEGER) AS missing_year
FROM (SELECT product, unnest(range(lo + 1, hi)) AS y FROM s WHERE hi - lo >= 2)
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.product = product AND m.year = y)
"""

PRICE_TREND_FIT_SQL = f"""
WITH {_clean_cte()},
k AS (SELECT c.name AS product, ln(k.value) AS lv, CAST(k.year AS DOUBLE) AS t
      FROM clean k JOIN price_category c ON k.category_code = c.code)
SELECT product, CAST(regr_count(lv, t) AS BIGINT) AS n_obs, regr_slope(lv, t) AS slope,
       (exp(regr_slope(lv, t)) - 1.0) * 100.0 AS trend_pct, regr_r2(lv, t) AS r2
FROM k GROUP BY product HAVING count(DISTINCT t) >= 2
"""

PRICE_FORECAST_NEXT_YEAR_SQL = f"""
WITH m AS ({PRODUCT_YEAR_MEANS_SQL})
SELECT product, CAST(max(year) AS INTEGER) AS last_year, CAST(max(year) + 1 AS INTEGER) AS forecast_year,
       exp(regr_intercept(ln(mean), CAST(year AS DOUBLE))
           + regr_slope(ln(mean), CAST(year AS DOUBLE)) * (max(year) + 1)) AS forecast_price
FROM m WHERE mean > 0 GROUP BY product HAVING count(*) >= 3
"""

WEEKLY_BASKET_COST_SQL = f"""
WITH {_clean_cte()},
w AS (SELECT date_from AS week_start, category_code, {sql.exact_mean('value')} AS mean
      FROM clean GROUP BY 1, 2),
codes AS (SELECT category_code FROM w GROUP BY 1
          HAVING count(*) = (SELECT count(DISTINCT week_start) FROM w))
SELECT week_start, CAST(count(*) AS BIGINT) AS n_codes, sum(mean) AS basket_cost
FROM w JOIN codes ON w.category_code = codes.category_code
GROUP BY 1 HAVING count(*) = (SELECT count(*) FROM codes)
"""

PRICE_LEVEL_SMOOTHING_SQL = f"""
WITH RECURSIVE s AS (
  SELECT year, price_level, row_number() OVER (ORDER BY year) AS k
  FROM ({PRICE_LEVEL_BY_YEAR_SQL}) l WHERE year IS NOT NULL AND price_level IS NOT NULL),
r AS (
  SELECT k, year, price_level, CAST(price_level AS DOUBLE) AS smoothed FROM s WHERE k = 1
  UNION ALL
  SELECT s.k, s.year, s.price_level, 0.5 * CAST(s.price_level AS DOUBLE) + 0.5 * r.smoothed
  FROM r JOIN s ON s.k = r.k + 1)
SELECT year, price_level, smoothed FROM r
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(year(date_to) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE loaded_at > date_to + INTERVAL 30 DAY) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE loaded_at > date_to + INTERVAL 30 DAY) AS DOUBLE) / count(*)
         AS late_share,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(date_to)) / 86400000000) AS INTEGER)
         AS max_delay_days
FROM price_obs GROUP BY 1
"""

PRICE_REVISION_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM price_obs),
o AS (SELECT id, value, category_code, date_to,
             count(DISTINCT value) OVER (PARTITION BY id)
               + max(CAST(value IS NULL AS INTEGER)) OVER (PARTITION BY id) AS n_values,
             row_number() OVER (PARTITION BY id ORDER BY loaded_at, value NULLS FIRST) AS first_rank,
             row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, value DESC NULLS LAST,
                                category_code DESC NULLS LAST, date_to DESC NULLS LAST) AS final_rank
      FROM d),
f AS (SELECT id, value AS first_value FROM o WHERE first_rank = 1),
l AS (SELECT id, value AS final_value, category_code, date_to, n_values FROM o WHERE final_rank = 1)
SELECT l.category_code, CAST(year(l.date_to) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_revised,
       avg(CASE WHEN f.first_value IS NOT NULL AND f.first_value <> 0
                THEN abs(l.final_value / f.first_value - 1) * 100.0 END)
         AS mean_abs_revision_pct
FROM l JOIN f ON l.id = f.id WHERE l.n_values >= 2
GROUP BY 1, 2
"""

CATEGORY_NAME_NORMALIZATION_SQL = r"""
WITH n AS (
  SELECT code, name,
         lower(regexp_replace(regexp_replace(nfc_normalize(name), '[\s\p{Z}]+', ' ', 'g'),
                              '^ | $', '', 'g')) AS normalized_name
  FROM price_category)
SELECT code, name, normalized_name,
       CAST(count(*) OVER (PARTITION BY normalized_name) AS BIGINT) AS n_codes
FROM n
"""
