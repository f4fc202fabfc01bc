"""Small monthly summaries of prices, from which quantiles of any period can be read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.plans.quality import clean_prices
from valorem.session import job_folder
from valorem.sources.tables import read_table

# Size of a sketch. Its ranks are off by about a third of a percent, whatever it covers.
SKETCH_SIZE = 1000
SUMMARY = "category_code int, n_obs long, sketch binary, month_start date"


def add_price_summaries(clean: DataFrame, folder: str) -> None:
    """Add one summary per category and calendar month of ``clean`` to the store in ``folder``.

    Months are parts of their own, so those already there stay as they are. Rows that
    arrive for a stored month simply add another summary to it.
    """
    month = F.to_date(F.date_trunc("month", "date_to"))
    summaries = clean.groupBy("category_code", month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_obs"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    summaries.repartition("month_start").write.partitionBy("month_start").mode("append").parquet(folder)


def read_price_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(folder)


def summary_quantiles(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Merge summaries per ``keys``: exact ``n_obs``, and ``p10``, ``p50`` and ``p90``."""
    merged = summaries.groupBy(*keys).agg(F.sum("n_obs").alias("n_obs"), F.kll_merge_agg_double("sketch").alias("all"))
    return merged.select(*keys, "n_obs", *[
        F.kll_sketch_get_quantile_double("all", F.lit(share)).alias(name)
        for name, share in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))])


def rolling_price_quantiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Quantiles over every month with prices and the months before it, ``months`` in all."""
    present = summaries.select("category_code", "month_start").distinct()
    covered = F.explode(F.sequence("month_start", F.add_months("month_start", months - 1),
                                   F.expr("INTERVAL 1 MONTH")))
    spread = summaries.select("category_code", "n_obs", "sketch", covered.alias("month_start"))
    return summary_quantiles(spread.join(present, ["category_code", "month_start"]), ["category_code", "month_start"])


def run_price_quantile_store(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    folder = os.path.join(job_folder(spark, "price-summaries", run_id), "months")
    add_price_summaries(clean_prices(read_table(spark, root, "price_obs"),
                                     read_table(spark, root, "price_category")), folder)
    return rolling_price_quantiles(read_price_summaries(spark, folder))
