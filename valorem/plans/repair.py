"""Prices whose decimal point slipped, put right by what the product usually costs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.operators.quantiles import exact_median
from valorem.plans.quality import CLEAN_PRICES_SQL, run_ingest_price_observations
from valorem.session import job_folder

# So few prices in a category and year don't tell which of them slipped.
TOO_FEW = 2
# A value is plausible strictly between its median divided and multiplied by this.
PLAUSIBLE_FACTOR = 2


def repair_slipped_prices(clean: DataFrame) -> DataFrame:
    """Divide prices by the power of ten that brings them near their median, if one does.

    The median is that of the category and year, before any repair. Plausible prices, and
    those that no shift explains, stay as they are. Adds ``original_value`` and
    ``decimal_shift``, 2 for a price that was 100 times too large.
    """
    group = ["category_code", "year"]
    counts = clean.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    medians = exact_median(clean, group, "value").join(counts.where(F.col("n") > TOO_FEW), group)
    # Plausible shifts differ by less than a whole one, so only the nearest can be right.
    shift = F.round(F.log10(F.col("value") / F.col("median_value"))).cast("int")
    moved = F.when(shift > 0, F.col("value") / F.pow(F.lit(10.0), shift)).otherwise(
        F.col("value") * F.pow(F.lit(10.0), -shift))
    plausible = lambda value: ((value * PLAUSIBLE_FACTOR > F.col("median_value"))
                               & (value < F.col("median_value") * PLAUSIBLE_FACTOR))
    slipped = ~plausible(F.col("value")) & (shift != 0) & plausible(moved)
    rows = clean.join(medians, group, "left").withColumns(
        {"original_value": F.col("value"), "decimal_shift": F.when(slipped, shift).otherwise(0),
         "value": F.when(slipped, moved).otherwise(F.col("value"))})
    return rows.select("id", "value", "original_value", "decimal_shift", "category_code", "date_from",
                       "date_to", "region_code", "loaded_at", "year")


def run_repair_slipped_prices(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    repaired = repair_slipped_prices(run_ingest_price_observations(spark, root))
    path = os.path.join(job_folder(spark, "repaired-prices", run_id), "prices")
    repaired.write.parquet(path)
    return spark.read.schema(repaired.schema).parquet(path)


REPAIR_SLIPPED_PRICES_SQL = f"""
WITH k AS (SELECT *, median(value) OVER g AS m, count(*) OVER g AS n
           FROM ({CLEAN_PRICES_SQL}) x
           WINDOW g AS (PARTITION BY category_code, year)),
s AS (SELECT k.*, t.shift FROM k LEFT JOIN (SELECT unnest(range(-12, 13)) AS shift) t
      ON t.shift <> 0 AND n > 2 AND value / pow(10.0, t.shift) > m / 2 AND value / pow(10.0, t.shift) < 2 * m)
SELECT id, value / pow(10.0, coalesce(shift, 0)) AS value, value AS original_value,
       CAST(coalesce(shift, 0) AS INTEGER) AS decimal_shift, category_code, date_from, date_to, region_code,
       loaded_at, year FROM s
"""
