"""End-to-end report: all five questions answered from the raw tables.

Q1  Do wages rise in every industry?              -> wage_declines
Q2  How much bread and milk does a wage buy?       -> purchasing_power
Q3  Which food gets dearer most slowly?            -> price_growth_ranking, slowest_growing_product
Q4  Did prices outgrow wages by over 10 points?    -> price_vs_wage_growth, price_outpaces_wage_years
Q5  Does GDP growth show in wages or prices?       -> gdp_growth_association

Every answer is written as its own parquet table below the output folder.
The writes replace earlier output of the same folder, so a rerun after a
stop gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.plans import compare as C
from valorem.plans import economy as E
from valorem.plans import prices as P
from valorem.plans import wages as W
from valorem.session import job_folder

ANSWERS = (
    ("Q1", "wage_declines", W.run_wage_declines),
    ("Q2", "purchasing_power", C.run_purchasing_power),
    ("Q3", "price_growth_ranking", P.run_price_growth_ranking),
    ("Q3", "slowest_growing_product", P.run_slowest_growing_product),
    ("Q4", "price_vs_wage_growth", C.run_price_vs_wage_growth),
    ("Q4", "price_outpaces_wage_years", C.run_price_outpaces_wage_years),
    ("Q5", "gdp_growth_association", E.run_gdp_growth_association),
)


def price_wage_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write every answer below ``out``; return one row per written table."""
    rows = []
    for question, name, build in ANSWERS:
        path = os.path.join(out, name)
        # Answers are small aggregates; one file each keeps the folder readable.
        build(spark, root).coalesce(1).write.mode("overwrite").parquet(path)
        rows.append((question, name, path))
    written = spark.createDataFrame(rows, "question string, answer string, path string")
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(n).alias("answer"), "n_rows") for _, n, p in rows]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return written.join(total, "answer").select("question", "answer", "path", "n_rows")


def run_price_wage_report(spark: SparkSession, root: str) -> DataFrame:
    return price_wage_report(spark, root, job_folder(spark, "price_wage_report"))
