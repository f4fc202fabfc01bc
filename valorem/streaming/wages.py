"""Streaming mean valid wage per industry and year, kept current as payroll rows arrive.

Repeated rows share an id and are copies, so each id counts once: the stream
drops ids it has seen (their ids are the only state kept).  Valid rows are
joined to the industry code list and summed exactly in decimal per industry
and year, so the result depends neither on arrival order nor on batch sizes.
The aggregate runs in update mode: each micro-batch receives the groups it
changed and replaces them in a versioned result table, which holds one row
per industry and year.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.functions.numeric import decimal_sum, rounded_ratio
from valorem.operators.joins import lookup
from valorem.plans.wages import WAGE_FLOOR
from valorem.sources.tables import BATCH_BYTES, read_table, read_table_stream
from valorem.streaming.versions import newest_version, write_version

KEYS = ["industry", "year"]


def payroll_stream(spark: SparkSession, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return read_table_stream(spark, root, "payroll", batch_bytes)


def running_wage_sums(rows: DataFrame, branches: DataFrame,
                      floor: float = WAGE_FLOOR) -> DataFrame:
    """Streaming exact sums and counts of valid wages per industry name and year."""
    once = rows.dropDuplicates(["id"])
    valid = once.where(F.col("value").isNotNull() & (F.col("value") > floor))
    named = lookup(valid.select("industry_branch_code", "payroll_year", "value"), branches,
                   "industry_branch_code", keep={"name": "industry"})
    return named.groupBy("industry", F.col("payroll_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n_obs"), decimal_sum("value").alias("total"))


class _ReplaceGroups:
    """Micro-batch writer: changed groups replace their rows in a new table version."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        prev = newest_version(spark, self.folder, before=batch_id)
        new = changed.select(*KEYS, "n_obs", F.col("total").cast("decimal(38,5)").alias("total"))
        if prev is not None:
            new = prev.join(new.select(*KEYS), KEYS, "left_anti").unionByName(new)
        write_version(new, self.folder, batch_id)


def run_wage_stream(spark: SparkSession, root: str, folder: str,
                    floor: float = WAGE_FLOOR, batch_bytes: int = BATCH_BYTES) -> None:
    """Process every payroll file not yet processed, then stop; a rerun resumes."""
    sums = running_wage_sums(payroll_stream(spark, root, batch_bytes),
                             read_table(spark, root, "payroll_branch"), floor)
    query = (sums.writeStream.outputMode("update")
             .foreachBatch(_ReplaceGroups(os.path.join(folder, "sums")))
             .option("checkpointLocation", os.path.join(folder, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_wages(spark: SparkSession, folder: str) -> DataFrame:
    sums = newest_version(spark, os.path.join(folder, "sums"))
    if sums is None:
        return spark.createDataFrame([], "industry string, year int, n_obs bigint, wage bigint")
    return sums.select("industry", F.col("year").cast("int"), "n_obs",
                       rounded_ratio(F.col("total"), F.col("n_obs"), 0).cast("bigint")
                       .alias("wage"))


def stream_wage_by_industry_year(spark: SparkSession, root: str, folder: str, **kw) -> DataFrame:
    run_wage_stream(spark, root, folder, **kw)
    return current_wages(spark, folder)
