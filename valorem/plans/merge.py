"""Incremental merge of price observations into the clean price table.

Observations arrive over time: late rows for old weeks and corrections that
reuse an id.  The merge takes them in batches of one calendar month of
``loaded_at``, oldest first.  Each month adds its own part to a table of
versions and touches no earlier part, so a month costs what its own rows
cost, however large the table has grown and wherever its ids lie.

Readers take the latest version per id over all parts (later ``loaded_at``
wins, then the larger value) in one aggregate.  The clean table is the valid
rows among these, under the same checks as the full ingest, so an id whose
latest correction fails a check drops out.

A marker per merged month makes the job restartable. A rerun takes the last marked
month again, since rows may still have been loaded in it after that run, and adds what
is new. Earlier months are complete and skipped.

Once the parts since the last base outnumber the months in it, the latest versions of
all are written as a new base. Readers start from the newest base, so superseded versions
are not read for ever, and all bases together cost about as much as two whole tables.

The input is read once per run: the rows of the months still to merge are
copied below the job folder, partitioned by load month, so each batch reads
only its own partition instead of filtering the whole observation table
again.  The copy needs no shuffle (each task writes the months it holds),
so a month with a large share of the rows is still written by many tasks.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.operators.versions import latest_version
from valorem.plans.quality import CLEAN_PRICES_SQL, clean_price_columns, with_price_reason
from valorem.session import job_folder, list_names, make_marker, path_exists, remove_own
from valorem.sources.schemas import PRICE_OBS
from valorem.sources.tables import read_table

VERSION_ORDER = ("loaded_at", "value")
MONTH = "load_month"
# The first base is written after so many months.
FIRST_BASE_MONTHS = 12


def stage_by_month(spark: SparkSession, price_obs: DataFrame, folder: str,
                   since: str = "") -> tuple[str, list[str]]:
    """Copy rows loaded in month ``since`` or later to a new folder partitioned by load month.

    Returns the folder and its months, oldest first, taken from the folder
    listing rather than from another pass over the data.
    """
    staged = os.path.join(folder, "staged", uuid.uuid4().hex)
    rows = price_obs
    if since:
        rows = rows.where(F.col("loaded_at") >= F.to_timestamp_ntz(F.lit(since + "-01")))
    (rows.withColumn(MONTH, F.date_format("loaded_at", "yyyy-MM"))
     .write.partitionBy(MONTH).parquet(staged))
    prefix = MONTH + "="
    months = sorted(n[len(prefix):] for n in list_names(spark, staged)
                    if n.startswith(prefix) and n[len(prefix):] != "__HIVE_DEFAULT_PARTITION__")
    return staged, months


def merge_price_batches(spark: SparkSession, price_obs: DataFrame, folder: str) -> list[str]:
    """Add every month with rows not yet merged, in order; return these months."""
    versions = os.path.join(folder, "versions")
    commits = os.path.join(folder, "commits")
    done = list_names(spark, commits)
    last_done = done[-1] if done else ""
    staged, months = stage_by_month(spark, price_obs, folder, last_done)
    merged = []
    for month in months:
        batch = latest_version(spark.read.schema(PRICE_OBS).parquet(os.path.join(staged, f"{MONTH}={month}")),
                               "id", VERSION_ORDER)
        part = os.path.join(versions, f"{MONTH}={month}")
        if month == last_done:
            batch = batch.subtract(spark.read.schema(PRICE_OBS).parquet(part))
            if batch.isEmpty():
                continue
        batch.write.mode("append").parquet(part)
        make_marker(spark, os.path.join(commits, month))
        merged.append(month)
        write_base_when_due(spark, folder)
    remove_own(spark, staged)
    return merged


def newest_base(spark: SparkSession, folder: str) -> str:
    """Name of the newest complete base, which starts with its last month; empty without one."""
    bases = os.path.join(folder, "bases")
    return max((name for name in list_names(spark, bases)
                if path_exists(spark, os.path.join(bases, name, "_SUCCESS"))), default="")


def stored_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest base and all later parts. The base's own last month may have grown since."""
    base = newest_base(spark, folder)
    parts = [os.path.join(folder, "versions", f"{MONTH}={month}")
             for month in list_names(spark, os.path.join(folder, "commits")) if month >= base[:7]]
    if base:
        parts.append(os.path.join(folder, "bases", base))
    return spark.read.schema(PRICE_OBS).parquet(*parts) if parts else spark.createDataFrame([], PRICE_OBS)


def latest_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version per id over all merged months.

    An id has few stored versions, one per month at most but for the last, so the rows are dealt by
    id before the aggregate. Combining them earlier would sort all rows twice to drop hardly any.
    """
    return latest_version(stored_versions(spark, folder).repartition("id"), "id", VERSION_ORDER)


def write_base_when_due(spark: SparkSession, folder: str) -> None:
    """Write the latest versions as a new base once there are as many new months as old ones."""
    months, base = list_names(spark, os.path.join(folder, "commits")), newest_base(spark, folder)
    covered = sum(month <= base[:7] for month in months)
    if len(months) - covered >= max(covered, FIRST_BASE_MONTHS):
        latest_stored(spark, folder).write.parquet(
            os.path.join(folder, "bases", f"{months[-1]}-{uuid.uuid4().hex}"))


def merged_clean_prices(spark: SparkSession, folder: str, categories: DataFrame) -> DataFrame:
    """The clean table: the latest version per id over all merged months, if it is valid."""
    return clean_price_columns(with_price_reason(latest_stored(spark, folder), categories))


def incremental_price_merge(spark: SparkSession, price_obs: DataFrame, categories: DataFrame,
                            folder: str) -> DataFrame:
    merge_price_batches(spark, price_obs, folder)
    return merged_clean_prices(spark, folder, categories)


def run_incremental_price_merge(spark: SparkSession, root: str,
                                run_id: str | None = None) -> DataFrame:
    """Merge every month not yet merged by the run ``run_id``, or by a new run."""
    return incremental_price_merge(spark, read_table(spark, root, "price_obs"),
                                   read_table(spark, root, "price_category"),
                                   job_folder(spark, "incremental_price_merge", run_id))


# The merged table equals the clean table of a full ingest.
INCREMENTAL_PRICE_MERGE_SQL = CLEAN_PRICES_SQL
