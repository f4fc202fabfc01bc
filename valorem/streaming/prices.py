"""Streaming weekly mean prices and week-over-week price alerts.

Observations are read as a stream, oldest files first and rows in stored
(``loaded_at``) order.  A row is *late* when it arrives more than a window
(30 days) after its ``date_to``; late rows are dropped and counted per week.
For every id only the on-time version with the latest ``loaded_at`` counts
(a tie goes to the larger value), so a correction replaces the row it
revises.

How the result stays exact as versions replace each other: each micro-batch
merges its rows into a table that holds, per id, the version that counts.
The table is Parquet partitioned by id block, and a batch reads and rewrites
only the blocks it touches, with joins and aggregates that run in the JVM.
Where the version of an id changes, the merge emits a *removal* of the old
version and an *addition* of the new one; the batch folds those signed rows
into a table of exact decimal sums and counts per group.  That table has one
row per category, region and week, so its size follows the code lists and
the calendar, not the number of observations.

Exactly-once output: each micro-batch writes a new version of the table in a
folder named after its batch id, built from the version before it.  A batch
that Spark runs again after a stop rewrites the same folder with the same
content, and readers take the newest complete version.
"""

from __future__ import annotations

import os
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

from valorem.functions.numeric import VALUE_DECIMAL
from valorem.session import path_exists
from valorem.sources.tables import BATCH_BYTES, read_table, read_table_stream
from valorem.streaming.versions import earlier_versions, latest_version_of, newest_version, write_version

LATE_DAYS = 30
JUMP = 0.20
# The stored versions are partitioned by ``id div block size``.
BLOCK = "block"
DEFAULT_BLOCK_SIZE = 1 << 20
# The ids of a block are merged in so many slices, by this number of tasks at least.
SLICES = 4
MERGE_TASKS = 200

GROUP = ["category_code", "region_code", "week_start"]


def observation_stream(spark: SparkSession, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The price observation table read as a stream, oldest files first."""
    return read_table_stream(spark, root, "price_obs", batch_bytes)


def tag_rows(rows: DataFrame, categories: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Add the week and the flags ``late``, ``dropped`` and ``counted``, all JVM-side.

    ``late``: the row arrived more than ``late_days`` after its ``date_to``.
    ``dropped``: late, or without a ``date_to`` to place it in time; such
    rows never take part in the versions.  ``counted``: the row's values can
    count towards a mean.
    """
    known = categories.select(F.col("code").alias("__code")).distinct()
    tagged = rows.join(known, rows["category_code"] == F.col("__code"), "left")
    deadline = F.col("date_to") + F.make_interval(days=F.lit(late_days))
    late = F.col("date_to").isNotNull() & (F.col("loaded_at") > deadline)
    counted = (F.col("value").isNotNull() & (F.col("value") > 0) & F.col("__code").isNotNull()
               & F.col("date_to").isNotNull())
    return tagged.select(
        "id", "loaded_at", "value", "category_code", "date_from", "date_to", "region_code",
        F.to_date("date_from").alias("week_start"), late.alias("late"),
        (late | F.col("date_to").isNull()).alias("dropped"), counted.alias("counted"))


# The version of an id that counts: compared field by field in this order, so a
# later loaded_at wins, a tie goes to the larger value (NULL lowest), and the
# remaining fields settle ties as in the batch ingest.  counted follows the compared
# fields, so it doesn't change the order.
VERSION_FIELDS = ["loaded_at", "value", "category_code", "date_from", "date_to", "region_code",
                  "counted"]
VERSION_TYPE = StructType([
    StructField("loaded_at", TimestampNTZType()), StructField("value", DoubleType()),
    StructField("category_code", IntegerType()), StructField("date_from", TimestampNTZType()),
    StructField("date_to", TimestampNTZType()), StructField("region_code", StringType()),
    StructField("counted", BooleanType()),
])
# One row per id seen on time: the version that counts now, the version it
# replaced and the micro-batch that made the change.
ID_TABLE_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("cur", VERSION_TYPE, True),
    StructField("prev", VERSION_TYPE, True),
    StructField("set_batch", LongType(), True),
    StructField(BLOCK, LongType(), True),
])


def merge_versions(spark: SparkSession, path: str, tagged: DataFrame, batch_id: int,
                   block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Merge one micro-batch into the per-id version table at ``path``.

    Returns the signed changes of the batch: a ``remove`` row for each
    counted version that loses its place and an ``add`` row for each counted
    version that takes it, plus a ``late`` row per dropped late row.

    The table is partitioned by id block; only the blocks the batch touches
    are read (a semi-join on the partition column) and rewritten (dynamic
    partition overwrite).  A row changed by batch ``batch_id`` keeps the
    version it replaced, so when Spark runs the same batch again after a
    stop, the stored state of that batch is undone on read and the batch
    yields the same changes and the same table.

    New and stored versions are shuffled together, once and by slices of the
    blocks, so the task that settles the ids of a slice also writes it.
    """
    this = F.lit(batch_id).cast("long")
    block = F.floor(F.col("id") / block_size).cast("long")
    on_time = tagged.where(~F.col("dropped"))
    rows = on_time.select("id", F.struct(*VERSION_FIELDS).alias("new"))
    # Slices are dealt to tasks by hash; with few tasks, one that gets more of them than
    # the others would keep those waiting.
    tasks = max(MERGE_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def per_id(rows: DataFrame, *newest: Column) -> DataFrame:
        # The id comes first, as sorting by a nearly unique key is fast; the slice shows
        # that the rows of an id are together already.
        piece = F.floor(F.col("id") / (block_size / SLICES)).alias("slice")
        return (rows.select("*", piece).repartition(tasks, "slice").groupBy("id", "slice").agg(*newest))

    if path_exists(spark, path):
        stored = (spark.read.schema(ID_TABLE_SCHEMA).parquet(path)
                  .join(F.broadcast(on_time.select(block.alias(BLOCK)).distinct()), BLOCK, "left_semi"))
        old = F.when(F.col("set_batch") == this, F.col("prev")).otherwise(F.col("cur"))
        rows = per_id(rows.unionByName(stored.select("id", old.alias("old"), "set_batch"),
                                       allowMissingColumns=True),
                      *[F.max(c).alias(c) for c in ("new", "old", "set_batch")])
        changed = F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new") > F.col("old")))
        rows = rows.select("id", F.when(changed, F.col("new")).otherwise(F.col("old")).alias("cur"),
                           F.when(changed, F.col("old")).alias("prev"),
                           F.when(changed, this).otherwise(F.col("set_batch")).alias("set_batch"))
    else:
        # No version was replaced yet: the column prev is left out and reads as NULL.
        rows = per_id(rows, F.max("new").alias("cur")).select("id", "cur", this.alias("set_batch"))
    # The new blocks replace the ones read here only when all of them are written.
    (rows.withColumn(BLOCK, block).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BLOCK).parquet(path))
    moved = spark.read.schema(ID_TABLE_SCHEMA).parquet(path).where(F.col("set_batch") == this)
    removed = moved.where(F.col("prev.counted")).select(
        F.lit("remove").alias("kind"), "prev.category_code", "prev.region_code",
        F.to_date("prev.date_from").alias("week_start"), "prev.value")
    added = moved.where(F.col("cur.counted")).select(
        F.lit("add").alias("kind"), "cur.category_code", "cur.region_code",
        F.to_date("cur.date_from").alias("week_start"), "cur.value")
    late = tagged.where(F.col("late")).select(
        F.lit("late").alias("kind"), F.lit(None).cast("int").alias("category_code"),
        F.lit(None).cast("string").alias("region_code"), "week_start",
        F.lit(None).cast("double").alias("value"))
    return removed.unionByName(added).unionByName(late)


def fold_weekly(prev: DataFrame | None, changes: DataFrame, group: list[str]) -> DataFrame:
    """Add signed changes to the table of exact sums and counts per group."""
    sign = F.when(F.col("kind") == "add", 1).otherwise(-1)
    delta = (changes.where(F.col("kind").isin("add", "remove"))
             .groupBy(*group)
             .agg(F.sum(F.col("value").cast(VALUE_DECIMAL) * sign).alias("d_total"),
                  F.sum(sign).cast("long").alias("d_n")))
    if prev is None:
        out = delta.select(*group, F.col("d_total").cast("decimal(38,5)").alias("total"),
                           F.col("d_n").alias("n_obs"))
    else:
        on = [prev[c].eqNullSafe(delta[c]) for c in group]
        j = prev.join(delta, on, "full_outer")
        out = j.select(
            *[F.coalesce(prev[c], delta[c]).alias(c) for c in group],
            (F.coalesce(prev["total"], F.lit(0)) + F.coalesce(F.col("d_total"), F.lit(0)))
            .cast("decimal(38,5)").alias("total"),
            (F.coalesce(prev["n_obs"], F.lit(0)) + F.coalesce(F.col("d_n"), F.lit(0)))
            .cast("long").alias("n_obs"))
    return out.where(F.col("n_obs") > 0)


def fold_late(prev: DataFrame | None, changes: DataFrame) -> DataFrame:
    late = changes.where(F.col("kind") == "late").groupBy("week_start").agg(
        F.count(F.lit(1)).alias("d"))
    if prev is None:
        return late.select("week_start", F.col("d").alias("n_late"))
    j = prev.join(late, prev["week_start"].eqNullSafe(late["week_start"]), "full_outer")
    return j.select(F.coalesce(prev["week_start"], late["week_start"]).alias("week_start"),
                    (F.coalesce(prev["n_late"], F.lit(0)) + F.coalesce(F.col("d"), F.lit(0)))
                    .alias("n_late"))


def weekly_means(sums: DataFrame) -> DataFrame:
    return sums.select(*GROUP, "n_obs",
                       F.try_divide(F.col("total").cast("double"),
                                    F.col("n_obs").cast("double")).alias("mean_price"))


def week_alerts(national_sums: DataFrame, jump: float = JUMP) -> DataFrame:
    """Weeks whose mean moved more than ``jump`` from the week seven days before."""
    means = weekly_means(national_sums).select("category_code", "week_start", "mean_price")
    prev = means.select("category_code", F.date_add("week_start", 7).alias("week_start"),
                        F.col("mean_price").alias("previous_mean"))
    j = means.join(prev, ["category_code", "week_start"])
    ratio = F.try_divide(F.col("mean_price"), F.col("previous_mean"))
    return j.where(F.abs(ratio - 1) > jump).select(
        "category_code", "week_start", "mean_price", "previous_mean",
        ((ratio - 1) * 100).alias("change_pct"))


class _WeeklyFold:
    """The micro-batch writer: new versions of the weekly sums, late counts and alerts."""

    def __init__(self, folder: str, with_alerts: bool, jump: float):
        self.folder = folder
        self.with_alerts = with_alerts
        self.jump = jump

    def __call__(self, tagged: DataFrame, batch_id: int) -> None:
        spark = tagged.sparkSession
        changes = merge_versions(spark, os.path.join(self.folder, "ids"), tagged, batch_id)
        sums_dir = os.path.join(self.folder, "sums")
        late_dir = os.path.join(self.folder, "late")
        prev_sums = newest_version(spark, sums_dir, before=batch_id)
        prev_late = newest_version(spark, late_dir, before=batch_id)
        # An id counts by its latest version, so regions are only told apart here: a national
        # row that was moved to a region no longer has a national version.  Alerts need no
        # other sums.
        summed = changes.where(F.col("region_code").isNull()) if self.with_alerts else changes
        sums = fold_weekly(prev_sums, summed, GROUP)
        write_version(sums, sums_dir, batch_id)
        write_version(fold_late(prev_late, changes), late_dir, batch_id)
        if self.with_alerts:
            alerts_dir = os.path.join(self.folder, "alerts")
            emitted_dir = os.path.join(self.folder, "emitted")
            emitted = earlier_versions(spark, emitted_dir, before=batch_id)
            national = latest_version_of(spark, sums_dir, batch_id).where(F.col("region_code").isNull())
            alerts = week_alerts(national, self.jump)
            write_version(alerts, alerts_dir, batch_id)
            new = latest_version_of(spark, alerts_dir, batch_id)
            if emitted is not None:
                new = new.join(emitted.select("category_code", "week_start"),
                               ["category_code", "week_start"], "left_anti")
            # Alerts raised for the first time in this batch: the emission log.
            write_version(new, emitted_dir, batch_id)


def run_weekly_stream(spark: SparkSession, root: str, folder: str, with_alerts: bool,
                      late_days: int = LATE_DAYS, jump: float = JUMP,
                      batch_bytes: int = BATCH_BYTES) -> None:
    """Process every observation file not yet processed, then stop.

    Running it again with the same ``folder`` resumes from its checkpoint and
    takes only files that arrived since.
    """
    rows = observation_stream(spark, root, batch_bytes)
    tagged = tag_rows(rows, read_table(spark, root, "price_category"), late_days)
    query = (tagged.writeStream
             .foreachBatch(_WeeklyFold(folder, with_alerts, jump))
             .option("checkpointLocation", os.path.join(folder, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stream_weekly_means(spark: SparkSession, root: str, folder: str, **kw) -> DataFrame:
    run_weekly_stream(spark, root, folder, with_alerts=False, **kw)
    sums = newest_version(spark, os.path.join(folder, "sums"))
    return weekly_means(sums) if sums is not None else _empty_means(spark)


def late_counts(spark: SparkSession, folder: str) -> DataFrame | None:
    """The side output: dropped late rows per week."""
    return newest_version(spark, os.path.join(folder, "late"))


def stream_late_counts(spark: SparkSession, root: str, folder: str, **kw) -> DataFrame:
    """Run the weekly-means stream and return its side output, late rows per week."""
    run_weekly_stream(spark, root, folder, with_alerts=False, **kw)
    late = late_counts(spark, folder)
    if late is None:
        return spark.createDataFrame([], "week_start date, n_late bigint")
    return late.select("week_start", F.col("n_late").cast("bigint"))


def stream_week_alerts(spark: SparkSession, root: str, folder: str, **kw) -> DataFrame:
    run_weekly_stream(spark, root, folder, with_alerts=True, **kw)
    alerts = newest_version(spark, os.path.join(folder, "alerts"))
    if alerts is None:
        return spark.createDataFrame([], "category_code int, week_start date, mean_price double, "
                                         "previous_mean double, change_pct double")
    return alerts


def _empty_means(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "category_code int, region_code string, week_start date, "
                                     "n_obs bigint, mean_price double")
