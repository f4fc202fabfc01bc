"""Versioned result tables written by streaming micro-batches.

Each micro-batch writes the full new state of a small result table to
``<folder>/v=<batch id>``.  Spark writes ``_SUCCESS`` when a write commits,
so a reader takes the newest folder that has it; a batch that is run again
after a stop overwrites its own folder with the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from valorem.session import list_names, path_exists

PREFIX = "v="


def version_path(folder: str, batch_id: int) -> str:
    return os.path.join(folder, f"{PREFIX}{batch_id:012d}")


def write_version(df: DataFrame, folder: str, batch_id: int) -> None:
    # Result tables are bounded by code lists and the calendar, so a few files per version
    # are enough. The shuffle before them lets all tasks share the aggregates.
    df.repartition(4).write.mode("overwrite").parquet(version_path(folder, batch_id))


def committed_versions(spark: SparkSession, folder: str) -> list[int]:
    out = []
    for name in list_names(spark, folder):
        if name.startswith(PREFIX) and path_exists(
                spark, os.path.join(folder, name, "_SUCCESS")):
            out.append(int(name[len(PREFIX):]))
    return sorted(out)


def newest_version(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (older than batch ``before`` if given), or None."""
    versions = [v for v in committed_versions(spark, folder) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(version_path(folder, versions[-1]))


def earlier_versions(spark: SparkSession, folder: str, before: int) -> DataFrame | None:
    """The rows of all versions committed before batch ``before``, or None."""
    paths = [version_path(folder, v) for v in committed_versions(spark, folder) if v < before]
    return spark.read.parquet(*paths) if paths else None


def latest_version_of(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The version written by batch ``batch_id``."""
    return spark.read.parquet(version_path(folder, batch_id))
