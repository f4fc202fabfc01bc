"""Checked loading of the input tables and publishing of named views."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from valorem.session import content_stamp, modified_at
from valorem.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


# Files already compared with the declared schema in this process, by path,
# modification time and declared schema.
_CHECKED: set[tuple[str, int, str]] = set()

# What a table's files looked like when all of them had been compared, by path and schema.
_CHECKED_TABLES: dict[tuple[str, str], tuple[int, int, int]] = {}

# Footers read side by side.
FOOTER_THREADS = 16

# Size of the files that a stream takes at once.
BATCH_BYTES = 2 << 30


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``: a parquet file or folder."""
    return os.path.join(root, f"{name}.parquet")


def check_schema(name: str, declared: StructType, stored: StructType) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` with its declared schema.

    The stored schema of every file is compared with the declared one first,
    because reading with an explicit schema alone would turn a missing column
    into NULLs instead of failing.
    """
    declared = schema or SCHEMAS[name]
    path = table_path(root, name)
    check_files(spark, path, name, declared)
    return spark.read.schema(declared).parquet(path)


def check_files(spark: SparkSession, path: str, name: str, declared: StructType) -> None:
    """Fail if any file of the table lacks a declared column or has another type.

    Only footers are read, and those of unchanged files once per process. A table that
    looks as it did at the last check isn't listed again.
    """
    table, stamp = (path, declared.json()), content_stamp(spark, path)
    if _CHECKED_TABLES.get(table) == stamp:
        return
    stored = spark.read.parquet(path)
    files = stored.inputFiles()
    if not files:
        check_schema(name, declared, stored.schema)

    def check(file: str) -> None:
        key = (file, modified_at(spark, file), declared.json())
        if key not in _CHECKED:
            # Below the table's folder, columns may also be named by the path.
            found = (stored if len(files) == 1
                     else spark.read.option("basePath", path).parquet(file))
            check_schema(name, declared, found.schema)
            _CHECKED.add(key)

    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        list(pool.map(check, files))
    _CHECKED_TABLES[table] = stamp


def read_tables(spark: SparkSession, root: str,
                names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def publish_views(frames: Mapping[str, DataFrame]) -> list[str]:
    """Register each frame as a temporary view under its name, replacing any earlier one."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return list(frames)


def count_read_rows(frame: DataFrame) -> Column:
    """Row count that depends on a checksum of all columns, so that none is pruned."""
    checksum = F.bit_xor(F.xxhash64(*frame.columns))
    return F.when(checksum.isNull(), F.lit(0)).otherwise(F.count(F.lit(1))).cast("long")


def load_reference_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read all eleven tables, register them as views and report what was loaded.

    One row per table with its row count and column count.  The counts are one
    global aggregate per table, unioned into a single job.  Every column is read
    on the way, so a damaged file fails here and not in a later analysis.
    """
    frames = read_tables(spark, root)
    publish_views(frames)
    reports = [
        frame.agg(count_read_rows(frame).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows"),
            F.lit(len(frame.columns)).cast("int").alias("n_columns"),
        )
        for name, frame in frames.items()
    ]
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result


def read_table_stream(spark: SparkSession, root: str, name: str,
                      batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Table ``name`` as a stream with its declared schema, oldest files first.

    A micro-batch takes waiting files of up to ``batch_bytes`` in all, and one file at least,
    so the number of batches follows the size of the table and not the number of its files.

    A table stored as a folder is streamed file by file as files arrive in
    it.  A table stored as a single file is streamed from its parent folder
    with a filter on its file name, since the file source lists folders.
    """
    from valorem.session import is_folder

    path = table_path(root, name)
    check_files(spark, path, name, SCHEMAS[name])
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("maxBytesPerTrigger", batch_bytes)
              .option("latestFirst", "false"))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
