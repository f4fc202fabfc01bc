"""Removal of lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

import os
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.llm.shared import mark_listed, read_documents, store, without
from valorem.session import job_folder, remove_own

MIN_DOCUMENTS = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Batches that one table is added in, and runs of one level that are merged into one.
BATCHES = 4
RUNS_PER_LEVEL = 3
# Lines that hold more than this part of all lines are looked up by broadcast, so
# that none of them gathers in one task. There can't be more of them than this.
COMMON_LINES = 50_000


def digest(value: Column) -> Column:
    return F.unhex(F.md5(value.cast("binary")))


def line_keys(text: Column) -> Column:
    """A hash for every line of a text: without outer white space, A-Z in lower case.

    The hash of a line of white space alone is null.
    """
    # A text of single bytes takes the fast way, which leaves its other characters alone.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))
    stripped = lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    return F.transform(F.split(lowered, "\n"),
                       lambda line: digest(F.nullif(stripped(line), F.lit(""))))


class LineRuns:
    """Counts of documents per line, as sorted runs of hashes in levels.

    Every batch adds a run of its own to level 0. Once a level has enough runs, they
    are merged into one run of the next level, so a line is rewritten a few times only,
    however many batches follow. Lines that a run already shows to be frequent are left
    out of later runs: nothing more needs to be known about them.
    """

    def __init__(self, spark: SparkSession, min_documents: int) -> None:
        self.spark, self.min_documents = spark, min_documents
        self.folder, self.levels, self.written = job_folder(spark, "line-runs"), [[]], 0

    def read(self) -> DataFrame | None:
        paths = [path for level in self.levels for path in level]
        return self.spark.read.schema("line binary, n long").parquet(*paths) if paths else None

    def write(self, counts: DataFrame, level: int) -> None:
        path = os.path.join(self.folder, f"level-{level}", str(self.written))
        counts.select("line", "n").sortWithinPartitions("line").write.parquet(path)
        self.written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, counts: DataFrame) -> None:
        """Add the documents per line (``line, n``) of a new batch."""
        known = self.read()
        if known is not None:
            frequent = known.where(F.col("n") >= self.min_documents).select("line").distinct()
            counts = counts.join(frequent.hint("merge"), "line", "left_anti")
        self.write(counts, 0)
        for level, runs in enumerate(self.levels):
            if len(runs) >= RUNS_PER_LEVEL:
                merged = self.spark.read.schema("line binary, n long").parquet(*runs)
                self.write(merged.groupBy("line").agg(F.sum("n").alias("n")), level + 1)
                self.levels[level] = []
                for path in runs:
                    remove_own(self.spark, path)

    def frequent(self) -> DataFrame:
        """The lines of ``min_documents`` documents or more. ``n`` is their number, at least."""
        return (self.read().groupBy("line").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= self.min_documents))


def frequent_lines(docs: DataFrame, text: Column, min_documents: int) -> DataFrame:
    """Lines found in many documents, counted batch by batch."""
    batch = F.pmod(F.xxhash64(text), F.lit(BATCHES))
    lines = docs.select(batch.alias("batch"), F.explode(F.array_distinct(line_keys(text))).alias("line"))
    counted = store(lines.where("line is not null").groupBy("batch", "line").agg(F.count("*").alias("n")),
                    "lines", "counts")
    runs = LineRuns(docs.sparkSession, min_documents)
    for number in range(BATCHES):
        runs.add(counted.where(F.col("batch") == number).select("line", "n"))
    return store(runs.frequent(), "lines", "frequent")


def lines_to_drop(docs: DataFrame, row: Column, text: Column, frequent: DataFrame) -> DataFrame:
    """``row_key, dropped``: the sorted places of frequent lines in every text that has some."""
    lines = (docs.select(row.alias("row_key"), F.posexplode(line_keys(text)).alias("at", "line"))
             .where("line is not null"))
    found = store(mark_listed(lines, F.col("line"), frequent.select("line"), "listed")
                  .where("listed").drop("listed"), "lines", "places")
    total = frequent.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * COMMON_LINES >= total
    common = F.broadcast(frequent.where(is_common).select("line"))
    hits = (found.join(common, "line", "left_semi").unionByName(
        found.join(common, "line", "left_anti")
        .join(frequent.where(~is_common).select("line"), "line", "left_semi")))
    return store(hits.groupBy("row_key").agg(F.array_sort(F.collect_set("at")).alias("dropped")),
                 "lines", "dropped")


def drop_frequent_lines(docs: DataFrame, key: str = "doc_id",
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove every line that ``min_documents`` documents or more have, from all of them.

    Lines end at line feeds and are compared without outer white space and with A-Z in
    lower case. Lines of white space alone always stay. Adds ``n_lines``, ``n_dropped``
    and ``kept``, the other lines joined again, and replaces input columns of these
    names. A null or empty text is one empty line, and its ``kept`` is empty. Repeated
    rows count as documents of their own and all get the same result.

    Only built-in functions are used. What is shuffled are hashes and counts of lines,
    and the texts that lose some. ``key`` merely spreads equal texts over tasks, so it
    may be null or repeated. A text with very many lines is held in memory as a whole.
    """
    columns = without(docs, ["n_lines", "n_dropped", "kept"])
    rows = docs.select(F.struct(*columns).alias("row"), F.col(key).cast("string").alias("key"),
                       F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    row = digest(F.concat(F.coalesce("key", F.lit("")), F.lit("\n"), text))
    dropped = lines_to_drop(rows, row, text, frequent_lines(rows, text, min_documents))

    marked = mark_listed(rows.withColumn("row_key", row), F.col("row_key"), dropped.select("row_key"), "listed")
    parts = [marked.where("not listed").select(
        "row", F.size(F.split(text, "\n")).alias("n_lines"), F.lit(0).alias("n_dropped"), text.alias("kept"))]
    cut = (marked.where("listed").select("row", "row_key", F.split(text, "\n").alias("lines"))
           .join(dropped, "row_key", "left")
           .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>"))))
    # What stays lies between one dropped line and the next.
    between = F.zip_with(
        F.concat(F.array(F.lit(-1)), "dropped"), F.concat("dropped", F.array(F.size("lines"))),
        lambda before, after: F.slice("lines", before + 2, after - before - 1))
    parts.append(cut.select("row", F.size("lines").alias("n_lines"), F.size("dropped").alias("n_dropped"),
                            F.array_join(F.flatten(between), "\n").alias("kept")))
    return reduce(DataFrame.unionByName, parts).select(
        "row.*", F.col("n_lines").cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"), "kept")


def run_drop_frequent_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts of every document and the hash of the lines that stay."""
    found = drop_frequent_lines(read_documents(spark, root).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
