"""Training shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valorem.llm.shared import read_documents, without

# Hot sources and the global order are ranked in this many parts side by side.
RANK_PARTS = 4096


def stratified_shards(rows: DataFrame, n_shards: int, stratum: str = "source",
                      key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Deal rows into shards of equal row counts and equal mixture.

    Rows of each ``stratum`` are shuffled by a seeded hash of ``key`` and ranked.
    Ordering all rows by rank divided by the size of the stratum interleaves the
    strata in proportion, and cutting that order into ``n_shards`` equal parts
    gives every shard the whole mixture, to within one row per stratum.

    Adds ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard); input
    columns of these names are replaced. Rows without a stratum form one of their
    own. Equal or missing keys are legal: such rows are told apart by their other
    columns, and fully equal rows are interchangeable. No rows give no rows.

    Nothing is ranked in one task: ranks are counted within parts of the hash range
    and offset by the counts of the parts before them.
    """
    bits = RANK_PARTS.bit_length() - 1
    kept = without(rows, ["shard", "slot"])
    hashed = rows.select(
        F.struct(*kept).alias("row"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        F.col(stratum).isNull().alias("missing"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1).alias("draw"),
        F.col(key).alias("key"),
    ).withColumn("part", F.shiftright("draw", 63 - bits))

    stratum_key = ["stratum", "missing"]
    earlier = Window.partitionBy(*stratum_key).orderBy("part")
    counts = (
        hashed.groupBy(*stratum_key, "part").agg(F.count("*").alias("n"))
        .select(*stratum_key, "part",
                (F.sum("n").over(earlier) - F.col("n")).alias("before"),
                F.sum("n").over(Window.partitionBy(*stratum_key)).alias("size")))
    in_part = Window.partitionBy(*stratum_key, "part").orderBy("draw", "key", F.hash("row"))
    ranked = (
        hashed.withColumn("rank", F.row_number().over(in_part))
        .join(counts, [*stratum_key, "part"])
        # The middle of the row's share of its stratum, as twice the numerator.
        .withColumn("share", 2 * (F.col("before") + F.col("rank")) - 1)
        .withColumn("block", F.expr(f"(share * {RANK_PARTS}) div (2 * size)")))

    blocks = (
        ranked.groupBy("block").agg(F.count("*").alias("n"))
        .select("block",
                (F.sum("n").over(Window.orderBy("block")) - F.col("n")).alias("start"),
                F.sum("n").over(Window.partitionBy(F.lit(0))).alias("total")))
    in_block = Window.partitionBy("block").orderBy(
        F.col("share") / F.col("size"), *stratum_key, "draw", "key", F.hash("row"))
    return (
        ranked.withColumn("place", F.row_number().over(in_block))
        .join(F.broadcast(blocks), "block")  # RANK_PARTS rows at most
        .withColumn("place", F.col("start") + F.col("place") - 1)
        .withColumn("shard", F.expr(f"(place * {n_shards}) div total").cast("int"))
        .withColumn("first", F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}"))
        .select("row.*", "shard", (F.col("place") - F.col("first")).alias("slot")))


def write_shards(rows: DataFrame, path: str, n_shards: int, **options) -> None:
    """Write the rows of :func:`stratified_shards` to ``path``, one folder per shard."""
    (stratified_shards(rows, n_shards, **options)
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def run_stratified_shards(spark: SparkSession, root: str, n_shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_documents(spark, root).select(
        "doc_id", "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return stratified_shards(docs, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
