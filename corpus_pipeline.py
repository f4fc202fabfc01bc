"""From raw documents to packed training windows.

Five stages, each reading what the one before it kept:

1. ``toxicity`` drops documents that are likely toxic, disguised words included.
2. ``near_duplicates`` keeps one document of each group of near copies.
3. ``repeats`` cuts long passages that an earlier document already holds.
4. ``decontamination`` drops documents that leak benchmark questions or answers.
5. ``packing`` tokenizes the rest and packs it into windows of equal length.

The first four return the columns of ``documents``. ``run`` writes the result of
every stage as Parquet below the folder in ``spark.checkpoint.dir`` and reads it back
for the next, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.llm.contamination import benchmark_hits, is_contaminated
from valorem.llm.packing import default_ranks_file, pack_documents
from valorem.llm.repeats import remove_repeats
from valorem.llm.shared import mark_listed, read_documents, store
from valorem.llm.similarity import similar_components
from valorem.llm.toxicity import learn_and_score
from valorem.session import job_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    scored = learn_and_score(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where("score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id.

    Rows are told apart by id and text, so a text stays if only its id belongs to a copy
    too. Rows without an id come last, and rows without words all stay. Texts are only
    shuffled for the few rows that are, or look like, copies.
    """
    row_key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
                       F.xxhash64("text").alias("text_hash"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key.alias("row_key"))
    groups = similar_components(docs.select(row_key.alias("row_key"), "text"), "row_key")
    copies = store(groups.where("n_shingles > 0").groupBy("row_key")
                   .agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1 or row_key != first")
                   .select("row_key", F.expr("row_key = first").alias("stays")), "corpus-pipeline", "copies")
    marked = mark_listed(rows, F.col("row_key"), copies.select("row_key"), "is_listed")
    listed = marked.where("is_listed").select("row", "row_key")
    repeated = listed.join(copies.where("stays"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return (marked.where("not is_listed").select("row.*")
            .unionByName(listed.join(copies, "row_key", "left_anti").select("row.*"))
            .unionByName(repeated.select("row.*")))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; emptied ones are dropped."""
    cut = remove_repeats(docs, whole=True)
    changed = F.size("removed") > 0
    text = F.when(changed, F.col("kept").cast("string")).otherwise(F.col("text"))
    n_chars = F.when(changed, F.length(text)).otherwise(F.col("n_chars"))
    return (cut.where(~changed | (F.octet_length("kept") > 0))
            .withColumns({"text": text, "n_chars": n_chars.cast("long")}).select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark text is less than a twentieth of the words."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return hits.where(~is_contaminated()).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenized documents with their ids and places in the windows."""
    return pack_documents(docs, default_ranks_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` and return the packed pieces."""
    folder = job_folder(spark, "corpus-pipeline")
    result = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, result, sf_dir).write.parquet(path)
        result = spark.read.parquet(path)
    return result
