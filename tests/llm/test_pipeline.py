"""The corpus pipeline drops what its stages reject and packs everything else."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, run

# Made-up texts for the test. Every word is different, so nothing matches by chance.
CLEAN, COPIED, EDITED = 900_001, 900_002, 900_003
LEAKED = 900_004


def numbered(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


@pytest.fixture(scope="module")
def packed(spark, sample_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{sample_root}/documents.parquet")
    items = spark.read.parquet(f"{sample_root}/benchmark.parquet")
    leaked = items.orderBy(F.length("text").desc(), "item_id").first().text
    texts = {CLEAN: numbered("garden", 90), COPIED: numbered("river", 90),
             EDITED: numbered("river", 90).replace("river44 ", "stone "), LEAKED: leaked}
    planted = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs.unionByName(planted, allowMissingColumns=True).write.parquet(f"{root}/documents.parquet")
    items.write.parquet(f"{root}/benchmark.parquet")
    spark.read.parquet(f"{sample_root}/labels.parquet").write.parquet(f"{root}/labels.parquet")
    return run(spark, root).cache()


def test_rejected_documents_are_gone_and_others_stay(packed):
    left = {row.doc_id for row in packed.where("doc_id > 900000").select("doc_id").collect()}
    assert left == {CLEAN, COPIED}


def test_pieces_cover_every_document(packed):
    gaps = packed.groupBy("doc_id").agg(
        F.sum("length").alias("placed"), F.max("doc_tokens").alias("tokens"),
        F.max(F.col("start") + F.col("length")).alias("end"))
    assert gaps.where("placed != tokens or end != tokens").isEmpty()


def test_one_row_of_each_group_stays(spark):
    """Made-up rows: ids used for two texts, repeated rows, rows without an id or a text."""
    a, b, c = numbered("a", 40), numbered("b", 40), numbered("c", 40)
    rows = [(1, a), (2, a), (2, b), (None, a), (3, None), (3, None), (4, c), (4, c), (None, c), (5, "")]
    docs = spark.createDataFrame([(*row, 9) for row in rows], "doc_id long, text string, row_key int")
    left = drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    found = sorted(((row.doc_id, row.text) for row in left.collect()), key=str)
    assert found == sorted([(1, a), (2, b), (3, None), (3, None), (4, c), (5, "")], key=str)
    assert drop_near_duplicates(spark, docs.limit(0), "").isEmpty()
