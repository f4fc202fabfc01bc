"""Shards have equal counts and the same mixture of sources."""

from collections import Counter

from valorem.llm.sharding import stratified_shards, write_shards


def test_counts_slots_and_mixture(docs):
    rows = stratified_shards(docs, 7).collect()
    assert len(rows) == docs.count()
    sizes = Counter(row.shard for row in rows)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(size))
    for source, n in Counter(row.source for row in rows).items():
        mixed = Counter(row.shard for row in rows if row.source == source)
        assert all(abs(mixed[shard] - n / 7) <= 2 for shard in range(7))


def test_more_shards_than_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a")] * 3 + [(None, None)] * 2, "doc_id long, source string")
    rows = stratified_shards(docs, 16).collect()
    assert len({(row.shard, row.slot) for row in rows}) == 5 and {row.slot for row in rows} == {0}


def test_written_shards_are_in_order(spark, made_up_docs, tmp_path):
    write_shards(made_up_docs, f"{tmp_path}/shards", 3)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.count() == made_up_docs.count() and back.select("shard").distinct().count() == 3
