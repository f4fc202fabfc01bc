"""Every operator takes empty tables, nulls, repeated rows and clashing column names."""

import pytest

from valorem.llm.contamination import benchmark_hits
from valorem.llm.hosts import apply_host_rules
from valorem.llm.language import classify_language
from valorem.llm.notices import notice_places
from valorem.llm.packing import default_ranks_file, pack_documents
from valorem.llm.repeats import remove_repeats
from valorem.llm.sharding import stratified_shards
from valorem.llm.similarity import similar_components
from valorem.llm.toxicity import learn_and_score

SCHEMA = ("doc_id long, text string, source string, kept string, score string, items int, "
          "n_words string, shard string, row int, key int, label int, `odd.name` int")


def benchmark(docs):
    return docs.sparkSession.createDataFrame([("a", "some words here")], "item_id string, text string")


def labels(docs):
    return docs.sparkSession.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")


OPERATORS = {
    "sharding": lambda docs: stratified_shards(docs, 4),
    "repeats": remove_repeats,
    "toxicity": lambda docs: learn_and_score(docs, labels(docs)),
    "language": lambda docs: classify_language(docs, {"xx": b"ab", "yy": b"cd"}),
    "contamination": lambda docs: benchmark_hits(docs, benchmark(docs)),
    "similarity": similar_components,
    "notices": notice_places,
    "hosts": apply_host_rules,
    "packing": lambda docs: pack_documents(docs, default_ranks_file()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_nulls_repeats_and_clashing_names(spark, name):
    filler = ("own", "own", 1, "own", "own", 2, 3, 4, 5)
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text, "a", *filler)] * 3 + [(2, text, None, *filler), (None, text, "a", *filler),
            (None, None, None, *[None] * 9), (3, None, "b", *filler), (4, "", "b", *filler)]
    found = OPERATORS[name](spark.createDataFrame(rows, SCHEMA))
    assert len(found.columns) == len(set(found.columns))
    assert len(found.collect()) == len(rows)
