"""Documents lose exactly the lines that a plain count finds in many of them."""

import hashlib
import re
from collections import Counter

import pytest

from tests.llm.conftest import texts_of
from valorem.llm.lines import LineRuns, drop_frequent_lines, run_drop_frequent_lines

WHITE = " \t\n\x0b\x0c\r"


def key_of(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), line.strip(WHITE))


def brute_force(texts: list[str | None], min_documents: int) -> list[tuple]:
    split = [(text or "").split("\n") for text in texts]
    counts = Counter(key for lines in split for key in {key_of(line) for line in lines})
    stays = lambda line: not key_of(line) or counts[key_of(line)] < min_documents
    return [(len(lines), sum(not stays(line) for line in lines), "\n".join(filter(stays, lines)))
            for lines in split]


@pytest.mark.parametrize("min_documents", [1, 2, 10])
def test_lines_equal_brute_force(docs, min_documents):
    texts = texts_of(docs)
    expected = dict(zip(texts, brute_force(list(texts.values()), min_documents)))
    found = drop_frequent_lines(docs, min_documents=min_documents).collect()
    assert {row.doc_id: (row.n_lines, row.n_dropped, row.kept) for row in found} == expected


def test_odd_lines(spark):
    menu = ["Home | É", " home | É ", "\thome | É\r", "HOME | É", "home | é", "home | É\xa0"]
    texts = [f"own {i}\n{menu[i % 6]}\n\n  \nend" for i in range(20)] + ["end\nend", "END", "\n\n", None, ""]
    rows = [(i, text) for i, text in enumerate(texts)]
    found = drop_frequent_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    assert [(r.n_lines, r.n_dropped, r.kept) for r in found.orderBy("doc_id").collect()] == \
        brute_force(texts, 10)


def test_nulls_repeats_and_clashing_names(spark):
    schema = "doc_id long, text string, kept string, row int, key int, line string, n int, listed int, lines int"
    rows = [(None, "a\nb\nc", *[None] * 7)] * 9 + [(1, "a", "own", 1, 2, "own", 3, 4, 5), (1, "b\nz", *[None] * 7)]
    assert drop_frequent_lines(spark.createDataFrame([], schema)).collect() == []
    found = drop_frequent_lines(spark.createDataFrame(rows, schema))
    assert len(found.columns) == len(set(found.columns))
    assert Counter((r.n_dropped, r.kept) for r in found.collect()) == {(2, "c"): 9, (1, ""): 1, (1, "z"): 1}


def test_runs_are_merged_in_levels(spark):
    runs = LineRuns(spark, min_documents=4)
    for batch in range(7):
        rows = [(bytes([i]), 1) for i in range(batch, 10)] + [(b"often", 4)]
        runs.add(spark.createDataFrame(rows, "line binary, n long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    counts = {bytes(r.line): r.n for r in runs.frequent().collect()}
    # A frequent line is not counted again, once a run shows that it is.
    assert counts[b"often"] == 4
    assert set(counts) == {b"often"} | {bytes([i]) for i in range(3, 10)}


def test_query_columns(spark, sample_root):
    docs = spark.read.parquet(f"{sample_root}/documents.parquet")
    texts = texts_of(docs)
    found = run_drop_frequent_lines(spark, sample_root)
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    expected = {(key, n, dropped, hashlib.sha256(kept.encode()).hexdigest())
                for key, (n, dropped, kept) in zip(texts, brute_force(list(texts.values()), 10))}
    assert set(map(tuple, found.collect())) == expected
