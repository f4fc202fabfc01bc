"""Benchmark passages are found exactly where all windows of words say."""

import os
import re

from tests.llm.conftest import texts_of
from valorem.llm import contamination
from valorem.llm.contamination import benchmark_hits

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "item_id string, text string"


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def brute_force(texts: dict, items: list[tuple], window: int = 13) -> dict[int, tuple]:
    windows: dict[tuple, set[str]] = {}
    for item_id, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(item_id or "")
    sizes = sorted({len(w) for w in windows})
    found = {}
    for key, text in texts.items():
        words, hit, ids = words_of(text), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at:at + size])):
                    ids |= owners
                    hit |= set(range(at, at + size))
        found[key] = (len(words), len(hit), sorted(ids))
    return found


def check(docs, items, spark):
    hits = benchmark_hits(docs, spark.createDataFrame(items, SCHEMA)).collect()
    expected = brute_force(texts_of(docs), items)
    assert {row.doc_id: (row.n_words, row.n_hit, row["items"]) for row in hits} == expected
    for row in hits:  # the spans hold the words that were hit
        assert sum(len(words_of(row.text[s.start:s.end])) for s in row.spans) == row.n_hit


def test_items_cut_from_documents(spark, docs):
    items: list[tuple] = [("none", None), ("empty", ""), ("signs", "?!"), (None, "a b"), ("short", "A, b; c")]
    for key, text in sorted(texts_of(docs).items())[::5]:
        words = (text or "").split()
        items += [(f"i{key}", " ".join(words[3:30])), (f"j{key}", " ".join(words[:13])),
                  (f"k{key}", "other " + " ".join(words[5:17]) + " other")]
    check(docs, items, spark)


def test_characters_whose_bytes_look_like_spaces(spark):
    # Made-up texts. The UTF-8 bytes of these characters include 0xA0 or 0x85.
    odd = ["no\u00a0break", "voil\u00e0", "\u0441\u0445\u0435\u043c\u0430", "\u5165\u53e0\u4e05" * 20, "\u2026"]
    plain = [f"word{i}" for i in range(30)]
    mixed = [word for pair in zip(plain, odd * 4) for word in pair]
    items = [("plain", " ".join(plain)), ("mixed", " ".join(mixed)), ("short", " ".join(odd))]
    texts = [" ".join([*before, *passage, "end"]) for before in ([], odd, odd * 9)
             for passage in (plain, mixed, plain[5:18], mixed[7:20], odd)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check(docs, items, spark)


def test_large_benchmark_takes_several_passes(spark, made_up_docs, monkeypatch):
    monkeypatch.setattr(contamination, "AUTOMATON_BYTES", 400)
    texts = sorted((k, t) for k, t in texts_of(made_up_docs).items() if t)
    items = [(str(key), " ".join(text.split()[2:40])) for key, text in texts[::9]]
    check(made_up_docs, items, spark)


def test_sample_benchmark(spark, sample_root):
    docs = spark.read.parquet(os.path.join(sample_root, "documents.parquet"))
    items = spark.read.parquet(os.path.join(sample_root, "benchmark.parquet"))
    check(docs, [(str(r.item_id), r.text) for r in items.collect()], spark)
