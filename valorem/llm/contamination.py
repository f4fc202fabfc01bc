"""Removal of benchmark questions and answers that leaked into the documents."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.llm.shared import (
    keeping,
    map_batches,
    original_spans,
    read_documents,
    spaced_words,
    store,
    text_slices,
    without,
    word_starts,
)

WINDOW_WORDS = 13
# A document is contaminated if at least one word in this many is hit.
HIT_SHARE = 20
# Words of benchmark text in one automaton, about 100 bytes of memory for each letter.
# A larger benchmark is searched in several passes.
AUTOMATON_BYTES = 1_000_000

FOUND = ("n_words long, n_hit long, items array<string>, "
         "spans array<struct<start:int,end:int>>")


class ItemSearch:
    """Finds the runs of words that a text shares with benchmark items.

    Of any ``window`` consecutive words of an item, one aligned block of
    ``window // 2 + 1`` words lies fully inside. Those blocks are the automaton's
    patterns, so it holds each item once; a match is then extended word by word.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW_WORDS) -> None:
        self.window = window
        self.items: list[tuple[str, list[str]]] = []
        self.automaton = ahocorasick.Automaton()
        block = window // 2 + 1
        places = defaultdict(list)
        for item_id, raw in items:
            spaced = spaced_words(raw)
            if spaced == " ":
                continue
            words = word_list(spaced)
            number = len(self.items)
            self.items.append((item_id, words))
            if len(words) < window:
                places[" " + " ".join(words) + " "].append((number, 0))
            else:
                for at in range(0, len(words) - block + 1, block):
                    places[" " + " ".join(words[at:at + block]) + " "].append((number, at))
        for pattern, where in places.items():
            self.automaton.add_word(pattern, (len(pattern), where))
        if places:
            self.automaton.make_automaton()

    def find(self, spaced: str) -> tuple[set[str], list[tuple[int, int]]]:
        """Ids of the items found, and the merged runs of hit words (end exclusive)."""
        matches = list(self.automaton.iter(spaced)) if self.items else []
        if not matches:
            return set(), []
        starts, words = word_starts(spaced), word_list(spaced)
        found, runs, reached = set(), [], {}
        for end, (length, where) in matches:
            at = int(np.searchsorted(starts, end - length + 1))
            for number, offset in where:
                item_id, item = self.items[number]
                if reached.get((number, at - offset), -1) > at:
                    continue
                low = 0
                while (low < min(at, offset)
                       and words[at - low - 1] == item[offset - low - 1]):
                    low += 1
                high, most = 0, min(len(words) - at, len(item) - offset)
                while high < most and words[at + high] == item[offset + high]:
                    high += 1
                reached[number, at - offset] = at + high
                if low + high >= min(self.window, len(item)):
                    found.add(item_id)
                    runs.append((at - low, at + high))
        return found, merge_runs(runs)


def word_list(spaced: str) -> list[str]:
    """The words of :func:`spaced_words`, which must have some.

    Only the plain space separates them: bytes of longer characters may look like
    other white space, which ``split()`` would cut at.
    """
    return spaced[1:-1].split(" ")


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, item_key: str = "item_id",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """Which benchmark items occur in each document, and where.

    Texts are compared as lower-cased words. An item occurs where ``window`` of its
    consecutive words do, or all of them if it has fewer. Adds ``n_words``,
    ``n_hit`` (words inside an occurrence), ``items`` (sorted ids as text) and
    ``spans`` (character offsets in the original text); input columns of these
    names are replaced. A null or empty text has no words and no hits; items
    without words are never found, and equal items are all reported. An item
    without an id is searched for and named "".

    One automaton scans every text once. If the benchmark outgrows
    ``AUTOMATON_BYTES``, its items are dealt into several automatons, the documents
    pass through one after the other, and the runs of words are united. Each pass is
    stored, so a task never holds more than one automaton.
    """
    names = ["n_words", "n_hit", "items", "spans"]
    kept = without(docs, names)
    items = benchmark.select(
        F.coalesce(F.col(item_key).cast("string"), F.lit("")).alias("item"),
        F.col("text").cast("binary").alias("raw")).where("raw is not null")
    size = items.agg(F.sum(F.octet_length("raw"))).first()[0] or 0
    parts = -(-size // AUTOMATON_BYTES) or 1
    found = docs.select(F.struct(*kept).alias("row"),
                        F.array().cast("array<string>").alias("items"),
                        F.array().cast("array<struct<start:int,end:int>>").alias("runs"))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item", "raw"), F.lit(parts)) == part)
        pairs = [(r["item"], bytes(r["raw"])) for r in chosen.collect()]
        last = part == parts - 1
        schema = keeping(found, "row", FOUND if last else
                         "items array<string>, runs array<struct<start:int,end:int>>")
        found = found.transform(map_batches, search_pass(pairs, window, last), schema)
        if not last:
            found = store(found, "benchmark-hits", f"pass-{part}")
    return found.select("row.*", *names)


def search_pass(pairs: list[tuple[str, bytes]], window: int, last: bool):
    """One scan of the texts for ``pairs``; the last scan turns runs into results."""
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ItemSearch(pairs, window)
        for batch, texts in text_slices(batches):
            rows = []
            for raw, known, earlier in zip(texts, batch.column("items").to_pylist(),
                                           batch.column("runs").to_pylist()):
                spaced = spaced_words(raw)
                found, runs = search.find(spaced)
                if known or earlier:
                    found |= set(known)
                    runs = merge_runs(runs + [(r["start"], r["end"]) for r in earlier])
                spans = original_spans(raw, runs) if last and runs else runs
                rows.append((spaced.count(" ") - 1, sum(b - a for a, b in runs), sorted(found),
                             [{"start": a, "end": b} for a, b in spans]))
            words, hits, ids, spans = zip(*rows)
            ids, spans = pa.array(ids, pa.list_(pa.string())), pa.array(spans, span_type)
            if last:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(words, pa.int64()), pa.array(hits, pa.int64()),
                     ids, spans], ["row", "n_words", "n_hit", "items", "spans"])
            else:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), ids, spans], ["row", "items", "runs"])

    return scan


def is_contaminated():
    """Whether a document of :func:`benchmark_hits` holds too much of the benchmark."""
    return (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))


def run_benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words, hit words and items found per document, and the verdict."""
    hits = benchmark_hits(read_documents(spark, root).select("doc_id", "text"),
                          spark.read.parquet(f"{root}/benchmark.parquet"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"), "spans")
