"""Search for short licence notices, tolerating small errors."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.llm.shared import (
    keeping,
    map_batches,
    original_spans,
    read_documents,
    spaced_words,
    text_slices,
    without,
    word_starts,
)

# Phrases that count only where their words stand exactly.
EXACT_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notices that may hold errors, as lower-cased words.
FUZZY_NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl-2.0",
    "creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}

# One wrong, missing or added letter is allowed for this many letters of a notice.
LETTERS_PER_ERROR = 10

MATCHES = "array<struct<label:string,start:int,end:int,word:int,errors:int,exact:boolean>>"


class NoticeSearch:
    """Places of notices in normalized words.

    A notice with at most k errors holds one of k + 1 pieces of it unchanged. The
    pieces of all notices are found in one scan; around each, the regex library
    looks for the whole notice with bounded errors. An exact notice is its own
    only piece.
    """

    def __init__(self, exact: dict[str, str], fuzzy: dict[str, str]) -> None:
        self.automaton = ahocorasick.Automaton()
        seeds = defaultdict(list)
        for phrase, label in exact.items():
            seeds[f" {phrase} "].append((label, 0, len(phrase) + 2, None, 0))
        for phrase, label in fuzzy.items():
            errors = len(phrase) // LETTERS_PER_ERROR
            pattern = regex.compile(
                rf"(?e)(?<= )(?:{regex.escape(phrase, special_only=True)}){{e<={errors}}}(?= )")
            cuts = np.linspace(0, len(phrase), errors + 2).astype(int)
            for a, b in zip(cuts, cuts[1:]):
                seeds[phrase[a:b]].append((label, int(a), len(phrase), pattern, errors))
        for seed, uses in seeds.items():
            self.automaton.add_word(seed, (len(seed), uses))
        self.automaton.make_automaton()

    def find(self, spaced: str) -> list[tuple[str, int, int, int, bool]]:
        """Label, first word, word after the last, errors and exactness of every place."""
        hits = list(self.automaton.iter(spaced))
        if not hits:
            return []
        starts, places, searched = word_starts(spaced), {}, {}
        for last, (length, uses) in hits:
            begin = last - length + 1
            for label, offset, size, pattern, errors in uses:
                if pattern is None:
                    places[label, begin, begin + size - 1, True] = 0
                    continue
                low = max(0, begin - offset - errors - 1)
                high = begin - offset + size + errors + 1
                if searched.get(pattern, -1) >= high - 1:
                    continue  # a piece of the notice that was just verified
                match = pattern.search(spaced, low, high)
                if match:
                    searched[pattern] = match.end()
                    places[label, match.start() - 1, match.end(), False] = sum(match.fuzzy_counts)
        word = lambda at, side: int(np.searchsorted(starts, at, side))
        return sorted({(label, word(a, "left"), word(b, "left"), errors, exact)
                       for (label, a, b, exact), errors in places.items()},
                      key=lambda p: (p[1], p[2], p[0], p[4]))


def notice_places(docs: DataFrame, exact: dict[str, str] = EXACT_NOTICES,
                  fuzzy: dict[str, str] = FUZZY_NOTICES) -> DataFrame:
    """Licence notices of every document.

    Adds ``n_words`` and ``notices``: label, character span in the original text,
    first word, errors, and whether it is an ``exact`` phrase. Input columns of
    these names are replaced. A null or empty text has no words and no notices;
    repeated notices are all reported. No rows give no rows.
    """
    kept = without(docs, ["n_words", "notices"])
    source = docs.select(F.struct(*kept).alias("row"))
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("word", pa.int32()), ("errors", pa.int32()),
                               ("exact", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(exact, fuzzy)
        for batch, texts in text_slices(batches):
            words, notices = [], []
            for raw in texts:
                spaced = spaced_words(raw)
                places = search.find(spaced)
                spans = original_spans(raw, [(a, b) for _, a, b, _, _ in places]) if places else []
                words.append(spaced.count(" ") - 1)
                notices.append([
                    {"label": label, "start": start, "end": end, "word": a, "errors": errors,
                     "exact": is_exact}
                    for (label, a, _, errors, is_exact), (start, end) in zip(places, spans)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(words, pa.int64()), pa.array(notices, kind)],
                ["row", "n_words", "notices"])

    return (source.transform(map_batches, scan, keeping(source, "row", f"n_words long, notices {MATCHES}"))
            .select("row.*", "n_words", "notices"))


def run_notice_places(spark: SparkSession, root: str) -> DataFrame:
    """Places and labels of licence phrases per document.

    ``score`` is the best agreement of a notice with its wording: 1 for an exact
    place, less for each error, 0 without a notice.
    """
    places = notice_places(read_documents(spark, root).select("doc_id", "text"))
    exact = F.filter("notices", lambda n: n["exact"])
    labels = lambda found: F.array_join(
        F.array_sort(F.array_distinct(F.transform(found, lambda n: n["label"]))), ",")
    agreement = F.transform("notices", lambda n: 1 - n["errors"] / (n["end"] - n["start"]))
    return places.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda n: n["word"])).cast("long").alias("first_word"),
        F.array_max(F.transform(exact, lambda n: n["word"])).cast("long").alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.greatest(F.lit(0.0), F.coalesce(F.array_max(agreement), F.lit(0.0))).alias("score"),
        "notices")
