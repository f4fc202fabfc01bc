"""Collocations: phrases whose words stand together more often than apart, per group."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valorem.llm.shared import (
    BITMAP_BITS,
    FILTER_BITS,
    Hasher,
    map_batches,
    mixed,
    read_documents,
    store,
    text_slices,
)

MAX_WORDS = 4
MIN_COUNT = 30
# A phrase gives way to a longer one that accounts for this share of its places.
COVERED_PERCENT = 80
TOP_PHRASES = 2000
# Every text falls into one of 128 lots by its content. The lot takes these bits of a filter's slots.
LOT_SHIFT = 19

# Text bytes that are hashed at once, and words whose phrases are counted together.
HASH_BYTES = 1 << 20
COUNT_WORDS = 2 << 20
# Phrases that a task spells out before it hands them on.
NAME_PHRASES = 100_000

# Lower-cases A-Z. Pieces end at these bytes, words also at spaces and tabs.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
KINDS = bytes(2 if b in PIECE_ENDS else 1 if b in b" \t" else 0 for b in range(256))

# One odd factor for each word of a phrase, by length and place.
FACTORS = np.random.default_rng(11).integers(1, 1 << 63, (MAX_WORDS + 1, MAX_WORDS), np.uint64) | np.uint64(1)


class Words:
    """The words of some texts: where they stand, their hashes, pieces, texts and lots."""

    def __init__(self, texts: list[bytes], hasher: Hasher) -> None:
        # The line feed between two texts ends a piece.
        self.data = b"\n".join(texts).translate(LOWER)
        kinds = np.frombuffer(self.data.translate(KINDS), np.uint8)
        edges = np.flatnonzero(np.diff((kinds == 0).view(np.int8), prepend=0, append=0))
        self.starts, self.ends = edges[::2], edges[1::2]
        sums = hasher.sums(self.data)
        self.hashes = hasher.between(sums, self.starts, self.ends)
        self.pieces = np.searchsorted(np.flatnonzero(kinds == 2), self.starts)
        offsets = np.cumsum([0] + [len(text) + 1 for text in texts])
        counts = np.diff(np.searchsorted(self.starts, offsets))
        self.texts = np.repeat(np.arange(len(texts)), counts)
        lots = hasher.between(sums, offsets[:-1], offsets[1:] - 1) & np.uint64(127)
        self.lots = lots.astype(np.int8)[self.texts]

    def phrase(self, at: int, size: int) -> bytes:
        return b" ".join(self.data[self.starts[i]:self.ends[i]] for i in range(at, at + size))


def phrase_hashes(words: np.ndarray, pieces: np.ndarray, groups: np.ndarray,
                  size: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of the ``size`` words from every place on, and which of them are phrases."""
    n = max(len(words) - size + 1, 0)
    total = groups[:n].copy()
    for k in range(size):
        total += words[k:k + n] * FACTORS[size, k]
    return mixed(total), pieces[:n] == pieces[size - 1:size - 1 + n]


def group_codes(names: pa.Array) -> np.ndarray:
    """One hash per row for the name of its group, the same in every task."""
    found = names.dictionary_encode()
    hasher = Hasher()
    codes = np.array([hasher.between(hasher.sums(data), [0], [len(data)])[0]
                      for data in (name.encode() for name in found.dictionary.to_pylist())], np.uint64)
    return codes[found.indices.to_numpy(zero_copy_only=False)]


class Listed:
    """A set of hashes of fixed size: it never misses one, and lets a few others pass."""

    def __init__(self) -> None:
        self.bits = np.zeros(FILTER_BITS // 8, np.uint8)

    def add(self, hashes: DataFrame) -> None:
        """Add the only column of ``hashes``. Spark sets the bits; the driver gets the finished set."""
        slot = F.pmod(F.col(hashes.columns[0]), F.lit(FILTER_BITS))
        found = (hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).alias("bucket"))
                 .agg(F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias("bits")))
        for row in found.collect():
            at = row["bucket"] * BITMAP_BITS // 8
            self.bits[at:at + BITMAP_BITS // 8] |= np.frombuffer(row["bits"], np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes & np.uint64(FILTER_BITS - 1)
        return (self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def count_hashes(sizes: tuple[int, ...], listed) -> object:
    """Occurrences of every phrase of ``sizes``, by hash, and the lot of a text that has it.

    With ``listed``, only phrases count whose word pairs are all in that set.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, waiting, n_waiting = Hasher(), [], 0

        def counted() -> pa.RecordBatch:
            hashes, lots = (np.concatenate(column) for column in zip(*waiting))
            order = np.argsort(hashes)
            hashes = hashes[order]
            first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
            return pa.RecordBatch.from_arrays(
                [pa.array(hashes[first].view(np.int64)), pa.array(lots[order[first]]),
                 pa.array(np.diff(first, append=len(hashes)))], ["key", "lot", "n"])

        for batch, texts in text_slices(batches, HASH_BYTES):
            words = Words(texts, hasher)
            groups = group_codes(batch.column("group"))[words.texts]
            pairs = None
            if listed is not None:
                pairs = listed.value.holds(phrase_hashes(words.hashes, words.pieces, groups, 2)[0])
            for size in sizes:
                hashes, whole = phrase_hashes(words.hashes, words.pieces, groups, size)
                if pairs is not None:
                    for k in range(size - 1):
                        whole &= pairs[k:k + len(whole)]
                waiting.append((hashes[whole], words.lots[:len(whole)][whole]))
            n_waiting += len(words.hashes)
            if n_waiting >= COUNT_WORDS:
                yield counted()
                waiting, n_waiting = [], 0
        if waiting:
            yield counted()

    return scan


def in_lot(hashes: np.ndarray, lots: np.ndarray) -> np.ndarray:
    """One hash for a phrase and a lot, as :func:`frequent_phrases` lists them."""
    return hashes ^ (lots.astype(np.uint64) << np.uint64(LOT_SHIFT))


def name_phrases(listed):
    """The words of every phrase listed with the lot of a text, from the texts of that lot.

    Rows without a key hold the number of all words of a group.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, named, n_words = Hasher(), {}, Counter()

        def rows(keys, groups, phrases, counts) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.uint64()).view(pa.int64()), pa.array(groups, pa.string()),
                 pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                ["key", "group", "phrase", "n"])

        for batch, texts in text_slices(batches, HASH_BYTES):
            words, owners = Words(texts, hasher), batch.column("group").to_pylist()
            groups = group_codes(batch.column("group"))[words.texts]
            for at, n in enumerate(np.bincount(words.texts, minlength=len(texts)).tolist()):
                n_words[owners[at]] += n
            for size in range(1, MAX_WORDS + 1):
                hashes, whole = phrase_hashes(words.hashes, words.pieces, groups, size)
                places = np.flatnonzero(whole & listed.value.holds(in_lot(hashes, words.lots[:len(hashes)])))
                found, first = np.unique(hashes[places], return_index=True)
                for key, at in zip(found.tolist(), places[first].tolist()):
                    if key not in named:
                        named[key] = owners[words.texts[at]], words.phrase(at, size)
            if len(named) >= NAME_PHRASES:
                yield rows(list(named), *zip(*named.values()), [None] * len(named))
                named.clear()
        if named:
            yield rows(list(named), *zip(*named.values()), [None] * len(named))
        if n_words:
            nothing = [None] * len(n_words)
            yield rows(nothing, list(n_words), nothing, list(n_words.values()))

    return scan


def frequent_phrases(docs: DataFrame, group: str, min_count: int) -> DataFrame:
    """Every phrase of up to four words that a group holds ``min_count`` times, with its count.

    Each task counts its part of the corpus window by window, and Spark adds up the counts by
    hash: words and pairs of words first, then longer phrases made of frequent pairs. Only the
    frequent ones are spelled out. So that not every task does that for each of them, a
    phrase is listed with the lot of one text that has it, and only texts of that lot name it.
    Lots follow from the text, so they stay the same however rows are dealt to tasks.
    Returns ``group, phrase, n``, and one row per group with a null phrase and the count
    of all words.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), "text")

    def mine(sizes: tuple[int, ...], pairs, name: str) -> DataFrame:
        found = rows.transform(map_batches, count_hashes(sizes, pairs), "key long, lot byte, n long")
        totals = found.groupBy("key").agg(F.min("lot").alias("lot"), F.sum("n").alias("n"))
        return store(totals.where(F.col("n") >= min_count), "phrases", name)

    pairs, listed = Listed(), Listed()
    short = mine((1, 2), None, "short")
    pairs.add(short.select("key"))
    long = mine(tuple(range(3, MAX_WORDS + 1)), spark.sparkContext.broadcast(pairs), "long")
    frequent = short.unionByName(long)
    listed.add(frequent.select(F.col("key").bitwiseXOR(F.shiftleft(F.col("lot").cast("long"), LOT_SHIFT))))
    named = store(rows.transform(map_batches, name_phrases(spark.sparkContext.broadcast(listed)),
                                 "key long, group string, phrase string, n long"), "phrases", "names")
    counts = (named.where("key is not null").select("key", "group", "phrase").distinct()
              .join(frequent.select("key", "n"), "key").select("group", "phrase", "n"))
    totals = named.where("key is null").groupBy("group", "phrase").agg(F.sum("n").alias("n"))
    return store(counts.unionByName(totals), "phrases", "counts")


def score_phrases(counts: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Score the phrases of :func:`frequent_phrases` and drop those inside longer ones.

    A phrase is cut in two wherever it can be. ``l`` and ``r`` are the counts of both
    sides, and twice its own count over their sum, in millionths, tells how firmly they
    hold together. The weakest cut gives the score, the first one if several do.
    """
    known = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    phrases = (known.select("group", "phrase", F.size(words).alias("size"), F.col("n").alias("a"))
               .where("size > 1"))
    inner = phrases.where("size > 2").select(
        "group", "a", F.explode(F.expr(
            "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), "
            "i -> array_join(slice(split(phrase, ' '), i, k), ' '))))")).alias("phrase"))
    longer = inner.groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    free = (phrases.join(longer, ["group", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))))
    side = lambda name: known.select("group", F.col("phrase").alias(f"{name}_side"), F.col("n").alias(name))
    cuts = (free.select("group", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1))
                        .alias("cut"), words.alias("words"))
            .select("group", "phrase", "a", "cut",
                    F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("l_side"),
                    F.array_join(F.slice("words", F.col("cut") + 1, F.col("size")), " ").alias("r_side"))
            .join(side("l"), ["group", "l_side"]).join(side("r"), ["group", "r_side"]))
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    weakest = (cuts.withColumn("score", score).groupBy("group", "phrase", "a")
               .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")))
    totals = counts.where("phrase is null").select("group", F.col("n").alias("n"))
    return weakest.join(totals, "group").select(
        "group", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def top_phrases(docs: DataFrame, group: str = "lang", min_count: int = MIN_COUNT,
                top: int = TOP_PHRASES) -> DataFrame:
    """The firmest phrases of every group of documents, ranked from 1.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends,
    and pieces into words at spaces and tabs. A phrase is two to four words that follow
    each other in a piece and do so ``min_count`` times or more in the group. Returns
    ``group`` under its own name (a null one is ``und``), ``rank``, ``phrase``, its
    count ``a``, the counts ``l`` and ``r`` of its sides, the group's ``n`` words and
    the ``score`` of :func:`score_phrases`. Equal scores rank by count, then by text.

    Null and empty texts have no words, repeated rows count each time, and a table
    without frequent phrases gives no rows. Texts are hashed a megabyte at a time; a
    longer one takes about 50 bytes of memory for each of its own.
    """
    scored = score_phrases(frequent_phrases(docs, group, min_count))
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("group").alias(group), F.col("rank").cast("long").alias("rank"),
                         "phrase", "a", "l", "r", "n", "score")


def run_top_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 firmest phrases of every language."""
    return top_phrases(read_documents(spark, root).select("lang", "text"))
