"""Removal of long passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.llm.shared import (
    Hasher,
    keeping,
    map_batches,
    mark_listed,
    read_documents,
    store,
    text_slices,
    without,
)

PASSAGE_BYTES = 200
ANCHOR_BYTES = 80
# An anchor with more different runs than this has its passages counted by hash, since
# its contexts could outgrow one task.
MAX_CONTEXTS = 2_000
# Bytes of contexts whose suffixes are sorted at once.
SORT_BYTES = 1 << 18
# Starts of passages that are looked at in one go; positions fit into 20 bits.
BLOCK_STARTS = 1 << 19
POSITION_BITS = 20


class PassageRuns:
    """Splits the passages of a text into runs that can be compared by hash.

    A passage is any ``size`` consecutive bytes. Its anchor is the smallest hash of
    ``ANCHOR_BYTES`` bytes inside it, the leftmost on a tie. Neighbouring passages
    mostly share an anchor and form a run. Equal passages have equal anchors in the
    same place, wherever they stand, so only passages under equal anchors need to
    be compared.
    """

    def __init__(self, size: int = PASSAGE_BYTES) -> None:
        self.size, self.hasher = size, Hasher()

    def blocks(self, data: bytes) -> Iterator[tuple[int, np.ndarray, tuple[np.ndarray, ...]]]:
        """Per block: its start, the running sums, and first start, last start, anchor, run."""
        for begin in range(0, len(data) - self.size + 1, BLOCK_STARTS):
            part = data[begin:begin + BLOCK_STARTS + self.size - 1]
            sums = self.hasher.sums(part)
            count = len(part) - ANCHOR_BYTES + 1
            hashes = self.hasher.between(sums, slice(0, count), slice(ANCHOR_BYTES, None))
            low = np.uint64((1 << POSITION_BITS) - 1)
            order = hashes & ~low | np.arange(count, dtype=np.uint64)
            owner = (sliding_min(order, self.size - ANCHOR_BYTES + 1) & low).astype(np.int64)
            first = np.concatenate(([0], np.flatnonzero(owner[1:] != owner[:-1]) + 1))
            last = np.concatenate((first[1:], [len(owner)])) - 1
            runs = self.hasher.between(sums, first, last + self.size)
            yield begin, sums, (first, last, hashes[owner[first]], runs)

    def listed(self, data: bytes, wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray, int, int, int]]:
        """Runs of ``data`` whose hash is in ``wanted``, each once: hash, sums, block, first, last."""
        seen: set[int] = set()
        for begin, sums, (first, last, _, runs) in self.blocks(data):
            for i in np.flatnonzero(np.isin(runs, wanted)):
                if int(runs[i]) not in seen:
                    seen.add(int(runs[i]))
                    yield int(runs[i]), sums, begin, int(first[i]), int(last[i])

    def passages(self, sums: np.ndarray, first: int, last: int) -> np.ndarray:
        """Hash of every passage that starts from ``first`` to ``last``."""
        return self.hasher.between(sums, slice(first, last + 1),
                                   slice(first + self.size, last + 1 + self.size))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def count_runs(size: int):
    """Distinct anchors and runs of every text, with how often the text holds them."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = PassageRuns(size)
        for batch, texts in text_slices(batches):
            owners, anchors, runs, counts = [], [], [], []
            for row, raw in enumerate(texts):
                found = [arrays for _, _, arrays in splitter.blocks(raw)]
                if not found:
                    continue
                run, first, n = np.unique(np.concatenate([f[3] for f in found]),
                                          return_index=True, return_counts=True)
                anchors.append(np.concatenate([f[2] for f in found])[first])
                owners.append(np.full(len(run), row))
                runs.append(run)
                counts.append(n)
            if runs:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(np.concatenate(owners))),
                     signed(np.concatenate(anchors)), signed(np.concatenate(runs)),
                     pa.array(np.concatenate(counts).astype(np.int32))],
                    ["key", "anchor", "run", "n"])

    return scan


def as_hashes(values: pa.ListScalar) -> np.ndarray:
    found = np.asarray(values.values if values.is_valid else [], dtype=np.int64)
    return found.view(np.uint64)


def list_contexts(size: int):
    """The bytes that the passages of runs under a shared anchor span, and their place."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = PassageRuns(size)
        for batch, texts in text_slices(batches):
            rows, runs, places, contexts = [], [], [], []
            for row, raw in enumerate(texts):
                for run, _, begin, first, last in splitter.listed(
                        raw, as_hashes(batch.column("compare")[row])):
                    rows.append(row)
                    runs.append(run)
                    places.append(begin + first)
                    contexts.append(raw[begin + first:begin + last + size])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows, pa.int64())),
                 signed(np.array(runs, np.uint64)), pa.array(places, pa.int64()),
                 pa.array(contexts, pa.binary())], ["key", "run", "place", "context"])

    return scan


def list_passages(size: int):
    """Hash of every passage of runs under a crowded anchor, and its place in the run."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = PassageRuns(size)
        for batch, texts in text_slices(batches):
            for row, raw in enumerate(texts):
                for run, sums, begin, first, last in splitter.listed(
                        raw, as_hashes(batch.column("crowded")[row])):
                    passages = splitter.passages(sums, first, last)
                    count = len(passages)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").take(pa.array(np.full(count, row))),
                         signed(np.full(count, run, np.uint64)), pa.array(np.arange(count)),
                         pa.array(begin + first + np.arange(count)), signed(passages)],
                        ["key", "run", "at", "place", "passage"])

    return scan


def ranked_suffixes(data: bytes, size: int) -> list[tuple[int, np.ndarray]]:
    """Ranks of all suffixes by their first 1, 2, 4 and more bytes, and last by ``size``.

    Suffixes with equal beginnings rank equally. Ranks by twice as many bytes follow
    from the rank of a suffix and that of the suffix right behind these bytes.
    """
    levels = [(1, np.frombuffer(data, np.uint8).astype(np.uint64))]
    while (reach := levels[-1][0]) < size:
        ranks, shift = levels[-1][1], min(reach, size - reach)
        following = np.append(ranks[shift:], np.zeros(min(shift, len(ranks)), ranks.dtype))
        if reach < 8:
            ranks = ranks << np.uint64(8 * shift) | following
        else:
            ranks = ranks.astype(np.int64) * (len(data) + 1) + following
        if reach + shift >= 8:
            ranks = np.unique(ranks, return_inverse=True)[1].astype(np.int32)
        levels.append((reach + shift, ranks))
    return levels


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """The nearest smaller value before each one, or -1. No value may be negative.

    Minima over windows of 1, 2, 4 and more values let every search skip the largest
    windows that hold no smaller value.
    """
    least = [np.pad(values.astype(np.int32), (1, 0), constant_values=-1)]
    while (width := 1 << len(least) - 1) < len(values):
        least.append(np.minimum(least[-1], np.pad(least[-1][:-width], (width, 0), constant_values=-1)))
    at = np.arange(len(values))
    for level in reversed(range(len(least))):
        at -= (least[level][at] > values).astype(np.int64) << level
    return least[0][at]


def common_bytes(levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of the suffixes at ``a`` and ``b``, up to the last level."""
    size, last = levels[-1][0], len(levels[0][1]) - 1
    length = np.zeros(len(a), np.int64)
    for reach, ranks in reversed(levels):
        length += reach * (ranks[np.minimum(a + length, last)] == ranks[np.minimum(b + length, last)])
    return np.minimum(length, size)


def longest_previous_factors(data: bytes, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``places``, the longest match that starts at an earlier one, and where.

    In suffix order, the longest earlier match of a suffix starts at the nearest
    smaller position before it or after it. Lengths end at ``size``, which every
    suffix at ``places`` must have; without a match the length is 0.
    """
    levels = ranked_suffixes(data, size)
    order = np.argsort(levels[-1][1][places], kind="stable")
    suffixes = places[order]
    lengths, sources = np.zeros(len(places), np.int64), np.full(len(places), -1)
    for smaller in (previous_smaller(suffixes), previous_smaller(suffixes[::-1])[::-1]):
        common = np.where(smaller < 0, 0, common_bytes(levels, suffixes, smaller))
        longer = common > lengths[order]
        lengths[order[longer]], sources[order[longer]] = common[longer], smaller[longer]
    return lengths, sources


def earlier_matches(contexts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the joined contexts, whether its passage occurs before, and at all.

    Bytes too close to the end of their context start no passage.
    """
    ends = np.cumsum([len(context) for context in contexts])
    starts = np.ones(ends[-1], bool)
    for end in ends:
        starts[end - size + 1:end] = False
    places = np.flatnonzero(starts)
    lengths, sources = longest_previous_factors(b"".join(contexts), places, size)
    earlier = np.zeros(ends[-1], bool)
    earlier[places[lengths >= size]] = True
    repeated = earlier.copy()
    repeated[sources[lengths >= size]] = True
    return earlier, repeated


def compare_contexts(size: int, keep_first: bool):
    """Find the repeated passages among contexts that arrive sorted by anchor."""
    def judged(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda row: (row[0] is not None, row[0], row[2]))
        earlier, repeated = earlier_matches([row[3] for row in rows], size)
        found, begin = [], 0
        for key, run, _, context in rows:
            marks = (earlier if keep_first else repeated)[begin:begin + len(context)]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], marks.view(np.int8), [0]))))
            found += [(key, run, int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])]
            begin += len(context)
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, anchor, kind = [], 0, None, None

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [()] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], kind), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int32())],
                ["key", "run", "start", "end"])

        for batch in batches:
            kind = batch.schema.field("key").type
            for row in zip(*(batch.column(name).to_pylist()
                             for name in ["key", "run", "place", "context", "anchor"])):
                if held >= SORT_BYTES and row[4] != anchor:
                    yield batch_of(judged(rows))
                    rows, held = [], 0
                anchor = row[4]
                rows.append(row[:4])
                held += len(row[3])
        if rows:
            yield batch_of(judged(rows))

    return scan


def whole_characters(data: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Keep every UTF-8 character of which ``mask`` covers only a part."""
    starts = (data & 0xC0) != 0x80
    starts[:1] = True
    first = np.flatnonzero(starts)
    covered = np.minimum.reduceat(mask, first) if len(first) else mask
    return np.repeat(covered, np.diff(np.append(first, len(data))))


def cut_passages(size: int, whole: bool):
    """Remove the repeated passages of every text; report the removed byte spans."""
    def covered(raw: bytes, splitter: PassageRuns, gone: np.ndarray, later: np.ndarray,
                parts: dict[int, list]) -> np.ndarray:
        edges = np.zeros(len(raw) + 1, np.int64)
        partial = np.array(sorted(parts), np.int64).view(np.uint64)
        seen: set[int] = set()
        for begin, _, (first, last, _, runs) in splitter.blocks(raw):
            whole, again = np.isin(runs, gone), np.isin(runs, later)
            for i in np.flatnonzero(whole | again | np.isin(runs, partial)):
                run, start = int(runs[i].astype(np.int64)), begin + first[i]
                if whole[i] or again[i] and run in seen:
                    spans = [(0, last[i] - first[i] + 1)]
                else:
                    spans = parts.get(run, [])
                seen.add(run)
                for a, b in spans:  # the last passage reaches size - 1 bytes further
                    edges[start + a] += 1
                    edges[start + b + size - 1] -= 1
        return np.cumsum(edges)[:-1] > 0

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = PassageRuns(size)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch, texts in text_slices(batches):
            kept, spans = [], []
            for row, raw in enumerate(texts):
                parts: dict[int, list] = {}
                for part in batch.column("parts")[row].as_py() or []:
                    parts.setdefault(part["run"], []).append((part["start"], part["end"]))
                mask = covered(raw, splitter, as_hashes(batch.column("gone")[row]),
                               as_hashes(batch.column("later")[row]), parts)
                if whole:
                    mask = whole_characters(np.frombuffer(raw, np.uint8), mask)
                edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
                kept.append(np.frombuffer(raw, np.uint8)[~mask].tobytes())
                spans.append([{"start": int(a), "end": int(b)}
                              for a, b in zip(edges[::2], edges[1::2])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()), pa.array(spans, kind)],
                ["row", "kept", "removed"])

    return scan


def remove_repeats(docs: DataFrame, key: str = "doc_id", size: int = PASSAGE_BYTES,
                   keep_first: bool = True, whole: bool = False,
                   max_contexts: int = MAX_CONTEXTS) -> DataFrame:
    """Remove every passage of ``size`` bytes that occurs elsewhere in ``docs``.

    Texts are compared as whole UTF-8 byte strings. With ``keep_first`` the earliest
    copy (smallest ``key``, then position) stays; without it all copies go. With
    ``whole`` characters that a passage covers in part stay, so the rest is valid text.

    Adds ``kept`` (the remaining bytes) and ``removed`` (byte spans); input columns
    of these names are replaced. Null, empty and short texts hold no passage and
    stay as they are. Rows that share a key, or have none, are compared like any
    others, but each of them keeps the first copies of that key. No rows give no
    rows.

    Runs of passages that are equal as a whole are counted by hash. Only where runs
    under the same anchor differ are their contexts brought together, a few hundred
    bytes each, and searched by longest previous factors for earlier matches.
    An anchor with more than ``max_contexts`` different runs is too crowded for one
    task; its passages are counted one by one instead.
    """
    kept = without(docs, ["kept", "removed"])
    rows = docs.select(F.struct(*kept).alias("row"), F.col(key).alias("key"), "text")
    key_type = rows.schema["key"].dataType.simpleString()
    runs = store(rows.select("key", "text").transform(
        map_batches, count_runs(size), f"key {key_type}, anchor long, run long, n int"), "repeats", "runs")

    shared = store(runs.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
                   .select("anchor"), "repeats", "anchors")
    near = store(mark_listed(runs, F.col("anchor"), shared, "listed").where("listed")
                 .drop("listed").join(shared, "anchor"), "repeats", "shared")
    kinds = near.groupBy("anchor", "run").agg(F.sum("n").alias("copies"), F.min("key").alias("first"))
    per_anchor = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    marked = near.join(kinds.join(per_anchor, "anchor"), ["anchor", "run"])
    is_first = F.col("key").eqNullSafe(F.col("first"))
    gone = (F.col("copies") > 1) & (~is_first if keep_first else F.lit(True))
    runs_where = lambda condition: F.collect_list(F.when(condition, F.col("run")))
    marks = store(
        marked.groupBy("key").agg(
            runs_where(gone).alias("gone"), runs_where(is_first & (F.col("n") > 1)).alias("later"),
            runs_where(is_first & F.col("kinds").between(2, max_contexts)).alias("compare"),
            runs_where(is_first & (F.col("kinds") > max_contexts)).alias("crowded"))
        .where("size(gone) + size(later) + size(compare) + size(crowded) > 0"), "repeats", "marks")

    def texts_with(lists: DataFrame) -> DataFrame:
        """Rows whose key is in ``lists``, with the other columns of ``lists``."""
        told = mark_listed(rows, F.col("key"), lists.select("key"), "listed").where("listed")
        lists = lists.withColumnRenamed("key", "marked")
        return told.join(lists, F.col("key").eqNullSafe(F.col("marked"))).drop("marked", "listed")

    compared = texts_with(marks.where("size(compare) + size(crowded) > 0")
                          .select("key", "compare", "crowded"))
    anchors = near.select("run", "anchor").distinct()
    contexts = store(
        compared.select("key", "text", "compare").transform(
            map_batches, list_contexts(size), f"key {key_type}, run long, place long, context binary")
        .join(anchors, "run"), "repeats", "contexts")
    held = contexts.agg(F.sum(F.octet_length("context"))).first()[0] or 0
    parts = (contexts.repartition(held // SORT_BYTES + 1, "anchor").sortWithinPartitions("anchor")
             .transform(map_batches, compare_contexts(size, keep_first),
                         f"key {key_type}, run long, start int, end int"))

    crowded = marks.where("size(crowded) > 0")
    if not crowded.isEmpty():
        passages = store(compared.where("size(crowded) > 0").select("key", "text", "crowded").transform(
            map_batches, list_passages(size), f"key {key_type}, run long, at long, place long, passage long"),
            "repeats", "passages")
        me = F.struct("key", "place")
        classes = (passages.groupBy("passage").agg(F.count("*").alias("copies"), F.min(me).alias("first"))
                   .where("copies > 1"))
        found = passages.join(classes, "passage")
        if keep_first:
            found = found.where(~me.eqNullSafe(F.col("first")))
        parts = parts.unionByName(found.select(
            "key", "run", F.col("at").cast("int").alias("start"), (F.col("at") + 1).cast("int").alias("end")))

    cuts = parts.groupBy(F.col("key").alias("cut")).agg(
        F.collect_list(F.struct("run", "start", "end")).alias("parts"))
    marks = store(marks.join(cuts, F.col("key").eqNullSafe(F.col("cut")), "left")
                  .where("size(gone) + size(later) > 0 or parts is not null")
                  .select("key", "gone", "later", "parts"), "repeats", "cuts")
    cleaned = (
        mark_listed(rows, F.col("key"), marks.select("key"), "listed").where("listed")
        .join(marks.withColumnRenamed("key", "marked"),
              F.col("key").eqNullSafe(F.col("marked")), "left")
        .select("row", "gone", "later", "parts")
        .transform(map_batches, cut_passages(size, whole),
                    keeping(rows, "row", "kept binary, removed array<struct<start:int,end:int>>")))
    untouched = mark_listed(rows, F.col("key"), marks.select("key"), "listed").where("not listed").select(
        "row", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("kept"),
        F.array().cast("array<struct<start:int,end:int>>").alias("removed"))
    return untouched.unionByName(cleaned).select("row.*", "kept", "removed")


def run_remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without any passage that occurs twice."""
    cleaned = remove_repeats(read_documents(spark, root).select("doc_id", "text"), keep_first=False)
    n_bytes = F.octet_length(F.coalesce(F.col("text"), F.lit(""))).cast("long")
    return cleaned.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
