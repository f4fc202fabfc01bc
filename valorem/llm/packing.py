"""Packing of tokenized documents into fixed training windows."""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.llm.shared import map_batches, read_documents, store, text_slices

WINDOW = 1024
OPEN_WINDOWS = 256
END_ID = 0
# Leftover windows that one task merges.
MERGE_ROWS = 100_000

# How the vocabulary's authors cut text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Spelled out in a text, it is one token, numbered after all others.
END_MARK = "<|endoftext|>"

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, "
          "window long, offset long, is_open boolean")


@lru_cache(maxsize=1)
def load_encoder(ranks_file: str):
    """A byte-level BPE encoder from a file of base64 tokens and ranks."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_MARK: len(ranks)})


class OpenWindows:
    """A fixed number of windows being filled; best fit, fullest out when none fits."""

    def __init__(self, size: int, limit: int) -> None:
        self.size, self.limit = size, limit
        self.free: list[tuple[int, int]] = []  # (free places, window), ascending
        self.held: dict[int, list] = {}
        self.made = 0

    def put(self, item, length: int) -> Iterator[tuple[int, list]]:
        """Place ``item``; yield each window that closes, as its number and its items."""
        if length == self.size:
            self.made += 1
            yield self.made - 1, [(0, item)]
            return
        at = bisect_left(self.free, (length, -1))
        if at < len(self.free):
            free, window = self.free.pop(at)
        else:
            if len(self.free) == self.limit:
                _, fullest = self.free.pop(0)
                yield fullest, self.held.pop(fullest)
            free, window = self.size, self.made
            self.made += 1
            self.held[window] = []
        self.held[window].append((self.size - free, item))
        if free > length:
            insort(self.free, (free - length, window))
        else:
            yield window, self.held.pop(window)

    def rest(self) -> Iterator[tuple[int, list]]:
        yield from self.held.items()


def pack_documents(docs: DataFrame, ranks_file: str, key: str = "doc_id",
                   window: int = WINDOW, open_windows: int = OPEN_WINDOWS,
                   end_id: int = END_ID, keep_ids: bool = True) -> DataFrame:
    """Pack whole documents into windows of at most ``window`` tokens.

    A document is its text's token ids and one ``end_id``; a null or empty text is
    the end id alone. Full windows are cut from its front, and the rest is placed
    online: every task keeps ``open_windows`` windows, puts a rest where it fits
    best, and closes the fullest when it fits nowhere. Windows still open at the
    end of a task are packed once more among themselves.

    Returns one row per piece: ``key``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence and, with
    ``keep_ids``, the ids. Repeated rows are packed as often as they occur; no rows
    give no rows. Other input columns are not used. Memory per task is one text,
    and the pieces of the open windows.
    """
    schema = f"key {docs.schema[key].dataType.simpleString()}, {PIECES}"
    if keep_ids:
        schema += ", ids array<int>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks_file)
        context = TaskContext.get()
        base = (context.partitionId() if context else 0) << 32
        windows = OpenWindows(window, open_windows)
        out = Rows(keep_ids)
        types = None
        for batch, texts in text_slices(batches):
            types = types or batch.schema.field("key").type
            for doc, raw in zip(batch.column("key").to_pylist(), texts):
                ids = np.append(encoder.encode_to_numpy(raw.decode("utf-8", "replace"),
                                                        allowed_special="all"),
                                np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), window):
                    part = ids[start:start + window]
                    piece = (doc, start, len(part), zlib.crc32(part.tobytes()), len(ids),
                             part if keep_ids else None)
                    for number, items in windows.put(piece, len(part)):
                        out.add(base + number, items, False)
            if out.full():
                yield out.flush(types)
        for number, items in windows.rest():
            out.add(base + number, items, True)
        if types:
            yield out.flush(types)

    placed = store(docs.select(F.col(key).alias("key"), "text").transform(map_batches, pack, schema),
                   "packing", "pieces")
    merged = merge_windows(placed.where("is_open"), window, open_windows)
    columns = [F.col("key").alias(key), "start", "length", "ids_crc32", "doc_tokens",
               "sequence_id", "offset", *(["ids"] if keep_ids else [])]
    closed = placed.where("not is_open").withColumn("sequence_id", F.col("window") * 2)
    moved = (placed.where("is_open").join(merged, "window")
             .withColumn("offset", F.col("offset") + F.col("shift")))
    return closed.select(columns).unionByName(moved.select(columns))


class Rows:
    """Pieces waiting to be handed to Spark as one Arrow batch."""

    def __init__(self, keep_ids: bool) -> None:
        self.keep_ids, self.rows = keep_ids, []

    def add(self, window: int, items: list, is_open: bool) -> None:
        self.rows += [(*piece[:5], window, offset, is_open, piece[5]) for offset, piece in items]

    def full(self) -> bool:
        return len(self.rows) >= 10_000

    def flush(self, key_type: pa.DataType) -> pa.RecordBatch:
        *columns, ids = list(zip(*self.rows)) or [()] * 9
        names = ["key", "start", "length", "ids_crc32", "doc_tokens", "window", "offset", "is_open"]
        types = [key_type, *[pa.int64()] * 6, pa.bool_()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
        if self.keep_ids:
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            tokens = np.concatenate(ids).astype(np.int32) if ids else np.empty(0, np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens)))
            names.append("ids")
        self.rows = []
        return pa.RecordBatch.from_arrays(arrays, names)


def merge_windows(pieces: DataFrame, window: int, open_windows: int) -> DataFrame:
    """New sequence and shift of every leftover window: ``window, sequence_id, shift``."""
    left = pieces.groupBy("window").agg(F.sum("length").alias("used"))
    tasks = -(-left.count() // MERGE_ROWS) or 1

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        base = (context.partitionId() if context else 0) << 32
        windows, rows = OpenWindows(window, open_windows), []
        for batch in batches:
            for number, used in zip(batch.column("window").to_pylist(),
                                    batch.column("used").to_pylist()):
                for made, items in windows.put(number, used):
                    rows += [(item, (base + made) * 2 + 1, at) for at, item in items]
        for made, items in windows.rest():
            rows += [(item, (base + made) * 2 + 1, at) for at, item in items]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows)], ["window", "sequence_id", "shift"])

    # Largest first leaves the small ones to fill the gaps.
    return (left.repartition(tasks, F.xxhash64("window"))
            .sortWithinPartitions(F.desc("used"), "window")
            .transform(map_batches, merge, "window long, sequence_id long, shift long"))


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in the training windows."""
    return pack_documents(read_documents(spark, root), default_ranks_file(), keep_ids=False)
