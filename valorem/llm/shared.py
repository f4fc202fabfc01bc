"""Steps that several text operators share: bounded batches, word forms, stored tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from valorem.session import job_folder

# Text bytes that one step of a task holds at once, however large Arrow's batches are.
SLICE_BYTES = 8 << 20

# Bytes of one Arrow batch. Both the JVM and Python hold some of them at once.
BATCH_BYTES = 8 << 20

# Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a
# space. Bytes of non-ASCII characters stay, so they count as parts of words.
WORD_TABLE = bytes(
    b + 32 if 65 <= b <= 90
    else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
    else 32
    for b in range(256))


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def store(df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps then start from files that outlive any executor, and a table used
    several times is computed once.
    """
    spark = df.sparkSession
    path = os.path.join(job_folder(spark, job), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str]) -> list[Column]:
    """The columns of ``df`` that an operator's own output columns do not replace."""
    taken = {n.lower() for n in names}
    return [df[f"`{c}`"] for c in df.columns if c.lower() not in taken]


def keeping(source: DataFrame, column: str, fields: str) -> StructType:
    """A schema of ``column`` as it is in ``source``, whatever its names, and ``fields``."""
    return StructType([source.schema[column], *StructType.fromDDL(fields).fields])


def map_batches(rows: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``mapInArrow`` with batches bounded in bytes, since texts vary much in length."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return rows.mapInArrow(function, schema)


def text_slices(batches: Iterator[pa.RecordBatch],
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into runs of rows with at most ``limit`` text bytes (one row at least).

    Yields each run with its texts as UTF-8 bytes; a null text is an empty one. The
    texts are the column ``text``, or that field of the column ``row``.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        found = (batch.column("text") if "text" in batch.schema.names
                 else pc.struct_field(batch.column("row"), "text"))
        texts = found.cast(pa.large_binary()).fill_null(b"")
        ends = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
            start = stop


def spaced_words(raw: bytes) -> str:
    """Normalized words with one space around each, one character per byte.

    ``b"GNU--GPL!"`` gives ``" gnu gpl "``; a text without words gives ``" "``.
    """
    words = raw.translate(WORD_TABLE).split()
    return (b" " + b" ".join(words) + b" ").decode("latin-1") if words else " "


def word_starts(spaced: str) -> np.ndarray:
    """Position of the space before each word of :func:`spaced_words`, then the last space."""
    return np.flatnonzero(np.frombuffer(spaced.encode("latin-1"), np.uint8) == 32)


def original_spans(raw: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in the original text of ``spans`` of words (end exclusive)."""
    marks = np.frombuffer(raw.translate(WORD_TABLE), np.uint8) != 32
    edges = np.diff(np.concatenate(([0], marks.view(np.int8), [0])))
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # A character starts at every byte that does not continue one.
    chars = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
    return [(int(chars[begins[a]]) - 1, int(chars[ends[b - 1] - 1])) for a, b in spans]


def fold_of(key: str, folds: int) -> Column:
    """A stable fold number of a row, from the CRC-32 of its key written as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each label, chosen by a hash of ``key``.

    The ranking is limited in every task before the shuffle, so a frequent label
    never gathers in one place.
    """
    from pyspark.sql import Window

    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    return (rows.withColumn("sample_rank", F.row_number().over(order))
            .where(F.col("sample_rank") <= per_label).drop("sample_rank"))


# Bits of the filter that marks listed rows: 8 MB in all, whatever is listed.
FILTER_BITS = 1 << 26
BITMAP_BITS = 1 << 15


def mark_listed(rows: DataFrame, value: Column, listed: DataFrame, name: str) -> DataFrame:
    """Add the boolean ``name``: false only if ``value`` is not in the column of ``listed``.

    One bit per hash is set for every listed value. The bits are broadcast, so rows
    that no later join needs are told apart without a shuffle. A few others are
    marked too, more of them the longer the list, so an exact join must follow.
    """
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    bitmaps = (
        listed.select(slot(F.col(listed.columns[0])).alias("slot"))
        .groupBy(F.shiftright("slot", 15).alias("filter_bucket"))
        .agg(F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias("filter_bits")))
    at = F.col("filter_slot") % BITMAP_BITS
    octet = F.expr(f"substring(filter_bits, cast((filter_slot % {BITMAP_BITS}) div 8 as int) + 1, 1)")
    bit = F.getbit(F.conv(F.hex(octet), 16, 10).cast("int"), (at % 8).cast("int"))
    return (rows.withColumn("filter_slot", slot(value))
            .withColumn("filter_bucket", F.shiftright("filter_slot", 15))
            .join(F.broadcast(bitmaps), "filter_bucket", "left")
            .withColumn(name, F.coalesce(bit == 1, F.lit(False)))
            .drop("filter_slot", "filter_bucket", "filter_bits"))


# Random but fixed numbers for hashing strings of bytes. The inverse of the odd base
# shifts a hash back to the start of the text.
_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(1, 1 << 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)


class Hasher:
    """64-bit hashes of substrings, from one running sum per text."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def sums(self, data: bytes) -> np.ndarray:
        if len(self.powers) <= len(data):
            size = 2 * len(data) + 1
            self.powers, self.inverses = (
                np.cumprod(np.append(np.ones(1, np.uint64), np.full(size, base, np.uint64)))
                for base in (BASE, INVERSE_BASE))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[np.frombuffer(data, np.uint8)] * self.powers[:len(data)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, starts, ends) -> np.ndarray:
        """Hashes of the bytes from ``starts`` to ``ends``, both arrays or slices."""
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of hashes over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
