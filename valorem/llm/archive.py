"""Web archives and the merged index of their captures."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.llm.shared import map_batches, store
from valorem.session import job_folder

# An archive is closed once it is this large, so one can be read in one piece.
ARCHIVE_BYTES = 32 << 20
# Captures that one task merges.
MERGE_ROWS = 200_000
# For pages whose capture time is not known.
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = ("url_key string, captured_at string, page_id long, url string, record_type string, "
            "refers_to long, payload_bytes long, payload_digest string, "
            "archive string, position long")


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 SHA-1: five hexadecimal digits make four characters."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder that Spark names."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def url_key(url: str | None) -> str:
    """Sorting key of a URL: host parts from the last to the first, then path and query."""
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # a malformed host
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def record_bytes(page_id: int | None, url: str | None, captured_at: str | None, payload: bytes,
                 digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {captured_at or UNKNOWN_TIME}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%:/?#[]@!$&()*+,;=~|')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0) -> DataFrame:
    """Write one record per page into compressed archives below ``folder``.

    ``pages`` has ``page_id``, ``url``, ``html`` and, if known, ``captured_at``
    (text). Of pages with equal payloads of at least ``min_payload`` bytes the one
    with the largest id is stored whole and the others refer to it. A null payload
    is an empty one; pages without an id are always stored whole.

    Returns one row per archive: ``archive, records``. Only these archives count: a
    task that had to run twice may leave a second file, which is not listed.
    """
    time = F.col("captured_at") if "captured_at" in pages.columns else F.lit(None).cast("string")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", time.alias("captured_at"), payload.alias("payload"),
                         sha1_base32(payload).alias("digest"))
    copies = (pages.where(F.octet_length("payload") >= min_payload).groupBy("digest")
              .agg(F.max("page_id").alias("whole"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "whole"))
    large = F.octet_length("payload") >= min_payload
    marked = pages.join(copies, "digest", "left").withColumn(
        "refers_to", F.when(large & (F.col("page_id") != F.col("whole")), F.col("whole")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = open_store(folder)
        target.create_dir(root, recursive=True)
        context = TaskContext.get()
        stem = f"part-{context.partitionId():06d}-{context.taskAttemptId()}"
        sink, written, records, made = None, 0, 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if sink is None:
                    made.append([f"{stem}-{len(made)}.warc.gz", 0])
                    sink, written = target.open_output_stream(
                        f"{root}/{made[-1][0]}", compression=None), 0
                record = record_bytes(row["page_id"], row["url"], row["captured_at"],
                                      row["payload"], row["digest"], row["refers_to"])
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                sink.write(member)
                made[-1][1] += 1
                written += len(member)
                if written >= ARCHIVE_BYTES:
                    sink.close()
                    sink = None
        if sink is not None:
            sink.close()
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)],
                                             ["archive", "records"])

    columns = ["page_id", "url", "captured_at", "payload", "digest", "refers_to"]
    return store(marked.select(columns).transform(map_batches, write, "archive string, records long"),
                 "archives", "written")


def read_members(data: bytes, step: int = 1 << 14) -> Iterator[tuple[int, bytes]]:
    """Position and content of every compressed member of an archive."""
    at = 0
    while at < len(data):
        begin, unpacker, content = at, zlib.decompressobj(31), []
        while not unpacker.eof:
            chunk = data[at:at + step]
            if not chunk:
                raise ValueError(f"an archive member that starts at {begin} is cut off")
            content.append(unpacker.decompress(chunk))
            at += len(chunk) - len(unpacker.unused_data)
        yield begin, b"".join(content)


def parse_record(archive: str, position: int, record: bytes) -> tuple:
    """The index entry of a record, in the order of ``CAPTURES``.

    A stored payload must have the length and digest that its headers name.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(found[1]) if (
        found := re.search(r":(-?\d+)>", fields.get(name, ""))) else None
    url = fields.get("WARC-Target-URI")
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != (size, digest):
            raise ValueError(f"the payload at {position} in {archive} differs from its headers")
    return (url_key(url), fields["WARC-Date"], number("WARC-Record-ID"), url, fields["WARC-Type"],
            number("WARC-Refers-To"), size, digest, archive, position)


def entry_order(entry: tuple) -> tuple:
    return entry[0], entry[1], -1 if entry[2] is None else entry[2]


def merge_sorted(runs: list[list[tuple]], order: Callable[[tuple], tuple]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers.

    Every inner node holds the loser of the match played there, so after the winner
    is taken, its run's next entry plays only against the losers on its way up.
    """
    count = len(runs)
    places = [0] * count
    first, last = (0,), (2,)  # before and after every real entry
    keys = [(1, order(run[0])) if run else last for run in runs] + [first]
    losers = [count] * max(count, 1)

    def play(run: int) -> None:
        node = (run + count) // 2
        while node:
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        losers[0] = run

    for run in reversed(range(count)):
        play(run)
    while count and keys[losers[0]] != last:
        run = losers[0]
        yield runs[run][places[run]]
        places[run] += 1
        keys[run] = (1, order(runs[run][places[run]])) if places[run] < len(runs[run]) else last
        play(run)


def capture_history(archives: DataFrame, folder: str) -> DataFrame:
    """Read archives back and index their captures by URL key, time and page.

    Each archive gives one run, sorted where it is read. Runs are cut into ranges
    of the key that hold about ``MERGE_ROWS`` captures each, and every range is
    merged in one task; a URL captured any number of times is spread by time and
    page. The partitions of the result follow one another in the order of the key.
    Records without a URL come first. No archives give no rows.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, root = open_store(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with source.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    data = stream.read()
                run = sorted((parse_record(name, at, record) for at, record in read_members(data)),
                             key=entry_order)
                yield entry_batch(run)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(column.to_pylist() for column in batch.columns)):
                runs.setdefault(entry[8], []).append(entry)
        for run in runs.values():
            run.sort(key=entry_order)  # pieces of a sorted run, perhaps not in their order
        merged = []
        for entry in merge_sorted(list(runs.values()), entry_order):
            merged.append(entry)
            if len(merged) == 10_000:
                yield entry_batch(merged)
                merged = []
        if merged:
            yield entry_batch(merged)

    found = archives.agg(F.count("*").alias("files"), F.sum("records").alias("records")).first()
    if not found["files"]:
        return archives.sparkSession.createDataFrame([], CAPTURES)
    runs = store(archives.select("archive").repartition(found["files"], "archive")
                 .transform(map_batches, index, CAPTURES), "archives", "runs")
    ranges = -(-found["records"] // MERGE_ROWS)
    return (runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id")
            .transform(map_batches, merge, CAPTURES))


def entry_batch(entries: list[tuple]) -> pa.RecordBatch:
    text, number = pa.string(), pa.int64()
    types = [text, text, number, text, text, number, number, text, text, number]
    names = [field.split()[0] for field in CAPTURES.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*entries), types)], names)


def run_capture_history(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and list all captures in order."""
    folder = os.path.join(job_folder(spark, "archives"), "warc")
    pages = spark.read.parquet(f"{root}/pages.parquet")
    captures = capture_history(write_archives(pages, folder), folder)
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type",
                           "refers_to", "url_key", "captured_at")
