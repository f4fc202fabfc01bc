"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valorem.llm.graph import connected_components
from valorem.llm.shared import (
    Hasher,
    map_batches,
    mark_listed,
    mixed,
    read_documents,
    store,
    text_slices,
)

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Smallest shingles that two documents of a region share, one for each random order.
CELL_ORDERS = 4
# Chance that two documents at the limit of similarity never meet in a region.
MISS_CHANCE = 1e-12


class Shingler:
    """Hashed sets of word shingles and the regions that they fall into."""

    def __init__(self, words: int, min_percent: int) -> None:
        self.words, self.hasher = words, Hasher()
        meet = (min_percent / 100) ** CELL_ORDERS
        self.regions = math.ceil(math.log(MISS_CHANCE) / math.log(1 - meet)) if meet < 1 else 1
        orders = np.random.default_rng(7).integers(1, 1 << 63, (2, self.regions * CELL_ORDERS), np.uint64)
        self.flips, self.factors = orders[0][:, None], orders[1][:, None] | np.uint64(1)
        self.weights = self.factors[:CELL_ORDERS, 0]

    def shingles(self, raw: bytes) -> np.ndarray:
        """Sorted distinct hashes; a shorter text is one shingle, one without words has none."""
        data = b" ".join(raw.lower().split())
        if not data:
            return np.empty(0, np.uint64)
        sums = self.hasher.sums(data)
        spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
        starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
        if len(starts) < self.words:
            starts, ends = starts[:1], ends[-1:]
        else:
            starts, ends = starts[:len(starts) - self.words + 1], ends[self.words - 1:]
        return np.unique(self.hasher.between(sums, starts, ends))

    def cells(self, shingles: np.ndarray) -> np.ndarray:
        """One region per group of random orders, named by the smallest shingles in them."""
        least = np.full(len(self.flips), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(shingles), 2048):
            part = (shingles[None, at:at + 2048] ^ self.flips) * self.factors
            least = np.minimum(least, part.min(axis=1))
        joined = (least.reshape(self.regions, CELL_ORDERS) * self.weights).sum(axis=1, dtype=np.uint64)
        return mixed(joined + np.arange(self.regions, dtype=np.uint64))


def sketch_texts(shingler: Shingler):
    """Size, identity and regions of the shingle set of every text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            sizes, nodes, cells = [], [], []
            for raw in texts:
                shingles = shingler.shingles(raw)
                sizes.append(len(shingles))
                found = len(shingles) > 0
                nodes.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if found else None)
                cells.append(shingler.cells(shingles).view(np.int64) if found else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(cells, pa.list_(pa.int64()))], ["key", "n_shingles", "node", "cells"])

    return scan


def list_sets(shingler: Shingler):
    """The shingle set of every text, by its identity."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            sets = [found.tobytes() for found in map(shingler.shingles, texts) if len(found)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_64_intdigest(found) - (1 << 63) for found in sets], pa.int64()),
                 pa.array(sets, pa.binary())], ["node", "shingles"])

    return scan


def list_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that every set has and its region's pivot lacks, or the other way round."""
    for batch in batches:
        sizes, apart = [], []
        for own, pivot in zip(batch.column("shingles"), batch.column("pivot")):
            own, pivot = (np.frombuffer(side.as_buffer(), np.uint64) for side in (own, pivot))
            sizes.append(len(own))
            apart.append(np.setxor1d(own, pivot, assume_unique=True).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("region"), batch.column("node"), pa.array(sizes, pa.int64()),
             pa.array(apart, pa.list_(pa.int64()))], ["region", "node", "size", "apart"])


def similar_components(docs: DataFrame, key: str = "doc_id", words: int = SHINGLE_WORDS,
                       min_percent: int = MIN_PERCENT) -> DataFrame:
    """Groups of documents that links of high similarity connect.

    Two documents are linked if the Jaccard similarity of their sets of ``words``
    consecutive words (lower-cased, separated by white space) is at least
    ``min_percent``. Returns one row per input row: ``key``, ``n_shingles`` and
    ``component_id``, the smallest ``key`` in the group. A shorter text is one
    shingle; a null text or one without words is alone, as is any text unlike all
    others. Rows with equal texts are always in one group. If no row of a group has
    a key, its id is null. No rows give no rows.

    Random orders of all shingles cut the space of documents into cells, in many ways
    at once. Two linked documents share no cell with a chance of ``MISS_CHANCE``.
    Documents that cells connect form a region around one of them, its pivot, which
    is then moved to the middle (:func:`centre_regions`). The number of shingles in
    which two sets differ is a metric, so distances from the middle tell by the triangle
    inequality which documents must be linked and which cannot be. The others are
    compared only if they differ from the middle in the same way (:func:`near_pairs`).
    """
    shingler = Shingler(words, min_percent)
    rows = docs.select(F.col(key).alias("key"), "text")
    sketches = store(rows.transform(
        map_batches, sketch_texts(shingler), f"key {rows.schema['key'].dataType.simpleString()}, "
        "n_shingles long, node long, cells array<long>"), "similarity", "sketches")

    placed = sketches.where("node is not null").select("node", F.explode("cells").alias("cell"))
    crowded = store(placed.groupBy("cell").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
                    .where("pivot < last").select("cell", "pivot"), "similarity", "cells")
    members = store(mark_listed(placed, F.col("cell"), crowded.select("cell"), "listed").where("listed")
                    .select("cell", "node").distinct().join(crowded, "cell"), "similarity", "members")
    regions = connected_components(cell_links(members))
    one_key = sketches.join(regions, "node").groupBy("node").agg(F.min("key").alias("key"))
    sets = store(mark_listed(rows, F.col("key"), one_key.select("key"), "listed").where("listed")
                 .select("text").transform(map_batches, list_sets(shingler), "node long, shingles binary")
                 .join(regions.withColumnRenamed("component", "region"), "node")
                 .dropDuplicates(["node"]), "similarity", "sets")

    centred = centre_regions(sets, min_percent)
    certain = centred.where("node != hub and slack + hub_slack >= 0").select(
        F.col("node").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(certain.unionByName(near_pairs(centred, min_percent)))

    known = sketches.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    names = known.groupBy("group").agg(F.min("key").alias("component_id"))
    found = known.join(names, "group", "left").select(
        "key", "n_shingles", F.when(F.col("node").isNull(), F.col("key"))
        .otherwise(F.col("component_id")).alias("component_id"))
    return found.withColumnRenamed("key", key)


def cell_links(members: DataFrame) -> DataFrame:
    """Few links that connect whatever the cells of ``members`` (``node, pivot``) connect.

    A document lies in many cells. It is linked to the smallest of their pivots, and so is
    each of the other pivots, which many documents have in common.
    """
    least = F.min("pivot").over(Window.partitionBy("node"))
    return (members.select("node", "pivot", least.alias("b"))
            .select(F.explode(F.array("node", "pivot")).alias("a"), "b").distinct())


def centre_regions(sets: DataFrame, min_percent: int) -> DataFrame:
    """How every set (``region, node, shingles``) differs from the middle of its region.

    The middle holds the shingles that most sets of the region have. ``apart`` lists the
    shingles that only the set or only the middle has, ``slack`` is what they leave of
    the allowed difference: two sets whose slacks add up to zero or more are linked. The
    ``hub`` has most slack, so whatever is linked for that reason is linked to the hub.
    """
    pivots = sets.where("node = region").select("region", F.col("shingles").alias("pivot"))
    apart = store(sets.join(pivots, "region").transform(
        map_batches, list_differences, "region long, node long, size long, apart array<long>"),
        "similarity", "apart")
    members = apart.groupBy("region").agg(F.count("*").alias("members"))
    usual = (apart.select("region", F.explode("apart").alias("shingle")).groupBy("region", "shingle")
             .agg(F.count("*").alias("n")).where("n > 1").join(members, "region")
             .where("2 * n > members").groupBy("region").agg(F.collect_list("shingle").alias("usual")))
    moved = F.array_union(F.array_except("apart", "usual"), F.array_except("usual", "apart"))
    centred = store(
        apart.join(usual, "region", "left")
        .withColumn("apart", F.when(F.col("usual").isNull(), F.col("apart")).otherwise(moved))
        .withColumn("slack", (100 - min_percent) * F.col("size") - (100 + min_percent) * F.size("apart"))
        .select("region", "node", "apart", "slack"), "similarity", "centred")
    hubs = (centred.groupBy("region").agg(F.max(F.struct("slack", "node")).alias("hub"))
            .select("region", F.col("hub.node").alias("hub"), F.col("hub.slack").alias("hub_slack")))
    return store(centred.join(hubs, "region"), "similarity", "hubs")


def near_pairs(centred: DataFrame, min_percent: int) -> DataFrame:
    """Linked pairs ``a, b`` of which ``a`` is too far from the middle to be linked to the hub for sure.

    Each shingle that two sets have in common in ``apart`` brings them nearer by two.
    The slack of both tells how many they must share, and so, with all shingles ordered
    from rare to frequent, among how many of the first there must be a shared one.
    """
    shared_worth = 2 * (100 + min_percent)
    elements = centred.select("region", "node", "slack", "hub_slack", F.size("apart").alias("size"),
                              F.explode("apart").alias("shingle"))
    common = elements.groupBy("region", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    mine = Window.partitionBy("node")
    # Shingles of one document only come first and are shared with none.
    rank = (F.row_number().over(mine.orderBy("n", "shingle"))
            + F.col("size") - F.count("*").over(mine))
    slack, most = F.col("slack"), F.col("hub_slack")
    placed = store(
        elements.join(common, ["region", "shingle"]).withColumn("after", F.col("size") - rank + 1)
        # The other document of a pair has as much slack as the hub at most ...
        .withColumn("leads", (slack + most < 0) & (slack + most + shared_worth * F.col("after") >= 0))
        # ... or, seen from there, no more than this one, and too little for the hub.
        .withColumn("follows", slack + F.least(slack, -most - 1) + shared_worth * F.col("after") >= 0)
        .where("leads or follows").select("region", "shingle", "node", "slack", "after", "leads", "follows"),
        "similarity", "placed")
    a, b = placed.where("leads").alias("a"), placed.where("follows").alias("b")
    both = F.col("a.slack") + F.col("b.slack")
    pairs = (a.join(b, ["region", "shingle"])
             .where(F.struct("a.slack", "a.node") < F.struct("b.slack", "b.node"))
             .where(both + shared_worth * F.least("a.after", "b.after") >= 0)
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    side = lambda name: centred.select(F.col("node").alias(name), F.col("apart").alias(f"apart_{name}"),
                                       F.col("slack").alias(f"slack_{name}"))
    shared = F.size(F.array_intersect("apart_a", "apart_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.col("slack_a") + F.col("slack_b") + shared_worth * shared >= 0).select("a", "b"))


def run_similar_components(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and group of every document, by four words and 85 percent."""
    return similar_components(read_documents(spark, root).select("doc_id", "text"),
                              words=4, min_percent=85)
