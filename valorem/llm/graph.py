"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valorem.llm.shared import store


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns ``a``, ``b``) can reach.

    Every node takes the smallest label among itself and its neighbours, and then
    the label of that label, so labels travel twice as far in each round. A round
    combines labels before it shuffles them, which keeps nodes with many links
    cheap, and stores its result. Returns ``node, component``; no links give no rows.
    """
    both = store(links.where("a != b").select("a", "b")
                 .unionByName(links.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b")))
                 .distinct(), "components", "links")
    labels = store(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.col("node"), F.min("b")).alias("component")), "components", "start")
    while True:
        heard = (both.join(labels, both["b"] == labels["node"])
                 .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("heard")))
        nearer = labels.join(heard, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        labels = store(nearer.join(jump, "next").select(
            "node", F.least("next", "further").alias("component"),
            (F.least("next", "further") != F.col("before")).alias("moved")), "components", "labels")
        if labels.where("moved").isEmpty():
            return labels.select("node", "component")
        labels = labels.drop("moved")
