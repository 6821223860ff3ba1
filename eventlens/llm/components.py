"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.sources.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links ``(a, b)``; the component is its smallest node.

    Every round first links the larger neighbours of each node to the smallest
    one, then does the same with the smaller neighbours, until each node is
    linked to the smallest node of its component alone.  The number of rounds
    grows with the logarithm of the longest path, and no task ever holds the
    neighbours of a node.
    """
    state = None
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        large = both.join(smallest, "node").where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a")
        links = checkpointed(
            small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest).distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b")).distinct()
