"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.llm.storage import stored


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """The smallest node each linked node can reach: columns ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b``; direction, repeats and self links do not matter.  Two
    steps alternate until nothing changes, each linking nodes to the smallest neighbour known:
    first a node's larger neighbours, then its smaller ones and itself.  The number of rounds
    grows with the logarithm of the longest chain.  Each step is written to the shared folder.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, label)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("low")), label)
        larger = both.join(lowest, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b"))
        links = stored(larger.where("a <> b").distinct(), label)
        lowest = stored(links.groupBy("a").agg(F.min("b").alias("low")), label)
        smaller = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        own = lowest.select("a", F.col("low").alias("b"))
        links = stored(smaller.unionByName(own).distinct(), label)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select("component", "component").distinct().toDF("node", "component"))
