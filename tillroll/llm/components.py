"""Connected components of a graph kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); ``root`` is the smallest node it can reach.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are tied to the smallest node nearby.  Each step
    keeps the components and shortens their paths, so a long chain takes a
    logarithmic number of rounds.  Nodes are joined, never gathered by
    neighbour, so a node with very many edges does no harm.
    """
    def tied(pairs: DataFrame) -> DataFrame:
        """Rows ``u, v`` with the smallest of ``u`` and all its ``v``."""
        least = pairs.groupBy("u").agg(F.min("v").alias("least"))
        return pairs.join(least, "u").withColumn("least", F.least("least", "u"))

    links = saved(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .distinct(), "links")
    state = None
    while True:
        both = links.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(
            links.select(F.col("root").alias("u"), F.col("node").alias("v")))
        large = tied(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = tied(large).select("u", "v", "least")
        links = saved(small.select(F.col("v").alias("node"), F.col("least").alias("root"))
                      .unionByName(small.select(F.col("u").alias("node"), F.col("least").alias("root")))
                      .where("node != root").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select("root").distinct().select(F.col("root").alias("node"), "root")
    return links.unionByName(roots)
