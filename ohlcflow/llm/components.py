"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcflow.session import work_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node reachable from every linked node: (node, component), node being larger.

    A large-star step links each node's larger neighbours to its smallest neighbour, a small-star
    step its smaller ones; both keep the graph connected, and together they reach a forest of
    stars in a number of rounds that grows with the logarithm of the longest path.  A node's
    smallest neighbour comes from a partial aggregate, so a node with very many neighbours is
    never gathered anywhere.  Loops and repeated edges change nothing; smallest nodes and nodes
    without edges are left out; no edges give an empty result.
    """
    work_dir(edges.sparkSession)
    links = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
             .where("node != to").distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("to").alias("component"))
        before = state
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        large = (both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
                 .distinct())
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        links = (large.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
                 .union(least).distinct().checkpoint())
