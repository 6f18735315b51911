"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killfeed.session import checkpoint_dir


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest reachable node of every node in ``edges`` (a long, b long).

    Returns ``node``, ``component`` for every node that occurs in an edge between two
    different nodes. Each round points every larger neighbour of a node, then every
    smaller one, at the node's smallest neighbour, so components become stars in
    a number of rounds that grows with the logarithm of their width. Neighbours
    are joined and aggregated, never gathered, so a node may have any number of
    them. Rows with a null end are ignored. Raises ``RuntimeError`` when ``max_rounds``
    rounds leave a component unfinished.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    for _ in range(max_rounds):
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        pairs = (small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b")))
                 .where("a <> b").distinct().checkpoint())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            nodes = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.unionByName(pairs.select(F.col("b").alias("node"),
                                                  F.col("b").alias("component")).distinct())
        seen = state
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
