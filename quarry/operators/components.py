"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; a pair
    may repeat and either end may come first.  Returns ``node`` and
    ``component``, the smallest node that can be reached.

    Large-star and small-star steps alternate: every node's larger
    neighbours move to its smallest one, then its smaller neighbours do.
    The links keep their number or shrink, and the graph becomes a set of
    stars in a number of steps that grows with the logarithm of its size.
    Each step is checkpointed to shared storage, so a lost executor costs
    one step at most.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    state = _digest(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_least(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct().checkpoint())
        small = large.join(_least(large), "u")
        edges = (small.select("u", F.col("m").alias("v"))
                 .union(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                 .distinct().checkpoint())
        before, state = state, _digest(edges)
        if state == before:
            break
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))


def _least(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of each node.  Checkpointed, so that the join with it
    shuffles both sides and Spark can split the links of a hub."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).checkpoint()


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
