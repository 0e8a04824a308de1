"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.session import stored


def _toward_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Every node's neighbours linked to the least of them and the node itself.

    With `larger_only` a node passes on the neighbours above it, otherwise those below. Both keep
    the components and shorten the paths to their least nodes.
    """
    if larger_only:
        near = links.union(links.select("b", "a"))
        keep = F.col("b") > F.col("a")
    else:
        near, keep = links, F.lit(True)
    # Written first, so that Spark can split a node with very many neighbours in the join.
    least = stored(near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
    moved = near.where(keep).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        moved = moved.union(least.select("a", "least"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the least node that can be reached, for every node of `links` (a, b).

    Links may repeat, run either way or join a node to itself; nulls take no part. Each round links
    the neighbours of a node to the least of them, first those above it, then those below, until
    every node is linked to its component's least node and nothing changes. Rounds grow with the
    logarithm of the longest path; each is written before the next one reads it.
    """
    clean = stored(links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL"), "links")
    now = stored(clean.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a <> b").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        before = state
        now = stored(_toward_least(_toward_least(now, True), False), "links")
    alone = clean.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    found = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return found.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))
