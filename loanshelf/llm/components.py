"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loanshelf.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it is connected with) of all nodes in `links` (a, b).

    Alternates two steps until nothing changes: every node points its larger neighbours to the smallest
    one it sees, then its smaller neighbours. Each round is a grouped minimum and a join, and the number
    of rounds grows with the logarithm of the longest chain. Every round is written to the shared
    checkpoint folder. Links from a node to itself and repeated links do no harm.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        after = (small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint())
        changed = after.join(edges, ["a", "b"], "left_anti").limit(1).count() or edges.join(after, ["a", "b"], "left_anti").limit(1).count()
        edges = after
        if not changed:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
