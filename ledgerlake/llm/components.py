"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shared_root


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``(a, b)`` links; the root is the smallest node reachable.

    Rounds of star contraction: each node's larger neighbours are tied to its smallest
    one, then its smaller neighbours are. Only minima are gathered per node, so a node
    with very many links stays spread out. Each round is stored beneath the checkpoint
    folder; the number of rounds grows with the logarithm of the longest chain.
    """
    shared_root(links.sparkSession)  # names the checkpoint folder
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = (
            small.select("a", F.col("least").alias("b"))
            .union(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct().checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
