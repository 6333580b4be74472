"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows (large star), then its smaller
    ones (small star).  The number of rounds grows with the logarithm of the
    longest chain.  Neighbourhoods are only ever reduced to their minimum, so
    a node with very many neighbours is pre-aggregated where its links lie,
    and each round is a stored table that survives lost executors.
    """
    edges = stored(spark, _ordered(links), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.filter("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        large = _ordered(large)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(spark, _ordered(small.union(lowest)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b"), F.col("b"))).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, the larger node first, without links of a node to itself."""
    return (links.toDF("a", "b").filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
