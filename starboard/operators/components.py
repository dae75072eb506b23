"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.sources.working_set import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each node of ``a, b`` is linked to.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node around it, then its smaller ones.  Both keep
    the components and shrink long chains to stars; no node's neighbours are
    gathered in one place.
    """
    def summary(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    # edges point from the larger node a to the smaller node b
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    before = summary(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = (both.where("b > a").join(lowest, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = larger.distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(lowest, "a")
        edges = written(smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        after = summary(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
