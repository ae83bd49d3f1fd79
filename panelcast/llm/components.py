"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it can reach, for every
    node of ``links`` (long columns ``a`` and ``b``, not null).

    Links move step by step to the smallest neighbour until every node hangs on
    its component's smallest one. A hub's links are aggregated and joined, never
    gathered in a row.
    """
    def state(edges):
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Every edge points from the larger node to the smaller one.
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    now, before = state(edges), None
    while now != before:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").where("a != b").distinct(), "links")
        now, before = state(edges), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
