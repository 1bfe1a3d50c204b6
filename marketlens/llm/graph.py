"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of ``a, b`` edges.

    Alternates two steps that keep components whole: each node's larger
    neighbours are tied to its smallest neighbour, then its smaller ones are.
    Every component becomes a star around its smallest node after about as many
    rounds as the logarithm of its size. Each round is stored, so a lost
    executor costs one round at most. A node with many edges is combined before
    each shuffle and split in each join.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = stored(edges, "component-edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        tied = small.select("b", "least").where("b != least").unionByName(least.select(F.col("a").alias("b"), "least"))
        edges = stored(tied.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "component-edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = now
