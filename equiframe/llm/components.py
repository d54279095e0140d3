"""Connected components of links between rows, found by repeated aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiframe.llm.shared import stored


def _toward_minimum(edges: DataFrame) -> DataFrame:
    """For each node, its smallest neighbour or itself; only this one value per node is joined back."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that ``edges(a, b)`` mention.

    Each round links larger neighbours, then smaller ones, to the smallest node in reach, until every component is a star.
    The number of rounds grows with the logarithm of the longest path; edges are stored after each.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_toward_minimum(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        pointed = _toward_minimum(large)
        small = (pointed.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(pointed.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        edges = stored(small, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
