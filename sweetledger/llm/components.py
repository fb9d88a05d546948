"""Connected components of a graph too large for one machine, by alternating stars.

Each round links every node's neighbours to the smallest node around it, first the larger
neighbours, then the smaller ones, until nothing changes. Rounds grow with the logarithm of
the longest path. Only the number of edges and a checksum reach the driver; each round is
checkpointed, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweetledger.operators.ordering import materialize


def components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b: long) to (node, component), the smallest node that each node reaches.

    Only nodes with an edge to another node are returned. Nulls and loops are ignored.
    """
    stars = materialize(_distinct(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))))
    seen = None
    while (now := _summary(stars)) != seen:
        seen = now
        stars = materialize(_small_star(_large_star(stars)))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.filter("u > v").distinct()


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _distinct(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    linked = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _distinct(linked.unionByName(least.withColumnRenamed("m", "v")))
