"""Connected components of a graph given as pairs, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import settle


def _star(edges: DataFrame, towards_larger: bool) -> DataFrame:
    """Hang the neighbours of every node, larger or smaller ones, on its smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = (both if towards_larger else both.where("b < a")).groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    hung = both.where("b > a" if towards_larger else "b < a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not towards_larger:
        hung = hung.union(least.select("a", F.col("least").alias("b")))
    return hung.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``edges`` has two long columns; returns (node, root): the smallest node each node is
    connected to.  Nodes without an edge to another node do not appear.

    The edges are never gathered: each step is an aggregation and a join, and a node with
    very many neighbours is reduced to its smallest one before the shuffle.
    """
    a, b = edges.columns
    now = settle(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    seen = now.agg(mark).first()
    while seen[0][0]:
        now = settle(_star(_star(now, True), False))
        last, seen = seen, now.agg(mark).first()
        if last == seen:
            break
    return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).union(now.select("b", "b").distinct())
