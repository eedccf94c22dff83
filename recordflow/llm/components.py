"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``edges`` (``a, b``; long).

    The component is named by its smallest node.  Each round links every node to the
    smallest node that it or its neighbours see: first the larger neighbours of each
    node, then the smaller ones.  This keeps the components and turns each into a star
    within a number of rounds that grows with the logarithm of its size.  Smallest
    neighbours are partial aggregates, so a node with very many links is no burden to
    one task.  Every round is checkpointed.
    """
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = edges.where("a != b")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        links = checkpointed(_small_star(_large_star(links)))
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a != b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the smallest node around it; links go from larger to smaller."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).withColumnRenamed("a", "n")
    return _distinct(both.join(least, F.col("a") == F.col("n")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
    moved = links.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _distinct(moved.union(least.select("n", "m")))
