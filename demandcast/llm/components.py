"""Connected components of a link table, with the links staying on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours are linked to its smallest neighbour instead."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.toDF("a", "b")).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has one link to a smaller one, or only links to larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    per_node = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return per_node.where(F.col("down") + F.col("up") > 1).count() == 0


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node; ``root`` is the smallest node of its component.

    ``links`` holds pairs of integers in its first two columns, in any order
    and repeated at will; pairs with a null and loops link nothing. Alternates
    the two star steps until each component is one star around its smallest node,
    a number of times that grows with the logarithm of the longest path. Each step
    reads its input several times, so it is stored first: otherwise every use would
    repeat the whole plan before it.
    """
    edges = stored(links.toDF("a", "b").where("a <> b").distinct(), "links")
    while True:
        edges = stored(_small_star(stored(_large_star(edges), "links")), "links")
        if _only_stars(edges):
            return edges.toDF("node", "root")
