"""Connected components of an edge table, by alternating star contractions.

Each round points every node's larger neighbours at the smallest node it
sees, then does the same for the smaller ones. The graph shrinks to stars
whose centre is the component's smallest node. Minima are combined before
every shuffle, and edges meet them in a join that can be split when skewed, so
a node with very many neighbours is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.llm.common import stored


def _star(edges: DataFrame, towards_smaller: bool) -> DataFrame:
    """One contraction of ``edges`` (a > b): re-links neighbours to the least one."""
    both = edges if towards_smaller else edges.unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    linked = both.join(least, "a")
    if towards_smaller:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    else:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a``, ``b`` longs); root is the smallest.

    Self-links, repeated edges and null ends are ignored; a node without any
    other link is not returned.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        edges = stored(_star(_star(edges, False), True), "links")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
