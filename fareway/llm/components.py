"""Connected components of an undirected graph, in rounds of joins.

In each round every node links its larger neighbours, and then its smaller ones, to
the smallest node it sees ("large star" and "small star"). The edges end as stars
around the smallest node of each component. No node's neighbours are gathered in one
place, so a component may hold any share of all nodes. Each round is written to the
shared checkpoint folder, so a lost executor costs only the work of that round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.session import checkpoint_root


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node ``a`` to the least node around it."""
    around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = around.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Edges that are null or join a node to itself count for nothing.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    digest = F.struct(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)))
    before = None
    while (now := stars.select(digest).first()) != before:
        before = now
        stars = _towards_least(_towards_least(stars, larger=True), larger=False).checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
