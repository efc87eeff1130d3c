"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.sources.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in columns ``a`` and ``b`` of ``links``; linked nodes share a root.

    Nodes may have any type that Spark can order. In each round every node moves to the smallest
    node among itself and its neighbours, and only links between different targets remain. Nodes
    that begin with a hash make the links shrink geometrically, along chains too. Links of a node
    to itself and repeated links change nothing; without links there are no rows.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    open_links = materialize(both.where("a != b").distinct(), "links")
    roots = None
    while roots is None or not open_links.isEmpty():
        moves = materialize(open_links.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("root")), "moves")
        if roots is None:
            roots = moves
        else:
            onward = moves.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = materialize(roots.join(onward, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")), "roots")
        left = moves.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = moves.select(F.col("node").alias("b"), F.col("root").alias("y"))
        open_links = materialize(open_links.join(left, "a").join(right, "b").where("x != y").select(
            F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    return roots
