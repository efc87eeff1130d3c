"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.sources.store import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``); linked nodes share a root.

    Each round maps a node to the smallest number among itself and its neighbours, and keeps the
    links between different images. With numbers that are hashes the links shrink geometrically,
    also along chains. Every round is a few shuffled joins over stored tables.
    """
    links = materialize(links.select("a", "b").unionAll(links.select("b", "a")).where("a != b").distinct(), "links")
    roots = None
    while roots is None or not links.isEmpty():
        step = materialize(links.groupBy("a").agg(F.min("b").alias("b"))
                           .select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "step")
        if roots is None:
            roots = step
        else:
            further = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = materialize(roots.join(further, "root", "left")
                                .select("node", F.coalesce("next", "root").alias("root")), "roots")
        left = step.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("y"))
        links = materialize(links.join(left, "a").join(right, "b").where("x != y")
                            .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    return roots
