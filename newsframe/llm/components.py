"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component.

    ``links`` has columns ``a`` and ``b`` (either order, repeats and self-links
    allowed, NULLs ignored). Returns ``node`` and ``component`` for every node
    that has a link to another. Links are rewired towards the smallest known
    neighbour until they form one star per component; the number of passes
    grows with the logarithm of the longest chain. Only minima are gathered per
    node, so a node with millions of links needs no more memory than others.
    """
    edges = materialize(_towards_smaller(links.select("a", "b")))
    while True:
        # every node's larger neighbours move to its smallest neighbour
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("v"))
        wide = _towards_smaller(larger.join(least, "a").select(F.col("v").alias("a"), F.col("m").alias("b")))
        # every node's smaller neighbours, and the node itself, move to the smallest of them
        low = wide.groupBy("a").agg(F.min("b").alias("m"))
        moved = wide.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        new = materialize(_towards_smaller(moved))
        unsettled = new.groupBy("a").count().where("count > 1").select("a")
        inner = new.select(F.col("b").alias("a")).join(new.select("a").distinct(), "a", "left_semi")
        edges = new
        if unsettled.unionByName(inner).isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _towards_smaller(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
