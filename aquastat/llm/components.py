"""Connected components of a graph given by its edges, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquastat.llm.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node of `edges` (a, b): node, root (the smallest node of its component).

    Every round links each node's neighbours to the smallest of them, first the
    larger neighbours, then the smaller ones, until only stars are left. That
    takes a number of rounds that grows with the logarithm of the graph. Minima
    are found with map-side combining and joined back, so a node with very many
    neighbours is never gathered in one task. No edges give no rows.
    """
    links = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
        after = staged(small.select(F.col("e.b").alias("a"), F.col("e.m").alias("b")).where("a > b").distinct(), "links")
        # Done when every node has one link, and no node that is linked to has a link of its own.
        many = after.groupBy("a").count().where("count > 1").select("a").limit(1)
        chained = after.join(after.select(F.col("a").alias("b")), "b", "left_semi").select("a").limit(1)
        links = after
        if many.union(chained).isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
