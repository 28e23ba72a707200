"""Connected components of a large graph, as rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exitwatch.sources.workspace import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has ``a`` and ``b`` in either direction.  Each round first hangs all
    larger neighbours of a node on the smallest node it knows, then the node and its
    smaller neighbours; trees flatten into stars in a number of rounds that grows
    with the logarithm of the graph's longest path.  Returns ``node`` and ``root``.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a != b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .filter("a != b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                 .select("e.*").filter("a != b").distinct())
        following = cut_lineage(small)
        # Done when every node hangs on one root and no root hangs on another node.
        changed = following.join(edges, ["a", "b"], "left_anti").limit(1).count()
        grown = following.count() != edges.count()
        edges = following
        if not changed and not grown:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
