"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.sources.checkpoints import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from every vertex that has an edge.

    ``edges`` has long columns ``a`` and ``b``; the result has ``vertex`` and ``root``, one
    row per vertex. No vertex's neighbours are gathered: each round alternates the large-star
    and small-star steps, which hang every vertex on the smallest vertex it sees, and both
    are an aggregation and a join that adaptive execution can split for a hub. The number
    of rounds grows with the logarithm of the longest chain. Each round is written to the
    checkpoint folder. Null vertices and self loops are ignored; no edges give no rows.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .distinct()
        )
        after = materialize(small)
        changed = after.join(edges, ["a", "b"], "left_anti").limit(1).count()
        edges = after
        if not changed:
            break
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct()
    )
