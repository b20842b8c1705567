"""Walking a table's reference to itself: management depth and reporting cycles.

Both are iterative Spark jobs. Each round is a join of the edge table with the nodes
reached so far followed by an aggregation; the round's result is checkpointed to the
shared checkpoint folder, so lineage stays one round long and a lost executor costs one
round. Edges fanning into one node (a manager with a third of all staff reporting to
them) are joined with that node's facts through ``skew.attach``, salted.

The number of rounds is the depth of the hierarchy (or, for cycles, the longest path
left after pruning), not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.operators.skew import attach, hot_keys
from keyaudit.sources.checkpoints import materialize

NODE = "node"
UP = "up"


def reference_edges(df: DataFrame, key: str, reference: str) -> tuple[DataFrame, DataFrame]:
    """Distinct nodes (non-null ``key``) and edges node -> up to existing nodes only."""
    nodes = df.where(F.col(key).isNotNull()).select(F.col(key).alias(NODE)).distinct()
    edges = (
        df.where(F.col(key).isNotNull() & F.col(reference).isNotNull())
        .select(F.col(key).alias(NODE), F.col(reference).alias(UP))
        .distinct()
        .join(nodes.select(F.col(NODE).alias(UP)), UP, "left_semi")
    )
    return nodes, edges


def chain_depth(df: DataFrame, key: str, reference: str) -> DataFrame:
    """Per distinct key: depth below its top (0 for a top) and the top reached.

    A top has no edge to an existing node. Depth is the length of a shortest chain up to
    a top; ``root_id`` is the smallest top among the shortest chains. Nodes whose every
    chain runs into a cycle get null depth and root. Breadth-first, one level per round.
    """
    nodes, edges = reference_edges(df, key, reference)
    nodes = materialize(nodes)
    edges = materialize(edges)
    fan_in = edges.groupBy(UP).agg(F.count(F.lit(1)).alias("_n"))
    hot = materialize(hot_keys(fan_in, [UP], "_n"))

    tops = nodes.join(edges.select(NODE).distinct(), NODE, "left_anti")
    frontier = materialize(tops.select(NODE, F.lit(0).alias("depth"), F.col(NODE).alias("root_id")))
    placed = frontier
    depth = 0
    while True:
        facts = frontier.select(F.col(NODE).alias(UP), F.col("root_id"))
        below = attach(edges, facts, [UP], hot).where(F.col("root_id").isNotNull())
        fresh = below.join(placed.select(NODE), NODE, "left_anti").groupBy(NODE).agg(
            F.min("root_id").alias("root_id")
        )
        depth += 1
        frontier = materialize(fresh.select(NODE, F.lit(depth).alias("depth"), "root_id"))
        if frontier.isEmpty():
            break
        # every level is checkpointed, so the union's lineage is one level deep per input
        placed = placed.unionByName(frontier)
        if depth % 16 == 0:
            placed = materialize(placed)
    return nodes.join(placed, NODE, "left")


def _trim(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeatedly drop nodes without an outgoing or an incoming edge among those left."""
    size = nodes.count()
    while True:
        has_out = edges.select(NODE).distinct()
        has_in = edges.select(F.col(UP).alias(NODE)).distinct()
        kept = materialize(nodes.join(has_out, NODE, "left_semi").join(has_in, NODE, "left_semi"))
        kept_up = kept.select(F.col(NODE).alias(UP))
        edges = materialize(edges.join(kept, NODE, "left_semi").join(kept_up, UP, "left_semi"))
        new_size = kept.count()
        nodes = kept
        if new_size == size:
            return nodes, edges
        size = new_size


def _propagate_min(
    labels: DataFrame, edges: DataFrame, source: str, target: str, label: str
) -> DataFrame:
    """Lower each node's ``label`` to the smallest label of a node with an edge into it."""
    while True:
        incoming = (
            edges.join(labels.select(F.col(NODE).alias(source), F.col(label).alias("_in")), source)
            .groupBy(F.col(target).alias(NODE))
            .agg(F.min("_in").alias("_in"))
        )
        updated = labels.join(incoming, NODE, "left").select(
            NODE, F.least(F.col(label), F.coalesce(F.col("_in"), F.col(label))).alias(label),
            (F.col("_in") < F.col(label)).alias("_changed"),
        )
        updated = materialize(updated)
        if updated.where(F.col("_changed")).isEmpty():
            return updated.drop("_changed")
        labels = updated.drop("_changed")


def strongly_connected(df: DataFrame, key: str, reference: str) -> DataFrame:
    """Nodes on a cycle of ``key -> reference`` edges, grouped by mutual reachability.

    Columns: node, cycle_id (smallest node of its group), cycle_size. Nodes that cannot
    lie on a cycle are pruned first; the rest is split into strongly connected groups by
    forward minimum-label propagation and a backward pass within each label.
    """
    nodes, edges = reference_edges(df, key, reference)
    nodes, edges = _trim(materialize(nodes), materialize(edges))
    spark = df.sparkSession
    found = []
    while not nodes.isEmpty():
        color = _propagate_min(nodes.select(NODE, F.col(NODE).alias("color")), edges, NODE, UP, "color")
        inner = edges.join(color.select(NODE, F.col("color").alias("_c1")), NODE).join(
            color.select(F.col(NODE).alias(UP), F.col("color").alias("_c2")), UP
        ).where(F.col("_c1") == F.col("_c2")).select(NODE, UP)
        inner = materialize(inner)
        seed = color.select(
            NODE, "color", F.when(F.col(NODE) == F.col("color"), F.col(NODE)).alias("mark")
        )
        marked = _mark_backward(seed, inner)
        members = materialize(marked.where(F.col("mark").isNotNull()).select(NODE, F.col("color").alias("cycle_id")))
        found.append(members)
        rest = nodes.join(members, NODE, "left_anti")
        nodes = materialize(rest)
        edges = materialize(
            edges.join(nodes, NODE, "left_semi").join(nodes.select(F.col(NODE).alias(UP)), UP, "left_semi")
        )
    if not found:
        return spark.createDataFrame([], f"{NODE} long, cycle_id long, cycle_size int")
    groups = found[0]
    for more in found[1:]:
        groups = groups.unionByName(more)
    loops = df.where(F.col(key) == F.col(reference)).select(F.col(key).alias(NODE)).distinct()
    sized = groups.join(
        groups.groupBy("cycle_id").agg(F.count(F.lit(1)).cast("int").alias("cycle_size")), "cycle_id"
    ).join(loops.withColumn("_loop", F.lit(True)), NODE, "left")
    return sized.where((F.col("cycle_size") > 1) | F.col("_loop").isNotNull()).select(
        NODE, "cycle_id", "cycle_size"
    )


def _mark_backward(seed: DataFrame, edges: DataFrame) -> DataFrame:
    """Mark nodes that reach a marked node of the same color, until nothing changes.

    Edges meet marks on the node they point to, where fan-in concentrates, so that join
    goes through ``attach`` with the heaviest targets salted.
    """
    marked = materialize(seed)
    fan_in = edges.groupBy(UP).agg(F.count(F.lit(1)).alias("_n"))
    hot = materialize(hot_keys(fan_in, [UP], "_n"))
    while True:
        marks = marked.where(F.col("mark").isNotNull()).select(F.col(NODE).alias(UP), "mark")
        reach = (
            attach(edges, marks, [UP], hot)
            .where(F.col("mark").isNotNull())
            .groupBy(NODE)
            .agg(F.min("mark").alias("_m"))
        )
        updated = materialize(
            marked.join(reach, NODE, "left").select(
                NODE, "color", F.coalesce(F.col("mark"), F.col("_m")).alias("mark"),
                (F.col("mark").isNull() & F.col("_m").isNotNull()).alias("_changed"),
            )
        )
        if updated.where(F.col("_changed")).isEmpty():
            return updated.drop("_changed")
        marked = updated.drop("_changed")
