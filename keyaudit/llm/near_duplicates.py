"""Near-duplicate documents by a chosen-path join over minwise shingles.

Documents with the same set of five-word shingles form one class, found by grouping on a
fingerprint of the set. One member of each class is then branched down several independent
trees: every node of a tree chooses a hash function, and a document goes on to the child named
by its smallest shingle under that function, so similar documents tend to stay together. The
documents of a small node are compared on the full shingle sets. Two documents of similarity
``s`` share a node of depth ``d`` in at least one of ``t`` trees with probability
``1 - (1 - s**d)**t``. The number of trees follows from the depth and the wanted similarity, so
this probability is 0.9995 or more at every depth.

Only links inside a node are found, and each node returns a spanning forest of its links,
never all its pairs. A node of thousands of texts is first compared in blocks, every block
together with the same few members of the node, which connects most near copies. What happens
next depends on how many members are outside the node's largest group of linked texts:

* None: nothing is left to find.
* So few that they meet all members in fewer comparisons than deeper trees would take: every
  two blocks that can still hold a new link are compared.
* More, as with texts that only share a template: they branch on, in new trees of twice the
  depth. So no document is compared with more blocks than there are trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.llm.components import connected_components
from keyaudit.llm.hashing import mix, shingle_sets
from keyaudit.sources.checkpoints import materialize

#: Depth of the first trees; those for documents of large nodes are deeper.
DEPTH = 2
#: Probability that two documents of just the wanted similarity share no node, at most.
MISSED = 0.0005
#: Documents compared exhaustively in one node.
NODE_ROWS = 2048
#: Members of an oversized node that every block of it holds.
SHARED = 32
DESCRIBED = "id long, row_key long, n_shingles long, set_a long, set_b long, nodes array<long>"


def tree_count(percent: int, depth: int = DEPTH) -> int:
    """Trees in which documents of similarity ``percent`` / 100 share a node often enough."""
    together = (percent / 100) ** depth
    return 1 if together >= 1 else math.ceil(math.log(MISSED) / math.log1p(-together))


def _batches(batch: pa.RecordBatch, rows: int = 200) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], int]]:
    """Slices of a batch with the shingle sets of their ``text`` column; null is empty."""
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)
        texts = [value or b"" for value in part["text"].cast(pa.binary()).to_pylist()]
        yield part, shingle_sets(texts), start


def _paths(sets: list[np.ndarray], trees: int, depth: int) -> np.ndarray:
    """For each non-empty set, the node it reaches in every tree."""
    flat, sizes = np.concatenate(sets), [len(s) for s in sets]
    begins = np.cumsum([0, *sizes[:-1]])
    nodes = np.empty((len(sets), trees), np.uint64)
    for tree in range(trees):
        node = mix(np.full(len(sets), (depth << 32) + tree, np.uint64))
        for _ in range(depth):
            chosen = np.repeat(mix(node) | np.uint64(1), sizes)
            node = mix(node * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(flat * chosen, begins))
        nodes[:, tree] = node
    return nodes


def _describe(trees: int, depth: int = DEPTH):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets, _ in _batches(batch):
                full = [s for s in sets if len(s)]
                where = np.flatnonzero([len(s) > 0 for s in sets])
                first, second = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
                nodes: list = [None] * len(sets)
                if full:
                    flat, begins = np.concatenate(full), np.cumsum([0, *(len(s) for s in full[:-1])])
                    first[where] = np.add.reduceat(flat, begins)
                    second[where] = np.add.reduceat(mix(flat ^ np.uint64(0x5851F42D4C957F2D)), begins)
                    for k, row in zip(where, _paths(full, trees, depth).view(np.int64), strict=True):
                        nodes[k] = row
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"],
                        part["row_key"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(first.view(np.int64)),
                        pa.array(second.view(np.int64)),
                        pa.array(nodes, pa.list_(pa.int64())),
                    ],
                    ["id", "row_key", "n_shingles", "set_a", "set_b", "nodes"],
                )

    return describe


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's nodes and shingle set."""
    for batch in batches:
        for part, sets, _ in _batches(batch):
            shingles = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([part["nodes"], part["row_key"], shingles], ["nodes", "row_key", "shingles"])


def linked_pairs(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """Boolean matrix of the sets whose similarity is at least ``percent`` / 100, exactly."""
    sizes = np.array([len(s) for s in sets], np.int64)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    row, keep = np.repeat(np.arange(len(sets)), sizes), shared[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(number[-1]) + 1, columns):
        low, high = np.searchsorted(column, [start, start + columns])
        block = np.zeros((len(sets), min(columns, int(number[-1]) + 1 - start)), np.float32)
        block[row[low:high], column[low:high] - start] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _forest(linked: np.ndarray, keys: np.ndarray) -> tuple[list, list]:
    """Edges that hang the members of each component of a matrix on its smallest key."""
    open_, a, b = np.ones(len(keys), bool), [], []
    for start in np.argsort(keys):
        if not open_[start]:
            continue
        found = frontier = np.zeros(len(keys), bool)
        frontier[start] = True
        while frontier.any():
            open_ &= ~frontier
            found = found | frontier
            frontier = linked[frontier].any(axis=0) & open_
        found[start] = False
        a += keys[found].tolist()
        b += [int(keys[start])] * int(found.sum())
    return a, b


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        keys, first = np.unique(table["row_key"].to_numpy(), return_index=True)
        column = table["shingles"].combine_chunks()
        sets = [np.frombuffer(column[int(i)].as_buffer(), np.uint64) for i in first]
        a, b = _forest(linked_pairs(sets, percent), keys)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _nodes(paths: DataFrame) -> DataFrame:
    """``row_key``, ``node`` and ``n``, the node's number of documents, which is two at least."""
    keyed = paths.select("row_key", F.explode("nodes").alias("node"))
    # Several trees often hold the same documents in a node: one of those nodes is enough.
    sizes = (
        keyed.groupBy("node")
        .agg(F.count("*").alias("n"), F.sum(F.xxhash64("row_key").cast("decimal(38,0)")).alias("members"))
        .where("n > 1")
    )
    sizes = sizes.groupBy("n", "members").agg(F.min("node").alias("node")).select("node", "n")
    return materialize(keyed.join(sizes, "node").select("row_key", "node", "n"))


def _unsettled(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Nodes whose members aren't all linked yet; ``outside`` is how many aren't in the largest group."""
    rooted = nodes.join(roots, F.col("row_key") == F.col("vertex"), "left").select("node", F.coalesce("root", "row_key").alias("root"))
    groups = rooted.groupBy("node", "root").agg(F.count("*").alias("size")).groupBy("node")
    outside = groups.agg((F.sum("size") - F.max("size")).alias("outside")).where("outside > 0")
    return materialize(nodes.select("row_key", "node", "n").join(outside, "node"))


def _blocks(nodes: DataFrame, node_rows: int) -> DataFrame:
    """``row_key`` and ``node``, nodes of over ``node_rows`` documents cut into blocks."""
    blocks = F.ceil(F.col("n") / node_rows).cast("int")
    shared = F.pmod(F.xxhash64("row_key", "node"), F.ceil(F.col("n") / SHARED)) == 0
    own = F.array(F.pmod(F.xxhash64("node", "row_key"), blocks).cast("int"))
    cut = nodes.where(F.col("n") > node_rows).select(
        "row_key", "node", F.explode(F.when(shared, F.sequence(F.lit(0), blocks - 1)).otherwise(own)).alias("block")
    )
    return nodes.where(F.col("n") <= node_rows).select("row_key", "node").union(
        cut.select("row_key", F.xxhash64("node", "block").alias("node"))
    )


def _block_pairs(nodes: DataFrame, roots: DataFrame, node_rows: int) -> DataFrame:
    """``row_key`` and ``node``, with one node for every two blocks that can hold unknown links.

    ``roots`` has the known components. One with many members in a node is ``whole``: it has
    blocks of its own, which aren't compared with each other.
    """
    half = max(1, node_rows // 2)
    rooted = nodes.join(roots, F.col("row_key") == F.col("vertex"), "left")
    rooted = rooted.select("row_key", "node", F.coalesce("root", "row_key").alias("root"))
    sizes = rooted.groupBy("node", "root").agg(F.count("*").alias("size")).withColumn("whole", F.col("size") > half)
    sizes = sizes.withColumn("group", F.when(F.col("whole"), F.col("root")).otherwise(0))
    group = ["node", "whole", "group"]
    sizes = sizes.drop("size").join(sizes.groupBy(*group).agg(F.sum("size").alias("size")), group)
    part = F.pmod(F.xxhash64("row_key", "node"), F.ceil(F.col("size") / half))
    placed = materialize(rooted.join(sizes, ["node", "root"]).select("row_key", *group, F.xxhash64(*group, part).alias("block")))
    blocks = placed.select(*group, "block").distinct()
    others = blocks.select("node", F.col("whole").alias("whole_2"), F.col("group").alias("group_2"), F.col("block").alias("block_2"))
    pairs = blocks.join(others, "node").where("block <= block_2 and not (whole and whole_2 and group = group_2)")
    ends = pairs.select(F.explode(F.array_distinct(F.array("block", "block_2"))).alias("block"), F.xxhash64("block", "block_2").alias("node"))
    return placed.select("row_key", "block").join(ends, "block").select("row_key", "node")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85, node_rows: int = NODE_ROWS
) -> DataFrame:
    """Group documents whose five-word shingle sets overlap by ``percent`` or more.

    Returns one row per input row: the id column, ``n_shingles``, ``component_id`` (the
    smallest id linked with the row directly or through others, itself included), ``kept``
    (whether the row's id is that smallest id), ``row_key`` (a hash of id and text) and
    ``chosen`` (true for one ``row_key`` of each group). A text of fewer than five words is one
    shingle. Null, empty and blank texts have none and are linked with nothing, not even
    each other. Rows that repeat an id share its fate only if their texts are linked. A
    null id never becomes a component's id unless no member has one. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("id", "text"))
    described = materialize(rows.mapInArrow(_describe(tree_count(percent)), DESCRIBED))
    same = ["n_shingles", "set_a", "set_b"]
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key")
    classes = materialize(
        described.where("n_shingles > 0")
        .groupBy(*same)
        .agg(F.min("row_key").alias("row_key"), F.min(first).alias("first"))
    )
    paths = described.where("n_shingles > 0").select("row_key", "nodes")
    nodes = _nodes(classes.select("row_key").join(paths, "row_key").dropDuplicates(["row_key"]))

    def links(nodes: DataFrame) -> DataFrame:
        members = nodes.groupBy("row_key").agg(F.collect_set("node").alias("nodes"))
        sets = rows.join(members, "row_key").select("row_key", "text", "nodes").mapInArrow(
            _sets, "nodes array<long>, row_key long, shingles binary"
        )
        sets = sets.select(F.explode("nodes").alias("node"), "row_key", "shingles")
        return sets.groupBy("node").applyInArrow(_compare(percent), "a long, b long")

    edges, depth = links(_blocks(nodes, node_rows)), DEPTH
    large = nodes.where(F.col("n") > node_rows)
    while not large.isEmpty():
        edges, depth = materialize(edges), 2 * depth
        roots, trees = connected_components(edges), tree_count(percent, depth)
        large = _unsettled(large, roots)
        branching = F.col("outside") > trees * max(1, node_rows // 2)
        edges = edges.union(links(_block_pairs(large.where(~branching), roots, node_rows)))
        large = large.where(branching)
        if large.isEmpty():
            break
        texts = rows.join(large.select("row_key").distinct(), "row_key", "left_semi").dropDuplicates(["row_key"])
        paths = texts.select(*rows.columns).mapInArrow(_describe(trees, depth), DESCRIBED)
        nodes = _unsettled(_nodes(paths), roots)
        edges = edges.union(links(_blocks(nodes, node_rows)))
        large = nodes.where(F.col("n") > node_rows)
    roots = connected_components(edges)
    linked = classes.join(roots, F.col("row_key") == F.col("vertex")).select(*same, "first", "root")
    components = linked.groupBy("root").agg(F.min("first").alias("chosen"))
    linked = linked.join(components, "root").select(*same, "chosen")
    alone = classes.join(linked.select(*same), same, "left_anti").select(*same, F.col("first").alias("chosen"))
    columns = ["id", "row_key", "n_shingles"]
    grouped = described.where("n_shingles > 0").select(*columns, *same[1:]).join(linked.union(alone), same)
    empty = described.where("n_shingles = 0").select(*columns, first.alias("chosen"))
    return (
        grouped.select(*columns, "chosen")
        .union(empty)
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.col("chosen.id").alias("component_id"),
            F.col("id").eqNullSafe(F.col("chosen.id")).alias("kept"),
            "row_key",
            (F.col("row_key") == F.col("chosen.row_key")).alias("chosen"),
        )
    )


def without_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80
) -> DataFrame:
    """The documents, with all columns, less all but one of every group of near duplicates.

    The one with the smallest id stays. Of rows that repeat both id and text, one stays.
    """
    groups = near_duplicates(docs, id_column, text_column, percent)
    key = "row_key_of_text"
    chosen = groups.where("chosen").select(F.col("row_key").alias(key)).distinct()
    keyed = docs.withColumn(key, F.xxhash64(F.col(id_column).cast("long"), F.col(text_column).cast("string")))
    return keyed.join(chosen, key, "left_semi").dropDuplicates([key]).drop(key)
