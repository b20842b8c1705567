"""Hard negatives for contrastive training, found through an R-tree over all embeddings.

The table is packed sort-tile-recursively: rows that are close in a few coordinates share a
leaf, and each leaf keeps the smallest box around its vectors. For a query vector a box
bounds every inner product inside it, coordinate by coordinate. Blocks of queries walk
through the leaves best first, and a leaf is opened only for those queries whose score
window its bounds reach and whose results it can still improve.

Every block of queries meets every section of the leaves in a task of its own, which reads
its section as a stream, so no task holds more than one block and a few leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyaudit.llm.vectors import grid, matrix, usable_vectors
from keyaudit.sources.checkpoints import materialize

STEPS = 256
#: Rows of a leaf and of a tile, queries of a block, and sections that the leaves are dealt over.
LEAF_ROWS, TILE_ROWS, BLOCK_ROWS, SECTIONS = 512, 8192, 4096, 256

_LONG = np.iinfo(np.int64)


def sort_tiles(vectors: np.ndarray, rows: np.ndarray, axes: list[int], leaf_rows: int) -> Iterator[np.ndarray]:
    """Cut rows into leaves: slabs along the first axis, each cut along the next ones."""
    leaves = -(-len(rows) // leaf_rows)
    if leaves <= 1 or not axes:
        yield from (rows[start : start + leaf_rows] for start in range(0, len(rows), leaf_rows))
        return
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    slab = -(-leaves // int(np.ceil(leaves ** (1 / len(axes))))) * leaf_rows
    for start in range(0, len(rows), slab):
        yield from sort_tiles(vectors, rows[start : start + slab], axes[1:], leaf_rows)


def _packer(columns: list[str], leaf_rows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId()
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch, "vector")
            spread = np.argsort(-np.ptp(vectors, axis=0), kind="stable")[:3].tolist()
            for rows in sort_tiles(vectors, np.arange(len(vectors)), spread, leaf_rows):
                mine = vectors[rows]
                parts = [mine.min(axis=0), mine.max(axis=0), mine, *(np.asarray(batch[name])[rows] for name in columns)]
                packed = [pa.array([part.tobytes()], pa.binary()) for part in parts]
                yield pa.RecordBatch.from_arrays([pa.array([tile], pa.int32()), *packed], ["tile", "low", "high", "vector", *columns])

    return pack


def _pack(rows: DataFrame, leaf_rows: int, tile_rows: int) -> tuple[DataFrame, int]:
    """Leaves of up to ``leaf_rows`` rows each, and about how many tiles they form.

    Rows of a tile are close in two coordinates. The id breaks ties, so a vector that many
    rows share fills as many tiles as it needs. Every column becomes one binary value a leaf.
    """
    columns = [name for name in rows.columns if name != "vector"]
    tiles = max(1, -(-rows.count() // tile_rows))
    slabs = int(np.ceil(tiles**0.5))
    first, second = F.get("vector", F.lit(0)), F.get("vector", F.lit(1))
    bounds = rows.agg(F.percentile_approx(first, [k / slabs for k in range(1, slabs + 1)])).first()[0]
    slab = F.size(F.filter(F.lit(bounds or [0]), lambda bound: bound < first))
    schema = ", ".join(["tile int", *(f"{name} binary" for name in ("low", "high", "vector", *columns))])
    packed = rows.repartitionByRange(tiles, slab, second, "id").mapInArrow(_packer(columns, leaf_rows), schema)
    return materialize(packed), tiles


def _longs(leaf: dict[str, bytes], name: str) -> np.ndarray:
    return np.frombuffer(leaf[name], np.int64)


class Queries:
    """A block of query vectors with the best rows found for each so far."""

    def __init__(self, block: dict[str, bytes], count: int, same_label: bool) -> None:
        self.ids, self.labels, self.least, self.most, self.keys = (
            _longs(block, name) for name in ("id", "label", "least", "most", "query")
        )
        # Windows of one anchor share its vector and so its scores.
        vectors, self.vector = np.unique(_longs(block, "vector").reshape(len(self.ids), -1), axis=0, return_inverse=True)
        self.vectors = vectors.astype(float)
        self.above, self.below = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        self.same_label = same_label
        self.scores = np.full((len(self.ids), count), -_LONG.max)
        self.found = np.full((len(self.ids), count), _LONG.max)

    def search(self, leaves: list[dict[str, bytes]]) -> None:
        """Improve the results by the leaves' rows, most promising leaf first."""
        low, high = (np.array([_longs(leaf, name) for leaf in leaves]).T for name in ("low", "high"))
        least, greatest = ((self.above @ a + self.below @ b)[self.vector] for a, b in ((low, high), (high, low)))
        reach = np.minimum(greatest, self.most[:, None])
        possible = (greatest >= self.least[:, None]) & (least <= self.most[:, None])
        for number in np.argsort(-np.where(possible, reach, -np.inf).max(axis=0), kind="stable"):
            # A row that only equals the last result can still have the smaller id.
            queries = np.flatnonzero(possible[:, number] & (reach[:, number] >= self.scores[:, -1]))
            if len(queries):
                self.open(queries, leaves[number])

    def open(self, queries: np.ndarray, leaf: dict[str, bytes]) -> None:
        """Compare some queries with every vector of a leaf."""
        ids = _longs(leaf, "id")
        needed, place = np.unique(self.vector[queries], return_inverse=True)
        scores = (self.vectors[needed] @ _longs(leaf, "vector").reshape(len(ids), -1).astype(float).T)[place]
        fits = (_longs(leaf, "label") == self.labels[queries, None]) == self.same_label
        fits &= scores >= np.maximum(self.least[queries], self.scores[queries, -1])[:, None]
        fits &= scores <= self.most[queries, None]
        if self.same_label:
            fits &= ids != self.ids[queries, None]
        query, row = np.nonzero(fits)
        score, query, ids = scores[query, row].astype(np.int64), queries[query], ids[row]
        better = (score > self.scores[query, -1]) | (ids < self.found[query, -1])
        self.merge(query[better], score[better], ids[better])

    def merge(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Keep the best of the results so far and the new ones."""
        touched, count = np.unique(query), self.scores.shape[1]
        query = np.concatenate((query, np.repeat(touched, count)))
        score = np.concatenate((score, self.scores[touched].ravel()))
        ids = np.concatenate((ids, self.found[touched].ravel()))
        order = np.lexsort((ids, -score, query))
        best = order[np.searchsorted(query[order], touched)[:, None] + np.arange(count)]
        self.scores[touched], self.found[touched] = score[best], ids[best]

    def results(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.found != _LONG.max)
        columns = self.keys[query], self.scores[query, place], self.found[query, place]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query", "score", "found"])


def _searcher(count: int, same_label: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search the sections of a partition; in each, the queries come before the leaves."""
        blocks: list[Queries] = []
        pair = None
        for batch in batches:
            leaves = []
            for row in batch.to_pylist():
                if row["pair"] != pair:
                    for block in blocks:
                        if leaves:
                            block.search(leaves)
                        yield block.results()
                    blocks, leaves, pair = [], [], row["pair"]
                if row["query"] is None:
                    leaves.append(row)
                else:
                    blocks.append(Queries(row, count, same_label))
            for block in blocks:
                if leaves:
                    block.search(leaves)
        for block in blocks:
            yield block.results()

    return search


def _best(leaves: DataFrame, tiles: int, queries: DataFrame, count: int, same_label: bool, block_rows: int) -> DataFrame:
    """The ``count`` best rows of every query: ``query``, ``score``, ``found`` and ``rank``."""
    blocks, lanes = _pack(queries, block_rows, block_rows)
    sections = min(tiles, SECTIONS)
    lane, section = F.col("tile") % lanes, F.col("tile") % sections
    every_section, every_lane = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (sections, lanes))
    blocks = blocks.withColumn("lane", lane).withColumn("section", every_section)
    leaves = leaves.withColumn("section", section).withColumn("lane", every_lane)
    met = blocks.unionByName(leaves, allowMissingColumns=True).withColumn("pair", F.col("lane") * sections + F.col("section"))
    met = met.drop("lane", "section", "tile").repartitionById(lanes * sections, "pair").sortWithinPartitions("pair", F.col("query").isNull())
    found = met.mapInArrow(_searcher(count, same_label), "query long, score long, found long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    table: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    anchor_every: int = 100,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    steps: int = STEPS,
    leaf_rows: int = LEAF_ROWS,
    tile_rows: int = TILE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels in a window of scores.

    Anchors are rows whose id is divisible by ``anchor_every``. A score is the inner product
    of vectors put on a grid of ``steps`` per unit, exact below 2**53; higher ones come first,
    equal ones by id. An anchor's positives are its ``positives`` best other rows of the same
    label. Their negatives are the ``negatives`` best rows of other labels whose score is
    between ``window`` percent of the positive's. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Ids and labels are whole numbers. Rows take no part if the id, label or vector is null or
    the vector is empty, shorter than others or holds a null, infinite or undefined entry. Repeated
    anchors get results each; a row with the anchor's own id is not its positive. Other
    columns are ignored; an empty table gives no rows.
    """
    rows = usable_vectors(table, vector_column).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), grid(vector_column, steps).alias("vector")
    )
    rows = materialize(rows.dropna())
    leaves, tiles = _pack(rows, leaf_rows, tile_rows)
    anchors = materialize(rows.where(F.col("id") % anchor_every == 0).withColumn("anchor", F.monotonically_increasing_id()))

    widest = anchors.withColumns({"least": F.lit(-_LONG.max), "most": F.lit(_LONG.max)}).withColumnRenamed("anchor", "query")
    near = _best(leaves, tiles, widest, positives, True, block_rows).select(
        F.col("query").alias("anchor"), "rank", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")
    )
    low, high = (F.col("positive_score") * percent for percent in window)
    near = near.withColumns(
        {
            "least": ((low + F.pmod(-low, F.lit(100))) / 100).cast("long"),
            "most": ((high - F.pmod(high, F.lit(100))) / 100).cast("long"),
            "query": F.col("anchor") * positives + F.col("rank") - 1,
        }
    )
    near = materialize(near.drop("rank").join(anchors, "anchor"))
    windows = near.where("least <= most").select("id", "label", "vector", "least", "most", "query")
    return (
        _best(leaves, tiles, windows, negatives, False, block_rows)
        .join(near.select("query", F.col("id").alias("anchor_id"), "positive_id", "positive_score"), "query")
        .select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
