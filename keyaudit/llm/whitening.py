"""Whitening of embeddings on the distinct vectors of a table.

Copies of a vector are grouped before anything is computed, so a vector that a third of all
rows share costs as much as any other. The covariance is fitted on the distinct vectors,
each weighted once or by its copies; every distinct vector is projected once; and the rows
get the result by joining on a digest of the vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyaudit.llm.vectors import grid, matrix, usable_vectors
from keyaudit.sources.checkpoints import materialize

COMPONENTS = 16
#: Steps per unit on the grid of whole numbers, and what is added to keep these positive.
STEPS, OFFSET = 64, 1_000_000

_RESULTS = "key binary, deviation long, whitened array<double>"


def _sum(vectors: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure``, an array of fixed size, over all batches.

    Each task adds up its batches and Spark adds up the tasks, cell by cell, so only one
    array reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["cells"])

    cells = vectors.mapInArrow(add, f"cells array<{kind}>").select(F.posexplode("cells"))
    return np.array([row["total"] for row in cells.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()])


def _weights(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch["weight"])


class Whitening:
    """Centre, components and scales of a table's distinct vectors.

    ``n`` is the sum of the weights and ``sums`` the weighted sum of the vectors, both exact.
    ``explained`` has each component's share of the whole variance.
    """

    def __init__(self, vectors: DataFrame, components: int) -> None:
        totals = _sum(
            vectors, lambda batch: np.append(_weights(batch) @ matrix(batch, "vector"), _weights(batch).sum()), "long"
        ).astype(np.int64)
        self.n, self.sums = (int(totals[-1]), totals[:-1]) if len(totals) else (0, totals)
        self.directions, self.explained = np.empty((len(self.sums), 0)), np.empty(0)
        if not self.n:
            return

        def products(batch: pa.RecordBatch) -> np.ndarray:
            centred = self.centred(batch)
            return (centred * _weights(batch)[:, None]).T @ centred

        covariance = _sum(vectors, products, "double").reshape(len(self.sums), -1) / self.n
        variances, directions = np.linalg.eigh(covariance)
        variances, directions = variances[::-1], directions[:, ::-1]
        # Rounding leaves tiny variances where there are none; these have no direction.
        real = variances[:components] > max(variances[0], 0) * len(variances) * 1e-14
        self.directions = (directions[:, :components] / np.sqrt(np.where(variances > 0, variances, 1))[:components])[:, real]
        self.explained = variances[:components][real] / np.trace(covariance)

    def distances(self, batch: pa.RecordBatch) -> np.ndarray:
        """``n`` times each vector less the sums: ``n`` times its distance from the mean, exact."""
        return self.n * matrix(batch, "vector") - self.sums

    def centred(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.distances(batch) / self.n

    def project(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.centred(batch) @ self.directions

    def identity_error(self, vectors: DataFrame) -> float:
        """The largest entry of the whitened vectors' covariance less the identity."""

        def products(batch: pa.RecordBatch) -> np.ndarray:
            projected = self.project(batch)
            return (projected * _weights(batch)[:, None]).T @ projected

        size = len(self.explained)
        return float(np.abs(_sum(vectors, products, "double").reshape(size, size) / self.n - np.eye(size)).max())

    def results(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each distinct vector's digest, squared distance from the mean and projections."""
        for batch in batches:
            distances = self.distances(batch)
            fits = (distances.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((distances**2).sum(axis=1), pa.int64(), mask=~fits)
            projected = pa.array(list(self.project(batch)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["key"], deviation, projected], ["key", "deviation", "whitened"])


def whiten(
    table: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components: int = COMPONENTS,
    count_copies: bool = False,
    steps: int = STEPS,
) -> DataFrame:
    """Whitened coordinates of every vector, one row per table row and component.

    Entries are first put on a grid of ``steps`` per unit. The fit takes each distinct vector
    once, or as often as it occurs with ``count_copies``. Returns the id column, ``component``
    (from 1, by falling variance), ``n`` (vectors fitted), ``deviation`` (the sum of squares
    of ``n`` times the distance from the mean in each dimension, exact; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity).

    Rows take no part if their vector is null, empty, shorter than others or holds a null,
    infinite or undefined entry. Repeated rows get a result each; other columns are ignored.
    Components without variance are left out, so a table with fewer than two distinct
    vectors gives no rows.
    """
    rows = usable_vectors(table, vector_column).select(F.col(id_column).alias("id"), grid(vector_column, steps, OFFSET).alias("vector"))
    digest = F.unhex(F.sha2(F.array_join("vector", " "), 256))
    weight = F.count("*") if count_copies else F.lit(1).cast("long")
    vectors = materialize(rows.groupBy("vector").agg(weight.alias("weight")).withColumn("key", digest))
    fit = Whitening(vectors, components)
    error = fit.identity_error(vectors) if len(fit.explained) else 0.0
    whitened = vectors.mapInArrow(fit.results, _RESULTS)
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return (
        rows.select("id", digest.alias("key"))
        .join(whitened, "key")
        .select("id", "deviation", F.posexplode("whitened").alias("place", "value"))
        .select(
            F.col("id").alias(id_column),
            (F.col("place") + 1).cast("int").alias("component"),
            F.lit(fit.n).cast("long").alias("n"),
            "deviation",
            F.col("value").alias("whitened"),
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
